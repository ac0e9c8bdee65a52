"""Word and shingle column expressions for operators that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def word_hashes(text: Column) -> Column:
    """Hash each alphanumeric word, ignoring case, punctuation and whitespace."""
    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)
    return transform(words, lambda word: xxhash64(word))


def shingle_hash_at(words: Column, position: Column, length: int) -> Column:
    """Hash the shingle of ``length`` words starting at the zero-based ``position``."""
    return xxhash64(*(get(words, position + offset) for offset in range(length)))


def shingles(words: Column, length: int) -> Column:
    """Hash every shingle of ``length`` words, in order. Shorter inputs yield an empty array."""

    def hash_shingles(bound_words: Column) -> Column:
        start_words = F.slice(
            bound_words, 1, greatest(size(bound_words) - (length - 1), lit(0))
        )
        return transform(
            start_words,
            lambda _, position: shingle_hash_at(bound_words, position, length),
        )

    return let(words, hash_shingles)


def find_dense_window_starts(
    hits: Column, window_size: Column, max_start: Column, min_hits: Column
) -> Column:
    """Return the start of every window that contains at least ``min_hits`` of the sorted ``hits``.

    Each start is emitted once, by the first hit at or after it.
    """
    required_hits = ceil(min_hits).cast("int")

    def get_starts_for_hit(hit: Column, index: Column) -> Column:
        last_required_hit = get(hits, index + required_hits - 1)
        first = greatest(
            last_required_hit - window_size + 1, get(hits, index - 1) + 1, lit(0)
        )
        last = least(hit, max_start)
        return when(
            last_required_hit.isNotNull() & (first <= last), sequence(first, last)
        )

    return flatten(array_compact(transform(hits, get_starts_for_hit)))
