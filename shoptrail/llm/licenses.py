"""Detect licence texts and notices using the Dice coefficient over word bigrams.

The coefficient of two sets is 2 |A & B| / (|A| + |B|). To reach a threshold t, neither set can be
smaller than t / (2 - t) times the other, so most templates are pruned by size alone. The scan is a
single projection of built-in functions, with no shuffle or Python UDFs.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    array_union,
    col,
    concat,
    flatten,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    overlay,
    repeat,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from shoptrail.functions.structs import expand_struct_once
from shoptrail.llm.corpus import text_or_empty
from shoptrail.llm.license_templates import TEMPLATES, LicenseTemplate
from shoptrail.llm.words import find_dense_window_starts, let, shingles, word_hashes

# Templates are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 4_000_000

# Paragraph, line and sentence delimiters. Notices are matched at each level and on the whole text.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"(?<=[.!?])\s")

_FREE, _TAKEN = "-", "x"
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` with its ``dice`` score, and all ``licenses``.

    Each passage is assigned the licence of its closest template if the score reaches ``min_dice``.
    Templates are also compared with every sliding window of the same word count, so they match
    regardless of layout or surrounding text. Similar licences produce overlapping matches, so
    matches are selected greedily, highest score first and then longest, and each is kept only if
    most of its words are not already covered.

    Ties are broken alphabetically by licence name. Texts with no match, including null and empty
    texts, get a null licence and an empty list. There is no limit on text length. Duplicate rows
    and null ids are preserved. Empty input returns an empty DataFrame.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The Dice threshold must be above 0 and at most 1.")
    prepared_templates = _prepare_templates(documents.sparkSession, templates)
    min_size_ratio = min_dice / (2 - min_dice) - _EPSILON
    text = col("text")
    candidates = col("candidates")

    def reaches_threshold(match: Column) -> Column:
        return -match["negated_dice"] >= min_dice - _EPSILON

    def find_matches(bigrams: Column) -> Column:
        parts = (split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS)
        splits = array_distinct(array(array(text), *parts))
        scored = concat(
            transform(
                splits,
                lambda passages: _match_passages(passages, candidates, min_size_ratio),
            ),
            transform(
                candidates,
                lambda template: _match_windows(bigrams, template, min_size_ratio),
            ),
        )
        return _suppress_overlapping_matches(
            F.filter(flatten(scored), reaches_threshold), F.size(bigrams) + 1
        )

    matches = let(shingles(word_hashes(text), 2), find_matches)
    candidates_expr = _filter_candidate_templates(
        text, prepared_templates, min_size_ratio
    ).alias("candidates")
    matches_expr = (
        when(F.size(candidates) > 0, matches).otherwise(array()).alias("matches")
    )
    return (
        documents.select("doc_id", text_or_empty())
        .select("*", expand_struct_once(struct(candidates_expr)))
        .select("doc_id", expand_struct_once(struct(matches_expr)))
        .select(
            "doc_id",
            array_min("matches")["license"].alias("license"),
            (-array_min("matches")["negated_dice"]).alias("dice"),
            sort_array(array_distinct("matches.license")).alias("licenses"),
        )
    )


def _distinct_bigrams(text: Column) -> Column:
    return array_distinct(shingles(word_hashes(text), 2))


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Compute template bigrams and word counts, using the same normalisation as for documents."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    texts = _typed_literal([template.text for template in templates], "array<string>")
    word_counts = transform(texts, lambda text: F.size(word_hashes(text)))
    features = (
        spark.range(1, numPartitions=1)
        .select(transform(texts, _distinct_bigrams), word_counts)
        .first()
    )
    return [
        {"license": template.license, "bigrams": bigrams, "n_words": n_words}
        for template, bigrams, n_words in zip(templates, *features, strict=True)
        if bigrams
    ]


def _filter_candidate_templates(
    text: Column, prepared_templates: list[dict], min_size_ratio: float
) -> Column:
    """Keep templates that share enough bigrams with the whole text for some part of it to match."""
    fields = "license: string, bigrams: array<bigint>, n_words: int"
    templates = _typed_literal(prepared_templates, f"array<struct<{fields}>>")
    vocabulary = sorted(
        {bigram for template in prepared_templates for bigram in template["bigrams"]}
    )
    vocab_bigrams = F.filter(
        shingles(word_hashes(text), 2), lambda bigram: bigram.isin(vocabulary)
    )

    def has_min_overlap(text_bigrams: Column, template_bigrams: Column) -> Column:
        min_overlap = min_size_ratio * F.size(template_bigrams)
        return (F.size(text_bigrams) >= min_overlap) & (
            F.size(array_intersect(text_bigrams, template_bigrams)) >= min_overlap
        )

    return let(
        array_distinct(vocab_bigrams),
        lambda text_bigrams: F.filter(
            templates,
            lambda template: has_min_overlap(text_bigrams, template["bigrams"]),
        ),
    )


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(array_intersect(left, right)) / (F.size(left) + F.size(right))


def _find_best_template(
    bigrams: Column, templates: Column, min_size_ratio: float
) -> Column:
    """Return the best template of compatible size. Scores are negated so the best sorts first."""

    def has_compatible_size(template: Column) -> Column:
        sizes = F.size(bigrams), F.size(template["bigrams"])
        return least(*sizes) >= min_size_ratio * greatest(*sizes)

    def score_template(template: Column) -> Column:
        dice = _dice_coefficient(bigrams, template["bigrams"])
        return struct(
            (-dice).alias("negated_dice"), template["license"].alias("license")
        )

    return array_min(
        transform(F.filter(templates, has_compatible_size), score_template)
    )


def _build_match(
    negated_dice: Column, size: Column, license_id: Column, start: Column
) -> Column:
    """Build a match of ``size`` words at ``start``. Highest score sorts first, then longest."""
    return struct(
        negated_dice.alias("negated_dice"),
        (-size).alias("negated_size"),
        license_id.alias("license"),
        start.alias("start"),
    )


def _match_passages(
    passages: Column, templates: Column, min_size_ratio: float
) -> Column:
    """Match each of a text's ``passages`` to its closest template."""

    def annotate_first_word(words: Column) -> Column:
        bigrams = array_distinct(shingles(words, 2))
        closest = let(
            bigrams,
            lambda distinct: _find_best_template(distinct, templates, min_size_ratio),
        )
        passage = struct(closest.alias("closest"), F.size(words).alias("size"))
        return transform(words, lambda _, i: when(i == 0, passage))

    def to_match(passage: Column, start: Column) -> Column:
        closest = passage["closest"]
        match = _build_match(
            closest["negated_dice"], passage["size"], closest["license"], start
        )
        return when(closest.isNotNull(), match)

    # Emit one entry per word so that a passage's flattened index is its word offset in the text.
    by_word = transform(
        passages, lambda passage: let(word_hashes(passage), annotate_first_word)
    )
    return array_compact(transform(flatten(by_word), to_match))


def _match_windows(bigrams: Column, template: Column, min_size_ratio: float) -> Column:
    """Score the template against each window of its size that shares enough bigrams to match.

    ``bigrams`` holds all the text's bigrams in order. A text shorter than the template is treated
    as a single window.
    """
    template_bigrams = template["bigrams"]
    span = least(template["n_words"] - 1, F.size(bigrams))
    hit_positions = transform(
        bigrams, lambda bigram, i: when(array_contains(template_bigrams, bigram), i)
    )
    min_hits = greatest(min_size_ratio * F.size(template_bigrams), lit(1))

    def score_window(start: Column) -> Column:
        window_bigrams = transform(
            sequence(start, start + span - 1), lambda i: get(bigrams, i)
        )
        dice = let(
            array_distinct(window_bigrams),
            lambda distinct: _dice_coefficient(distinct, template_bigrams),
        )
        return _build_match(-dice, span + 1, template["license"], start)

    def find_starts(hits: Column) -> Column:
        return find_dense_window_starts(hits, span, F.size(bigrams) - span, min_hits)

    return transform(let(array_compact(hit_positions), find_starts), score_window)


def _suppress_overlapping_matches(candidates: Column, n_words: Column) -> Column:
    """Greedily keep each match if most of its words are not covered by better matches."""

    def build_mask(marker: str, count: Column) -> Column:
        """Build a mask with one byte per word. Binary values can be indexed without a scan."""
        return repeat(lit(marker), count).cast("binary")

    def build_state(word_mask: Column, matches: Column) -> Column:
        return struct(word_mask.alias("words"), matches.alias("matches"))

    def merge_match(acc: Column, match: Column) -> Column:
        start = match["start"] + 1
        size = -match["negated_size"]
        span_mask = substring(acc["words"], start, size).cast("string")
        is_mostly_uncovered = 2 * length(replace(span_mask, lit(_TAKEN))) > size
        scored_license = struct(
            *(match[name].alias(name) for name in ("negated_dice", "license"))
        )
        word_mask = overlay(acc["words"], build_mask(_TAKEN, size), start)
        next_state = build_state(
            word_mask, array_union(acc["matches"], array(scored_license))
        )
        return when(is_mostly_uncovered, next_state).otherwise(acc)

    empty_matches = array().cast("array<struct<negated_dice: double, license: string>>")
    initial_state = build_state(build_mask(_FREE, n_words), empty_matches)
    return aggregate(sort_array(candidates), initial_state, merge_match)["matches"]
