"""Detect benchmark contamination in documents, including reformatted or lightly edited items.

1. Compute a SimHash fingerprint for each sliding window with the same word count as an item.
2. Split each fingerprint into eight blocks. A fingerprint within Hamming radius r of an item's
   differs by at most r // 8 bits in some block, so an equi-join on those variants of the item's
   blocks finds every such window (multi-index hashing; Norouzi, Punjani and Fleet, 2012).
3. Verify candidates by the weighted Jaccard similarity of their shingles. A shingle found in n
   distinct items has weight 1 / (1 + ln n), which down-weights shared instructions. All other
   shingles have weight 1.

A window's similarity is bounded by the fraction of its shingles that occur in the benchmark. This
prunes nearly all windows before fingerprinting without changing the result.
Only built-in functions and joins are used.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    getbit,
    greatest,
    least,
    lit,
    log,
    min_by,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from shoptrail.functions.structs import expand_struct_once
from shoptrail.llm.corpus import row_key, text_or_empty, exclude_rows
from shoptrail.llm.words import (
    find_dense_window_starts,
    shingle_hash_at,
    shingles,
    word_hashes,
)
from shoptrail.operators.lookups import Lookup
from shoptrail.sources.scratch import materialize

_BLOCKS, _BLOCK_BITS = 8, 8
_EPSILON = 1e-9


class BenchmarkIndex:
    """Lookup tables for matching documents against benchmark items.

    ``wording`` hashes the words of an item or one of its lines, so duplicates are indexed once.
    """

    def __init__(
        self, benchmark: DataFrame, shingle_words: int, radius: int, min_line_words: int
    ):
        parts = concat(array(text_or_empty()), split(text_or_empty(), "\n"))
        is_whole, size = col("is_whole"), col("size")
        items = materialize(
            benchmark.select("item_id", posexplode(parts).alias("part", "text"))
            .withColumns(
                {"is_whole": col("part") == 0, "words": word_hashes(col("text"))}
            )
            .withColumns({"wording": xxhash64("words"), "size": F.size("words")})
            .filter((size >= shingle_words) & (is_whole | (size >= min_line_words))),
            "benchmark-items",
        )
        self.item_ids = Lookup(
            items.select("wording", "item_id").distinct(), "item-ids"
        )

        wordings = items.groupBy("wording", "size", "words").agg(
            F.max(is_whole).alias("is_whole")
        )
        shingle = explode(shingles(col("words"), shingle_words))
        grouped_shingles = wordings.withColumn("shingle", shingle).groupBy(
            "wording", size, "shingle", is_whole
        )
        self.held = Lookup(
            grouped_shingles.agg(F.count("*").alias("in_item")), "item-shingles"
        )
        weight = 1 / (1 + log(count_if(is_whole)))
        weights = self.held.rows.groupBy("shingle").agg(
            weight.alias("weight"), collect_set(size).alias("sizes")
        )
        self.shingles = Lookup(weights, "benchmark-shingles")

        by_wording = self.shingles.onto(self.held.rows, "shingle").groupBy("wording")
        totals = by_wording.agg(
            F.sum(col("weight") * col("in_item")).alias("item_weight")
        )
        is_distinctive = is_whole | (
            col("item_weight") >= min_line_words - shingle_words + 1
        )
        flip_masks = explode(lit(_generate_bit_masks(radius // _BLOCKS))).alias("flip")
        variants = (
            _explode_fingerprint_blocks(
                wordings.join(totals, "wording").filter(is_distinctive),
                "item_fingerprint",
            )
            .select("*", flip_masks)
            .withColumn("bits", col("bits").bitwiseXOR(col("flip")))
        )
        self.blocks = Lookup(variants.drop("words", "flip"), "item-blocks")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 15,
    min_line_words: int = 8,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    A question can leak without its answer, so an item's lines are also matched individually if
    their shingle weight is at least that of ``min_line_words`` words unique to the item.

    The output columns are ``doc_id``, ``item_id``, the best window's ``first_word`` (zero-based),
    ``n_words``, ``distance`` (Hamming) and ``similarity``, and ``row_key``. The best window is the
    longest, then the most similar, then the earliest. Words are case-insensitive runs of letters
    and digits.

    Texts and items that are null or have fewer than ``shingle_words`` words never match. A text
    shorter than an item is compared as a whole; a longer one is compared window by window.
    Duplicate rows are reported once, and null ids are treated like any other id. Empty input
    returns an empty DataFrame.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    index = BenchmarkIndex(benchmark, shingle_words, radius, min_line_words)
    texts = documents.select(row_key(), text_or_empty())
    windows = materialize(
        _find_candidate_windows(texts, index, shingle_words, min_similarity), "windows"
    )
    # Deduplicate so a passage shared across documents is fingerprinted and verified only once.
    passages = windows.select("passage", "size", "words").dropDuplicates(["passage"])
    scored = _score_candidates(
        _match_within_radius(passages, index, radius), index, shingle_words
    )
    matches = Lookup(
        scored.filter(col("similarity") >= min_similarity), "matching-passages"
    )
    sort_key = struct(-col("size"), -col("similarity"), "first_word")
    window = struct(
        "first_word", col("size").alias("n_words"), "distance", "similarity"
    )
    return (
        index.item_ids.onto(matches.onto(windows.drop("words"), "passage"), "wording")
        .groupBy("row_key", "item_id")
        .agg(min_by(window, sort_key).alias("best"))
        .select("row_key.doc_id", "item_id", "best.*", "row_key")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows containing a benchmark item. ``options`` are passed to ``find_contamination``."""
    return exclude_rows(documents, find_contamination(documents, benchmark, **options))


def _find_candidate_windows(
    texts: DataFrame, index: BenchmarkIndex, shingle_words: int, min_similarity: float
) -> DataFrame:
    """Return the ``words`` of each window sharing enough shingles with items of its ``size``."""
    words, size = col("words"), col("size")
    tokenized = expand_struct_once(struct(word_hashes(col("text")).alias("words")))
    positions = (
        texts.select("row_key", tokenized)
        .select("*", posexplode(words).alias("position", "word"))
        .select(
            "row_key",
            "position",
            F.size(words).alias("n_words"),
            shingle_hash_at(words, col("position"), shingle_words).alias("shingle"),
        )
    )
    hits = (
        index.shingles.onto(positions, "shingle")
        .withColumn("size", explode("sizes"))
        .groupBy("row_key", "n_words", "size")
        .agg(sort_array(collect_set("position")).alias("hits"))
    )
    last_start = greatest(col("n_words") - size, lit(0))
    # A text shorter than the item is a single window, so cap the span at its own shingle count.
    span = least(size, col("n_words")) - (shingle_words - 1)
    starts = find_dense_window_starts(
        col("hits"), span, last_start, min_similarity * span - _EPSILON
    )
    window_starts = hits.select("row_key", "size", starts.alias("starts")).filter(
        F.size("starts") > 0
    )
    return (
        Lookup(window_starts, "window-starts")
        .onto(texts, "row_key")
        .select("row_key", "size", "starts", tokenized)
        .withColumn("first_word", explode("starts"))
        .withColumn("words", F.slice(words, col("first_word") + 1, size))
        .select(
            "row_key",
            "first_word",
            "size",
            "words",
            xxhash64(size, words).alias("passage"),
        )
    )


def simhash(hashes: Column) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in more than half of ``hashes``."""

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        votes = aggregate(
            hashes, lit(0), lambda total, value: total + getbit(value, bit)
        )
        return shiftleft(acc, 1).bitwiseOR((2 * votes > F.size(hashes)).cast("bigint"))

    return aggregate(
        sequence(lit(63), lit(0)), lit(0).cast("bigint"), append_majority_bit
    )


def _split_fingerprint(fingerprint: Column) -> Column:
    shifted = (shiftright(fingerprint, block * _BLOCK_BITS) for block in range(_BLOCKS))
    return array(*(bits.bitwiseAND(2**_BLOCK_BITS - 1) for bits in shifted))


def _explode_fingerprint_blocks(df: DataFrame, output_col: str) -> DataFrame:
    """Add the SimHash of ``words`` and explode it into one row per ``block`` with its ``bits``."""
    fingerprinted = df.select(
        "*", expand_struct_once(struct(simhash(col("words")).alias(output_col)))
    )
    return fingerprinted.select(
        "*", posexplode(_split_fingerprint(col(output_col))).alias("block", "bits")
    )


def _generate_bit_masks(max_bits: int) -> list[int]:
    """Return every block-sized mask with at most ``max_bits`` bits set."""
    single_bits = [1 << bit for bit in range(_BLOCK_BITS)]
    return [
        sum(bits)
        for count in range(max_bits + 1)
        for bits in combinations(single_bits, count)
    ]


def _match_within_radius(
    passages: DataFrame, index: BenchmarkIndex, radius: int
) -> DataFrame:
    """Return distinct passage/wording pairs of equal size within the Hamming ``radius``."""
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = transform(
        _split_fingerprint(diff_bits), lambda bits: bit_count(bits) <= radius // _BLOCKS
    )
    is_first_match = array_position(block_matches, True) == col("block") + 1
    return (
        index.blocks.onto(
            _explode_fingerprint_blocks(passages, "fingerprint"),
            ["size", "block", "bits"],
        )
        .withColumn("distance", bit_count(diff_bits))
        .filter((col("distance") <= radius) & is_first_match)
    )


def _score_candidates(
    candidates: DataFrame, index: BenchmarkIndex, shingle_words: int
) -> DataFrame:
    """Compute each candidate's exact weighted Jaccard ``similarity`` over shingle multisets."""
    pair_cols = ["passage", "wording", "size", "distance", "item_weight"]
    shingle = explode(shingles(col("words"), shingle_words))
    shingle_counts = (
        candidates.select(*pair_cols, shingle.alias("shingle"))
        .groupBy(*pair_cols, "shingle")
        .agg(F.count("*").alias("in_window"))
    )
    joined = index.held.onto(
        index.shingles.onto(shingle_counts, "shingle", "left"),
        ["wording", "size", "shingle"],
        "left",
    )
    weight = coalesce("weight", lit(1.0))
    in_item = coalesce("in_item", lit(0))
    intersection = F.sum(weight * least("in_window", in_item))
    union = F.sum(weight * col("in_window")) + col("item_weight") - intersection
    # Round so that floating-point summation order does not affect tie-breaking.
    similarities = joined.groupBy(*pair_cols).agg(
        F.round(intersection / union, 9).alias("similarity")
    )
    return similarities.select("passage", "wording", "distance", "similarity")
