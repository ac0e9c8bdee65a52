"""Near-duplicate detection using SimHash fingerprints and vantage-point trees."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lower, lpad, struct
from xxhash import xxh64_intdigest

from shoptrail.functions.structs import unique_column_name
from shoptrail.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_words,
    to_utf8_buffers,
)
from shoptrail.llm.corpus import join_on_row_key, row_key, exclude_rows
from shoptrail.llm.vantage_points import find_spanning_edges
from shoptrail.operators.components import connected_components
from shoptrail.operators.lookups import Lookup
from shoptrail.sources.scratch import WorkingTable, materialize

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42

_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Each output row has ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the group's
    smallest ``doc_id``), ``component_size``, ``is_first`` (true for that id's row) and ``row_key``.

    A null text or a text without words has fingerprint zero and is grouped like any other.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if all ids in
    the group are null. Ties on id are broken by text hash. Empty input produces empty output.
    """
    fingerprinted = map_texts(
        documents,
        lambda texts: [fingerprints(texts, shingle_words).view(np.int64)],
        "fingerprint bigint",
        keep=[row_key()],
    )
    doc_fingerprints = materialize(fingerprinted, "fingerprints")
    sort_key = struct(isnull("row_key.doc_id").alias("has_no_id"), "row_key")
    # Deduplicate fingerprints so that all rows sharing one become a single graph node.
    nodes = WorkingTable(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        ),
        "distinct-fingerprints",
        count=count("*"),
    )
    edges = find_spanning_edges(nodes.rows, nodes.figures["count"], max_distance)
    group_lookup = _build_group_lookup(nodes.rows, connected_components(edges))
    nodes.release()
    first_row_key = coalesce("first.row_key", "row_key")
    return group_lookup.onto(doc_fingerprints, "fingerprint", "left").select(
        "row_key.doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        first_row_key["doc_id"].alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (first_row_key == col("row_key")).alias("is_first"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one copy of the first row of each group from ``group_near_duplicates``."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    duplicate_groups = groups.filter(col("component_size") > 1)
    repeated_first_keys = (
        duplicate_groups.filter("is_first")
        .groupBy("row_key")
        .count()
        .filter(col("count") > 1)
    )
    repeated_lookup = Lookup(
        repeated_first_keys.select("row_key"), "repeated-rows", count=count("*")
    )
    near_duplicate_keys = duplicate_groups.filter(~col("is_first")).select("row_key")
    unique_docs = exclude_rows(
        documents, near_duplicate_keys.union(repeated_lookup.rows)
    )
    if not repeated_lookup.figures["count"]:
        return unique_docs
    key_column = unique_column_name(documents, "key")
    repeated_docs = join_on_row_key(documents, repeated_lookup, "semi").withColumn(
        key_column, row_key()
    )
    return unique_docs.union(
        repeated_docs.dropDuplicates([key_column]).drop(key_column)
    )


def _build_group_lookup(nodes: DataFrame, components: DataFrame) -> Lookup:
    """Map each fingerprint in a multi-row group to the group's ``first`` row and ``size``."""
    joined = nodes.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = joined.filter(
        col("component").isNotNull() | (col("size") > 1)
    ).withColumn("component", coalesce("component", "fingerprint"))
    group_stats = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    members_with_stats = Lookup(group_stats, "groups").onto(
        members.drop("first", "size"), "component"
    )
    return Lookup(members_with_stats.drop("component"), "group-members")


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A
    shorter text has a single shingle containing all of its words.
    """
    hashes, offsets = _hash_shingles(texts, shingle_words)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    bin_offsets = 256 * offsets_to_segment_ids(offsets)
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in hash_bytes.T
    ]
    is_set = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<u8").ravel()


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = split_words(pc.ascii_lower(texts))
    data, starts = to_utf8_buffers(words)
    joined_words = np.insert(data, starts[1:], 0x20).tobytes()
    starts = starts + np.arange(len(starts))
    n_words = np.diff(word_offsets)
    offsets = lengths_to_offsets(
        np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    )
    text_ids = offsets_to_segment_ids(offsets)
    first_word = word_offsets[text_ids] + np.arange(len(text_ids)) - offsets[text_ids]
    end_word = np.minimum(first_word + shingle_words, word_offsets[text_ids + 1])
    spans = zip(
        memoryview(starts[first_word]), memoryview(starts[end_word] - 1), strict=True
    )
    hashes = (xxh64_intdigest(joined_words[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(text_ids)), offsets
