"""Deduplicate boilerplate: keep long lines shared by many documents in only one of them.

A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    octet_length,
    percentile_approx,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shoptrail.functions.structs import expand_struct_once, unique_column_name
from shoptrail.llm.corpus import join_on_row_key, row_key, text_or_empty
from shoptrail.llm.line_runs import HASH_COLUMNS, LineHashStore
from shoptrail.llm.words import let
from shoptrail.operators.lookups import Lookup
from shoptrail.sources.scratch import WorkingTable, get_shared_folder

_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineDedupResult:
    """The lines to drop from each row. Texts are not shuffled as long as this lookup is small."""

    def __init__(
        self,
        documents: DataFrame,
        lines: DataFrame,
        store: LineHashStore,
        min_documents: int,
    ):
        totals = store.totals().filter(col("n_docs") >= min_documents)
        common_lines = Lookup(totals.select(*HASH_COLUMNS, "owner"), "common-lines")
        duplicates = common_lines.onto(lines, HASH_COLUMNS).filter(
            ~col("row_key.doc_id").eqNullSafe(col("owner"))
        )
        self._column = unique_column_name(documents, "lost_lines")
        lines_to_drop = duplicates.groupBy("row_key").agg(
            collect_set("line_no").alias(self._column)
        )
        self._marked = join_on_row_key(
            documents, Lookup(lines_to_drop, "lost-lines"), "left"
        )
        common_lines.release()

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, original ``n_lines``, ``n_dropped`` and ``kept_text``."""
        return self._marked.select(
            "doc_id",
            size(_split_lines()).cast("bigint").alias("n_lines"),
            coalesce(array_size(self._column), lit(0))
            .cast("bigint")
            .alias("n_dropped"),
            coalesce(self._kept_text(), lit("")).alias("kept_text"),
        )

    def documents(self) -> DataFrame:
        """Return all rows with deduplicated ``text``, updating any integer ``n_chars`` column."""
        cleaned = self._marked.withColumn("text", self._kept_text())
        if ("n_chars", "bigint") in cleaned.dtypes or (
            "n_chars",
            "int",
        ) in cleaned.dtypes:
            n_chars = when(isnull(self._column), col("n_chars")).otherwise(
                length("text")
            )
            cleaned = cleaned.withColumn("n_chars", n_chars)
        return cleaned.drop(self._column)

    def _kept_text(self) -> Column:
        def join_remaining_lines(lines: Column) -> Column:
            line_numbers = array_except(sequence(lit(0), size(lines) - 1), self._column)
            return array_join(
                transform(line_numbers, lambda line_no: lines[line_no]), "\n"
            )

        return when(isnull(self._column), col("text")).otherwise(
            let(_split_lines(), join_remaining_lines)
        )


def remove_common_lines(
    documents: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> LineDedupResult:
    """Deduplicate lines whose key occurs in at least ``min_documents`` documents.

    Keys shorter than ``min_length`` code points are ignored. For each key, only the largest
    ``doc_id`` containing it keeps those lines. Hashes are added to a temporary store in
    ``batches`` batches, by descending id; the batch count does not affect the result.

    A null or empty text counts as one empty line and is left unchanged. Rows are never removed,
    even if all their lines are dropped. Rows sharing an id count as one document but are cleaned
    separately. Rows with a null id are cleaned, but are not counted and never own a line. Empty
    input gives an empty result.
    """
    fractions = [i / batches for i in range(1, batches)] or [0.0]
    quantiles = percentile_approx("row_key.doc_id", fractions, 100)
    lines = WorkingTable(
        _hash_eligible_lines(documents, min_length), "line-hashes", borders=quantiles
    )
    boundaries = sorted(
        set((lines.figures["borders"] or [])[: batches - 1]), reverse=True
    )
    hashes = lines.rows.select(*HASH_COLUMNS, "row_key.doc_id")
    doc_id = col("doc_id")

    shared_folder = get_shared_folder(documents.sparkSession)
    store_name = shared_folder.new_child("line-runs")
    try:
        store = LineHashStore(documents.sparkSession, shared_folder / store_name)
        for i, (upper, lower) in enumerate(pairwise([2**63, *boundaries, -(2**63)])):
            store.add(f"batch-{i}", hashes.filter(doc_id.between(lower, upper - 1)))
        return LineDedupResult(documents, lines.rows, store, min_documents)
    finally:
        shared_folder.release_child(store_name)
        lines.release()


def remove_common_lines_incremental(
    batch: DataFrame,
    batch_name: str,
    store: LineHashStore,
    min_length: int = 40,
    min_documents: int = 5,
) -> LineDedupResult:
    """Add a batch to the persistent ``store`` and deduplicate it against all batches seen so far.

    Follows the rules of ``remove_common_lines``, except that a line is kept in the first batch that
    contained it. If ``batch_name`` is already in the store, the batch is cleaned without being
    counted again.
    """
    lines = WorkingTable(_hash_eligible_lines(batch, min_length), "line-hashes")
    try:
        store.add(batch_name, lines.rows.select(*HASH_COLUMNS, "row_key.doc_id"))
        return LineDedupResult(batch, lines.rows, store, min_documents)
    finally:
        lines.release()


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_eligible_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Return ``row_key``, ``line_no`` and the key hash for lines whose key meets ``min_length``."""
    stripped, key = col("stripped"), col("key")
    # On ASCII text, lower() is equivalent to translate() and much faster.
    is_ascii = octet_length(stripped) == col("length")
    lowercased = when(is_ascii, F.lower(stripped)).otherwise(
        translate(stripped, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return (
        documents.select(row_key(), _split_lines().alias("lines"))
        .select("row_key", posexplode_outer("lines").alias("line_no", "line"))
        .withColumn("stripped", btrim("line", lit(_WHITESPACE)))
        .select("*", expand_struct_once(struct(length(stripped).alias("length"))))
        .filter(col("length") >= min_length)
        .withColumn("key", lowercased)
        .select("row_key", "line_no", xxhash64(key), xxhash64(lit(1), key))
        .toDF("row_key", "line_no", *HASH_COLUMNS)
    )
