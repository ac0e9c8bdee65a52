"""Readers for text corpus tables, and row keys for identifying documents.

Document operators require only ``doc_id`` and ``text``. Reporting operators ignore all other
columns; operators that filter or rewrite documents pass them through, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from shoptrail.functions.structs import unique_column_name
from shoptrail.operators.lookups import Lookup
from shoptrail.sources.files import Folder

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, either a single file or a possibly empty directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table.

    A single file often has only one row group, so it is repartitioned to use all cores.
    """
    documents_df = read_corpus_table(spark, data_dir, "documents")
    if Folder(spark, data_dir).has_file("documents.parquet"):
        return documents_df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return documents_df


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash, as ids may be null or duplicated.

    The key is a struct, so joins on it match even when ``doc_id`` is null.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def join_on_row_key(documents_df: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    """Join a lookup whose first column is a ``row_key``. Small lookups avoid shuffling the text."""
    join_key = unique_column_name(documents_df, "key")
    renamed_lookup = lookup.named(join_key, *lookup.rows.columns[1:])
    return renamed_lookup.onto(
        documents_df.withColumn(join_key, row_key()), join_key, how
    ).drop(join_key)


def exclude_rows(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``excluded_df``."""
    return join_on_row_key(
        documents_df, Lookup(excluded_df.select("row_key"), "unwanted-rows"), "anti"
    )
