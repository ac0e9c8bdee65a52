"""Queries that run each operator with its production settings on a full table in a data directory.

Queries that can be expressed in SQL have a DuckDB equivalent in ``<query>.sql`` next to this module.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from shoptrail.llm.bpe import encode_and_decode
from shoptrail.llm.chat import format_chats
from shoptrail.llm.corpus import read_corpus_table, read_documents
from shoptrail.llm.decontamination import find_contamination
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.line_dedup import remove_common_lines
from shoptrail.llm.pseudo_likelihood import fit_masked_model, score_documents
from shoptrail.llm.quality import assess_quality
from shoptrail.llm.simhash import group_near_duplicates
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.llm.tokenizer_file import TokenizerFile
from shoptrail.sources.scratch import resolve_job_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_LENGTH = 1024


def packed_token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token ids, then read it back and checksum each document."""
    folder = resolve_job_folder(spark, output, "token-ids")
    tokenizer = TokenizerFile.load(WORD_TOKENIZER)
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_files(documents, folder, tokenizer, END_OF_DOCUMENT_ID)
    stored_tokens = read_token_files(spark, folder, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations with their training spans, skipping any contained in a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", "fingerprint", "component_id", "component_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document using the weighted votes of the quality rules."""
    return assess_quality(read_documents(spark, data_dir)).verdicts.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "objections"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents, and hash each document's remaining text."""
    report = remove_common_lines(read_documents(spark, data_dir)).report()
    return report.withColumn("kept_sha256", sha2("kept_text", 256)).drop("kept_text")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose text or notice appears in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    tokenizer = TokenizerFile.load(WORD_TOKENIZER)
    return encode_and_decode(
        read_documents(spark, data_dir), tokenizer, as_bytes=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and use it to score each one."""
    documents = read_documents(spark, data_dir)
    return score_documents(documents, fit_masked_model(documents))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and its position."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).drop(
        "row_key"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(
        read_documents(spark, data_dir), TokenizerFile.load(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)


QUERIES = (
    packed_token_files,
    rendered_chats,
    simhash_groups,
    quality_verdicts,
    deduplicated_lines,
    document_licenses,
    bpe_round_trip,
    pseudo_likelihood_scores,
    benchmark_leaks,
    document_token_counts,
)


def stated_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB statement, if any. It expects views named after the tables."""
    sql_file = files(__package__) / f"{query.__name__}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
