"""Five-stage pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes the session, the previous stage's output, and the data directory. All stages except
the last preserve the input columns. See the operators' docstrings for how null, empty and duplicate
rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.bpe import encode_and_decode
from shoptrail.llm.corpus import read_corpus_table, read_documents
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.line_dedup import remove_common_lines
from shoptrail.llm.quality import drop_low_quality
from shoptrail.llm.queries import WORD_TOKENIZER
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.tokenizer_file import TokenizerFile
from shoptrail.sources.scratch import WorkingTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a weighted vote of the quality rules."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping each in one document."""
    return remove_common_lines(docs).documents()


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain an item from the data directory's benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens``, ``ids`` and ``decoded`` text."""
    return encode_and_decode(docs, TokenizerFile.load(WORD_TOKENIZER))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    previous_table = None
    for name, stage in STAGES:
        stage_table = WorkingTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.release()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
