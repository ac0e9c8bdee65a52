"""Audit and compact the directories of per-batch partial counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shoptrail.operators.compaction import ConsolidatedCounts
from shoptrail.operators.events import union_by_kind
from shoptrail.plans.inputs import open_existing_count_stream, partial_counts
from shoptrail.schemas import COUNT_KEYS, KINDS, EventKind
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import read_stored_counts
from shoptrail.sources.versioned_table import VersionedTable


def compact_count_folders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    counts: str | None = None,
) -> DataFrame:
    """Compact each event kind's partial counts to one row per key, so reports scan less data.

    By default, the counts stored in ``data_dir`` are compacted into ``output``. If ``counts`` is
    set, the streaming counts there are compacted in place instead; the streams may keep running.
    """
    output_dir = resolve_job_folder(spark, output, "compacted-counts")

    def compact_kind(kind: EventKind) -> DataFrame:
        if counts:
            df = open_existing_count_stream(spark, kind, counts).compact()
        else:
            table = ConsolidatedCounts(spark, kind, f"{output_dir}/{kind.name}")
            df = table.publish(read_stored_counts(spark, data_dir, kind))
        return df.withColumnsRenamed(
            {kind.count_column: "total", "batch_id": "last_batch_id"}
        )

    return union_by_kind(compact_kind)


def superseded_folders(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """List the obsolete directories under a stopped job's ``output``.

    These are old table versions and batches that have been compacted. A job only deletes what it
    wrote in the same run, so pass this list to the storage system's own cleanup tools.
    """
    tables = Folder(spark, output).holders_of("version-1.json", depth=2)
    paths = [
        path
        for t in tables
        for path in VersionedTable(spark, t, "any int", []).superseded()
    ]
    for kind in KINDS:
        stream = open_existing_count_stream(spark, kind, output)
        compacted_batches = stream.counts.names_through(
            stream.compacted.through_batch()
        )
        paths += [stream.counts.folder / name for name in compacted_batches]
    return spark.createDataFrame([(path,) for path in paths], "path string")


def find_replayed_batches(partials: DataFrame, kind: EventKind) -> DataFrame:
    """Return batches that contain duplicate keys, with their stored and deduplicated totals."""
    key_stats = partials.groupBy("batch_id", *COUNT_KEYS).agg(
        count("*").alias("rows"),
        F.sum(kind.count_column).alias("stored"),
        F.max(kind.count_column).alias("largest"),
    )
    batch_stats = key_stats.groupBy("batch_id").agg(
        F.sum("rows").alias("stored_rows"),
        count("*").alias("distinct_pairs"),
        F.sum("stored").alias("stored_total"),
        F.sum("largest").alias("corrected_total"),
    )
    return batch_stats.filter(col("stored_rows") > col("distinct_pairs"))


def replayed_batch_audit(
    spark: SparkSession, data_dir: str, counts: str | None = None
) -> DataFrame:
    """Find batches that were appended more than once and measure how much they inflate reports."""
    return union_by_kind(
        lambda kind: find_replayed_batches(
            partial_counts(spark, data_dir, kind, counts), kind
        )
    )
