"""Compact per-batch partial counts into one row per key without changing report results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.operators.counts import sum_partial_counts
from shoptrail.schemas import COUNT_KEYS, EventKind
from shoptrail.sources.versioned_table import VersionedTable


class TotalsMismatchError(RuntimeError):
    """Raised when consolidated totals do not match the source partial counts."""


def consolidate(partials: DataFrame, kind: EventKind) -> DataFrame:
    """Aggregate to one row per key, with the latest ``batch_id`` and a ``merged_rows`` count.

    The result is itself a table of partial counts, so reports read it like the original and
    consolidation is idempotent.
    """
    merged_rows = col("merged_rows") if "merged_rows" in partials.columns else lit(None)
    return partials.groupBy(*COUNT_KEYS).agg(
        *(F.sum(name).alias(name) for name in kind.measures.names),
        F.sum(coalesce(merged_rows, lit(1))).alias("merged_rows"),
        F.max("batch_id").alias("batch_id"),
    )


class ConsolidatedCounts:
    """A versioned table of consolidated counts for one event kind."""

    def __init__(self, spark: SparkSession, kind: EventKind, path: str):
        schema = f"""
            country string, product_category string, {kind.measures.toDDL()},
            merged_rows bigint, batch_id bigint
        """
        self.table = VersionedTable(spark, path, schema, COUNT_KEYS)
        self._kind = kind

    def publish(self, partials: DataFrame, through_batch: int = -1) -> DataFrame:
        """Replace and return the table, committing only after the written totals are validated.

        ``through_batch`` is the id of the last streaming micro-batch that the new version covers.
        """
        self.table.replace(
            consolidate(partials, self._kind),
            notes={"through_batch": through_batch},
            check=lambda written_df: self._check_totals(partials, written_df),
        )
        return self.table.read()

    def through_batch(self) -> int:
        return self.table.notes().get("through_batch", -1)

    def with_later(self, batches: DataFrame) -> DataFrame:
        """Union the table with the rows of streaming ``batches`` that it does not cover yet."""
        consolidated_df, metadata = self.table.read_with_notes()
        unconsolidated_df = batches.filter(
            col("batch_id") > metadata.get("through_batch", -1)
        )
        return consolidated_df.unionByName(unconsolidated_df, allowMissingColumns=True)

    def _check_totals(self, partials: DataFrame, written_df: DataFrame) -> None:
        count_col = self._kind.count_column
        negated_df = written_df.withColumn(count_col, -col(count_col))
        if (
            not sum_partial_counts(COUNT_KEYS, [count_col], partials, negated_df)
            .filter(col(count_col) != 0)
            .isEmpty()
        ):
            raise TotalsMismatchError(
                f"The counts written to {self.table.folder.path} were held back."
            )
