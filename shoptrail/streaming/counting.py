"""Streams that aggregate messages into per-batch counts by country and category."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.functions.money import EURO_RATE, Rate
from shoptrail.operators.compaction import ConsolidatedCounts
from shoptrail.operators.counts import sum_partial_counts, count_messages
from shoptrail.operators.geolocation import Locator
from shoptrail.schemas import COUNT_KEYS, MESSAGE_SCHEMA, EventKind
from shoptrail.sources.batch_folder import BatchPartitionedTable
from shoptrail.sources.scratch import scratch_scope
from shoptrail.sources.versioned_table import VersionedTable
from shoptrail.streaming.running import Feed, StreamCheckpoint, start_stream

PREVIEW_ROWS = 20

_QUARANTINE_SCHEMA = (
    StructType(list(MESSAGE_SCHEMA)).add("error", "string").add("batch_id", "long")
)

log = logging.getLogger(__name__)


class OnError(StrEnum):
    """How a count stream handles a failed batch."""

    FAIL = "fail"
    QUARANTINE = "quarantine"


@dataclass(frozen=True)
class CountOptions:
    """Options for a count stream.

    ``FAIL`` terminates the stream, and a restart retries the batch. ``QUARANTINE`` quarantines the
    batch's messages and continues. ``preview`` prints the first counts of each batch.
    ``after_write`` is called with each batch ID once its counts are written, for validation or
    notification; the batch fails if it raises.
    """

    rate: Rate = EURO_RATE
    on_error: OnError = OnError.FAIL
    preview: bool = False
    after_write: Callable[[int], None] | None = None


DEFAULT_OPTIONS = CountOptions()


class CountStream:
    """Count stream for one event kind, with its folders under ``<output>/<kind>``.

    ``counts`` holds the partial counts, ``progress`` the checkpoint, ``quarantine`` the messages
    of failed batches and ``recovered`` their counts once they are reprocessed. After a
    compaction, ``compacted`` supersedes the older batches in ``counts``.
    """

    def __init__(self, spark: SparkSession, kind: EventKind, output: str):
        base_path = f"{output}/{kind.name}"
        totals_schema = (
            f"country string, product_category string, {kind.measures.toDDL()}"
        )
        self.kind = kind
        self.counts = BatchPartitionedTable(
            spark, f"{base_path}/counts", kind.count_schema
        )
        self.quarantine = BatchPartitionedTable(
            spark, f"{base_path}/quarantine", _QUARANTINE_SCHEMA
        )
        self.recovered = VersionedTable(
            spark, f"{base_path}/recovered", totals_schema, COUNT_KEYS
        )
        self.compacted = ConsolidatedCounts(spark, kind, f"{base_path}/compacted")
        self.progress = StreamCheckpoint(spark, f"{base_path}/progress")

    def start(
        self, feed: Feed, locator: Locator, options: CountOptions = DEFAULT_OPTIONS
    ) -> StreamingQuery:
        """Start counting messages of this event kind, or resume from the checkpoint."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                self._count(batch_df, batch_id, locator, options)
            except Exception as error:
                if options.on_error == OnError.FAIL:
                    raise
                self._set_aside(batch_df, batch_id, error)
            else:
                # An earlier attempt may have quarantined this batch just before a crash.
                self.quarantine.retract(batch_id)

        writer = feed.messages(self.kind).writeStream.foreachBatch(process_batch)
        outputs = (
            self.counts.folder,
            self.quarantine.folder,
            self.compacted.table.folder,
        )
        return start_stream(writer, feed, self.progress, *outputs)

    def recover(self, locator: Locator, rate: Rate = EURO_RATE) -> None:
        """Count the quarantined messages. Idempotent: reruns never double-count."""
        is_committed = col("batch_id") <= self.progress.last_completed_batch()
        quarantined_df = self.quarantine.read().filter(is_committed)
        self.recovered.replace(count_messages(quarantined_df, self.kind, locator, rate))

    def compact(self) -> DataFrame:
        """Compact the committed batches into one row per key and return the result.

        Reports then skip these batches, even if one is replayed. Superseded files are released
        only if this instance wrote them; a report that is still reading them fails rather than
        returning incorrect results.
        """
        last_batch_id = max(
            self.progress.last_completed_batch(), self.compacted.through_batch()
        )
        committed_df = self.counts.read().filter(col("batch_id") <= last_batch_id)
        compacted_df = self.compacted.publish(
            self.compacted.with_later(committed_df), through_batch=last_batch_id
        )
        self.counts.release_through(last_batch_id)
        self.compacted.table.release_superseded()
        return compacted_df

    def partial_counts(self) -> DataFrame:
        """Return all partial counts that a report should sum, both streamed and recovered."""
        stream_counts = self.compacted.with_later(self.counts.read())
        return stream_counts.unionByName(
            self.recovered.read(), allowMissingColumns=True
        )

    def totals(self) -> DataFrame:
        """Sum the partial counts into one row per country and category."""
        return sum_partial_counts(
            COUNT_KEYS, [self.kind.count_column], self.partial_counts()
        )

    def _count(
        self,
        batch_df: DataFrame,
        batch_id: int,
        locator: Locator,
        options: CountOptions,
    ) -> None:
        with scratch_scope():
            self.counts.write(
                batch_id, count_messages(batch_df, self.kind, locator, options.rate)
            )
        log.info("Counted %s batch %d", self.kind.name, batch_id)
        if options.preview:
            self.counts.read_batch(batch_id).show(PREVIEW_ROWS)
        if options.after_write:
            options.after_write(batch_id)

    def _set_aside(self, batch_df: DataFrame, batch_id: int, error: Exception) -> None:
        log.warning("Quarantining %s batch %d: %r", self.kind.name, batch_id, error)
        self.counts.retract(batch_id)
        reason = lit(f"{type(error).__name__}: {error}")
        self.quarantine.write(batch_id, batch_df.withColumn("error", reason))
