"""Base classes for tables that are updated incrementally by a stream."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, floor, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.functions.clock import DAY
from shoptrail.sources.files import Folder
from shoptrail.sources.scratch import scratch_scope
from shoptrail.sources.tables import read_if_present
from shoptrail.sources.versioned_table import VersionedTable
from shoptrail.streaming.running import Feed, StreamCheckpoint, start_stream, supervise


def collect_affected_days(df: DataFrame, *column_offsets: tuple[str, int]) -> set[int]:
    """Return the distinct epoch days of each timestamp column, shifted by its offset in seconds."""
    days = (
        floor((unix_seconds(column) + seconds) / DAY)
        for column, seconds in column_offsets
    )
    return {day for (day,) in df.select(explode(array(*days))).distinct().collect()}


class LiveTable(ABC):
    """A table under ``<output>/table``, with its stream's checkpoint in ``<output>/progress``.

    By default, rows are appended by Spark's file sink. The sink logs the files of each batch, so
    a row is stored exactly once across restarts.
    """

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        self.folder = Folder(spark, f"{output}/table")
        self.progress = StreamCheckpoint(spark, f"{output}/progress")

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        writer = self._sink(self._stream(feed).writeStream)
        return start_stream(writer, feed, self.progress, self.folder)

    def run(self, feed: Feed) -> DataFrame:
        """Run the stream until it terminates and return the resulting table."""
        supervise([self.start(feed)])
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch. Safe to call while the stream runs."""
        return read_if_present(self.folder.spark, self.folder.path, self.schema)

    @abstractmethod
    def _stream(self, feed: Feed) -> DataFrame:
        """Build the streaming DataFrame to write to the sink."""

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", self.folder.path)


class KeyedLiveTable(LiveTable):
    """A live table with one row per key, upserted by each batch.

    Each table version records the ID of its last applied batch. This identifies batches that are
    replayed after a crash, so every batch is applied exactly once.
    """

    keys: ClassVar[tuple[str, ...]]
    day_column: ClassVar[str | None] = None
    buckets: ClassVar[int | None] = None

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        layout = self.schema, self.keys, self.day_column, self.buckets
        self._table = VersionedTable(spark, self.folder.path, *layout)

    def read(self) -> DataFrame:
        return self._table.read()

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self._apply_once)

    def _apply_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self._table.notes().get("batch_id", -1):
            with scratch_scope():
                self._apply(batch_df, batch_id)
        else:
            # Already applied, but Spark's state store only advances if the batch is executed.
            batch_df.write.format("noop").mode("append").save()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a batch to the table. By default, its rows are upserted unchanged."""
        self._upsert(batch_df, batch_id)

    def _upsert(self, df: DataFrame, batch_id: int) -> None:
        self._table.upsert(df, {"batch_id": batch_id})
