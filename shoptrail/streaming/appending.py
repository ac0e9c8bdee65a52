"""Append-only streaming tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, sha2, unhex, window
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.functions.clock import add_duration, utc_date
from shoptrail.functions.money import EURO_RATE, Rate
from shoptrail.operators.events import enrich_events, filter_successful
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.messages import decode
from shoptrail.schemas import MESSAGE_KEYS, PLACE_FIELDS, PURCHASE, VIEW, EventKind
from shoptrail.sources.day_folder import DatePartitionedTable
from shoptrail.sources.scratch import materialize, scratch_scope
from shoptrail.streaming.live_table import LiveTable
from shoptrail.streaming.running import Feed

WATERMARK_DELAY = "2 hours"

# Spark's watermark starts at the epoch. This whole-day offset moves any message timestamp past it.
_EPOCH_SHIFT = timedelta(days=730_000)


def _enriched_schema(kind: EventKind) -> str:
    types = {field.name: field.dataType.simpleString() for field in kind.schema}
    types |= dict.fromkeys(kind.money_fields, "double") | dict.fromkeys(
        PLACE_FIELDS, "string"
    )
    if kind == PURCHASE:
        types["total_price"] = "double"
    event_columns = (
        f"{name} {types[name]}" for name in types if name not in kind.request_fields
    )
    return ", ".join(
        ["partition_id bigint, msg_offset bigint, event_date date", *event_columns]
    )


class EnrichedEvents(LiveTable):
    """Successful events of one kind, enriched with euro amounts and location.

    The table is partitioned by event date and batch ID, so a replayed batch overwrites its own rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        kind: EventKind,
        locator: Locator,
        rate: Rate = EURO_RATE,
        locator_columns: tuple[str, ...] = (),
    ):
        """``locator_columns`` gives the DDL for columns the locator adds beyond ``PLACE_FIELDS``."""
        super().__init__(spark, output)
        self._kind = kind
        self._locator = locator
        self._rate = rate
        schema = ", ".join(
            [_enriched_schema(kind), *locator_columns, "batch_id bigint"]
        )
        self._table = DatePartitionedTable(
            spark, self.folder.path, schema, then_by=["batch_id"]
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def _stream(self, feed: Feed) -> DataFrame:
        return decode(feed.messages(self._kind), self._kind, keep=MESSAGE_KEYS)

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        partition_columns = {
            "event_date": utc_date("timestamp"),
            "batch_id": lit(batch_id),
        }
        with scratch_scope():
            enriched_df = enrich_events(batch_df, self._kind, self._locator, self._rate)
            self._table.replace_partitions(enriched_df.withColumns(partition_columns))


class DistinctPurchases(LiveTable):
    """Successful purchases, deduplicated no matter how often or how late they are redelivered.

    The deduplication key is the message's SHA-256 digest. Duplicates share an event date, so each
    batch is anti-joined against only the matching date partitions of the output table. This avoids
    unbounded streaming state and makes batch replays idempotent.
    """

    schema = f"digest binary, {_enriched_schema(PURCHASE)}"

    def __init__(
        self, spark: SparkSession, output: str, locator: Locator, rate: Rate = EURO_RATE
    ):
        super().__init__(spark, output)
        self._locator, self._rate = locator, rate
        self._table = DatePartitionedTable(spark, self.folder.path, self.schema)

    def _stream(self, feed: Feed) -> DataFrame:
        messages = feed.messages(PURCHASE).withColumn(
            "digest", unhex(sha2("value", 256))
        )
        return filter_successful(
            decode(messages, PURCHASE, keep=["digest", *MESSAGE_KEYS])
        )

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(lambda batch_df, _: self._store_unseen(batch_df))

    def _store_unseen(self, batch_df: DataFrame) -> None:
        new_df = batch_df.dropDuplicates(["digest"]).withColumn(
            "event_date", utc_date("timestamp")
        )
        with scratch_scope():
            if not self.folder.is_empty():
                new_df = materialize(new_df, "distinct-purchases")
                # A date partition is much larger than a batch, so filter it before the shuffle.
                digest_lookup = Lookup(new_df.select("digest"), "digests")
                existing_df = digest_lookup.onto(
                    self._table.read_days(new_df), "digest", "semi"
                )
                new_df = new_df.join(existing_df, "digest", "anti")
            self._table.append(
                enrich_events(new_df, PURCHASE, self._locator, self._rate)
            )


class ClosedWindows(LiveTable):
    """Final view counts per category and hour, emitted once the watermark passes the window end.

    A window closes on a view timestamped ``WATERMARK_DELAY`` past its end. Spark then appends its
    counts, evicts its state and drops late events, so memory stays bounded. For any feed, each
    batch reads the whole backlog; otherwise a later message could close an earlier one's window.
    """

    schema = "window_start timestamp, product_category string, total_views bigint"

    def _stream(self, feed: Feed) -> DataFrame:
        fields = ["timestamp", "product_category", "response_code"]
        views = decode(feed.messages(VIEW, whole_backlog=True), VIEW, fields)
        window_start = add_duration("window.start", -_EPOCH_SHIFT).alias("window_start")
        return (
            filter_successful(views, "timestamp")
            .withColumn("timestamp", add_duration("timestamp", _EPOCH_SHIFT))
            .withWatermark("timestamp", WATERMARK_DELAY)
            .groupBy(window("timestamp", "1 hour"), "product_category")
            .agg(count("*").alias("total_views"))
            .select(window_start, "product_category", "total_views")
        )
