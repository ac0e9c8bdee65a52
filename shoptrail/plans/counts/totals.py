"""Count tables maintained by batch jobs: running totals and counts by event date."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at

from shoptrail.functions.clock import utc_date, utc_midnight
from shoptrail.operators.counts import count_messages, counts_by_kind, aggregate_traffic
from shoptrail.operators.events import filter_date_range, filter_successful
from shoptrail.operators.geolocation import Locator
from shoptrail.plans.inputs import read_archived_events, build_country_locator
from shoptrail.schemas import COUNT_KEYS, KINDS, EventKind
from shoptrail.sources.day_folder import DatePartitionedTable
from shoptrail.sources.scratch import WorkingTable, resolve_job_folder
from shoptrail.sources.tables import read_messages, read_stored_counts
from shoptrail.sources.versioned_table import VersionedTable

_TOTALS_SCHEMA = "country string, product_category string, total_views bigint, total_purchases bigint"


class RunningTotals:
    """All-time views and purchases per country and category, updated incrementally.

    The last merged offset of each topic partition is committed atomically with the totals, so no
    message is merged twice, and a partition whose copy lags catches up in a later run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _TOTALS_SCHEMA, COUNT_KEYS)

    def start_from(self, *partials: DataFrame) -> None:
        """Initialize the table from historical partial counts if it does not exist."""
        if not self.table.exists():
            self.table.replace(aggregate_traffic(COUNT_KEYS, *partials))

    def applied(self, kind: EventKind) -> dict[int, int]:
        """Return the last committed offset for each partition of the event kind's topic."""
        return dict(self.table.notes().get(f"{kind.name}_offsets", []))

    def merge(
        self,
        topics: Mapping[EventKind, DataFrame],
        locator: Locator,
        end: datetime | None = None,
    ) -> bool:
        """Merge each partition through its last message before ``end``, or in full if unset.

        Return False if there are no new messages to merge.
        """
        counts, metadata = [], {}
        for kind, messages in topics.items():
            committed_offsets = self.applied(kind)
            pending = messages.filter(~_is_within_offsets(committed_offsets))
            eligible = pending.filter(col("received_at") < end) if end else pending
            end_offsets = dict(
                eligible.groupBy("partition_id").agg(F.max("msg_offset")).collect()
            )
            metadata[f"{kind.name}_offsets"] = list(
                (committed_offsets | end_offsets).items()
            )
            if end_offsets:
                counts.append(
                    count_messages(
                        pending.filter(_is_within_offsets(end_offsets)), kind, locator
                    )
                )
        if counts:
            totals = aggregate_traffic(COUNT_KEYS, self.table.read(), *counts)
            self.table.replace(totals, self.table.notes() | metadata)
        return bool(counts)


def _is_within_offsets(offsets: Mapping[int, int]) -> Column:
    """Check whether a message's offset is at or below the given offset for its partition."""
    arrays = (
        lit(list(items)).cast("array<bigint>") for items in (offsets, offsets.values())
    )
    max_offset = try_element_at(map_from_arrays(*arrays), col("partition_id"))
    return (col("msg_offset") <= max_offset).eqNullSafe(True)


def merge_new_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: date = date(2025, 3, 10),
) -> DataFrame:
    """Merge new message counts into running totals initialized from the stored history.

    Messages received since the last run are processed in two batches: before ``split`` and from
    ``split`` onward. The second is submitted twice to mimic a scheduler retry, which is a no-op.
    """
    totals = RunningTotals(spark, resolve_job_folder(spark, output, "running-totals"))
    totals.start_from(*(read_stored_counts(spark, data_dir, kind) for kind in KINDS))
    topics = {kind: read_messages(spark, data_dir, kind) for kind in KINDS}
    locator = build_country_locator(spark, data_dir)
    for end in (utc_midnight(split), None, None):
        totals.merge(topics, locator, end)
    return totals.table.read()


class DailyCounts:
    """Views and purchases per event date, country and category, partitioned by date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatePartitionedTable(
            spark, path, f"event_date date, {_TOTALS_SCHEMA}"
        )

    def rebuild(
        self,
        events: DataFrame,
        locator: Locator,
        first_day: date | None = None,
        last_day: date | None = None,
    ) -> None:
        """Recompute and overwrite only the partitions from ``first_day`` to ``last_day``.

        Without bounds, everything is recomputed, including events with a null timestamp. Counts
        are deleted for days that no longer have a successful event.
        """
        located = locator.locate(
            filter_successful(filter_date_range(events, first_day, last_day))
        )
        grouped = located.groupBy(
            utc_date("timestamp").alias("event_date"), *COUNT_KEYS
        )
        counts = WorkingTable(grouped.agg(*counts_by_kind()), "daily-counts")
        self.table.replace_days(counts.rows, first_day, last_day)
        counts.release()


def backfill_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill daily counts from the archive, for a date range or for all dates.

    If ``last_day`` is unset, the latest day is recomputed at the end from a fresh read of the
    archive, because events for that day keep arriving during a long backfill.
    """
    daily = DailyCounts(spark, resolve_job_folder(spark, output, "daily-counts"))
    locator = build_country_locator(spark, data_dir)
    daily.rebuild(read_archived_events(spark, data_dir), locator, first_day, last_day)
    if last_day is None and (latest_day := daily.table.newest_day()):
        daily.rebuild(
            read_archived_events(spark, data_dir), locator, latest_day, latest_day
        )
    return daily.table.read()
