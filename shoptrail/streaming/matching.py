"""Match purchases to their preceding views across the two live streams."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, count, explode, lit

from shoptrail.functions.clock import add_duration, utc_date
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.events import union_views_and_purchases, filter_successful
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.messages import decode
from shoptrail.operators.time_joins import count_in_lookback_window
from shoptrail.schemas import KINDS, MESSAGE_KEYS, VISITOR_PRODUCT_KEYS
from shoptrail.sources.day_folder import DatePartitionedTable
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.live_table import KeyedLiveTable, collect_affected_days
from shoptrail.streaming.running import Feed

MATCH_WINDOW = timedelta(minutes=30)

_VISITOR_PRODUCT_TIME_KEYS = [*VISITOR_PRODUCT_KEYS, "timestamp"]
_VIEW_HISTORY_SCHEMA = """
    user_id string, product_id string, timestamp timestamp, weight bigint,
    event_date date, batch_id bigint
"""


def _event_dates_in_window(offset: timedelta) -> Column:
    """Emit an ``event_date`` for each distinct date of ``timestamp`` and ``timestamp + offset``."""
    dates = array_distinct(
        array(utc_date("timestamp"), utc_date(add_duration("timestamp", offset)))
    )
    return explode(dates).alias("event_date")


class ViewPurchaseMatches(KeyedLiveTable):
    """Counts the buyer's views of the product in the 30 minutes before each purchase.

    Either side may arrive first and arbitrarily late, which rules out a watermarked join. Instead,
    views are stored under ``<output>/views``, partitioned by date. Each batch counts views for its
    own purchases and recomputes the counts of stored purchases that its views may match.
    """

    schema = (
        "partition_id bigint, msg_offset bigint, user_id string, product_id string, "
        "timestamp timestamp, matching_views bigint, last_view timestamp"
    )
    keys = MESSAGE_KEYS
    day_column = "timestamp"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._history = DatePartitionedTable(
            spark, f"{output}/views", _VIEW_HISTORY_SCHEMA, then_by=["batch_id"]
        )

    def _stream(self, feed: Feed) -> DataFrame:
        fields = [*_VISITOR_PRODUCT_TIME_KEYS, "response_code"]
        streams = (
            decode(feed.messages(kind), kind, fields, keep=MESSAGE_KEYS)
            for kind in KINDS
        )
        return filter_successful(union_views_and_purchases(*streams))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df, "batch")
        purchases = events.filter("is_purchase").select(
            *MESSAGE_KEYS, *_VISITOR_PRODUCT_TIME_KEYS
        )
        views = events.filter(
            ~col("is_purchase") & all_not_null(*_VISITOR_PRODUCT_TIME_KEYS)
        )

        view_counts = views.groupBy(*_VISITOR_PRODUCT_TIME_KEYS).agg(
            count("*").alias("weight")
        )
        partition_columns = {
            "event_date": utc_date("timestamp"),
            "batch_id": lit(batch_id),
        }
        self._history.replace_partitions(view_counts.withColumns(partition_columns))

        if self._table.exists():
            purchases = purchases.unionByName(self._reopened_purchases(views))
        candidates = self._candidate_views(purchases)
        matched_df = count_in_lookback_window(
            purchases, candidates, VISITOR_PRODUCT_KEYS, MATCH_WINDOW, MESSAGE_KEYS
        )
        column_renames = {"matches": "matching_views", "last_match": "last_view"}
        self._upsert(matched_df.withColumnsRenamed(column_renames), batch_id)

    def _reopened_purchases(self, views: DataFrame) -> DataFrame:
        """Return stored purchases that a new view may match, by visitor, product and date."""
        days = collect_affected_days(
            views, ("timestamp", 0), ("timestamp", MATCH_WINDOW.seconds)
        )
        stored_df = self._table.read_days(days).withColumn(
            "event_date", utc_date("timestamp")
        )
        view_keys = views.select(
            *VISITOR_PRODUCT_KEYS, _event_dates_in_window(MATCH_WINDOW)
        ).distinct()
        affected_df = Lookup(view_keys, "viewed-days").onto(
            stored_df, view_keys.columns, "semi"
        )
        return materialize(
            affected_df.select(*MESSAGE_KEYS, *_VISITOR_PRODUCT_TIME_KEYS),
            "reopened-purchases",
        )

    def _candidate_views(self, purchases: DataFrame) -> DataFrame:
        """Return stored views that may match a purchase, by visitor, product and date."""
        purchase_lookup = Lookup(
            purchases.select(*VISITOR_PRODUCT_KEYS).distinct(), "bought-products"
        )
        stored_df = self._history.read_days(
            purchases.select(_event_dates_in_window(-MATCH_WINDOW))
        )
        return purchase_lookup.onto(stored_df, VISITOR_PRODUCT_KEYS, "semi")
