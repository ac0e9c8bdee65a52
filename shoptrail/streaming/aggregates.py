"""Streaming aggregates. Each micro-batch upserts the totals that it changed.

There is no watermark, so a message updates its hour or window however late it arrives. State is
pre-aggregated before the shuffle and kept on disk; it grows with keys, not with messages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, window

from shoptrail.functions.clock import utc_hour
from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.nulls import all_not_null, sum_or_zero
from shoptrail.operators.counts import counts_by_kind, aggregate_traffic
from shoptrail.operators.events import (
    union_views_and_purchases,
    union_by_kind,
    is_server_error,
    is_success,
    filter_successful,
)
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.messages import decode
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.schemas import KINDS, MESSAGE_KEYS, PURCHASE, VIEW, VISITOR_PRODUCT_KEYS
from shoptrail.sources.scratch import materialize
from shoptrail.streaming.live_table import KeyedLiveTable, collect_affected_days
from shoptrail.streaming.running import Feed, cached

ALERT_MIN_FAILURES = 5
ALERT_ABOVE_PERCENT = 20

TRENDING_LIST_LENGTH = 10
TRENDING_WINDOW = "24 hours"
TRENDING_SLIDE = "6 hours"


class HourlyTraffic(KeyedLiveTable):
    """Successful views and purchases per country and UTC hour, by event time.

    Each micro-batch is geolocated and counted as a static DataFrame, so any locator works and
    skewed networks are spread across tasks. The counts are added to the stored hourly totals.
    """

    schema = "hour_start timestamp, country string, total_views bigint, total_purchases bigint"
    keys = ("hour_start", "country")
    day_column = "hour_start"

    def __init__(self, spark: SparkSession, output: str, locator: Locator):
        super().__init__(spark, output)
        self._locator = locator

    def _stream(self, feed: Feed) -> DataFrame:
        fields = ["timestamp", "ip", "response_code"]
        events = union_views_and_purchases(
            *(decode(feed.messages(kind), kind, fields) for kind in KINDS)
        )
        return filter_successful(events, "timestamp")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        hour = utc_hour("timestamp").alias("hour_start")
        counts = (
            self._locator.locate(batch_df)
            .groupBy(hour, "country")
            .agg(*counts_by_kind())
        )
        if self._table.exists():
            counts = materialize(counts, "hourly-counts")
            existing_df = self._table.read_days(
                collect_affected_days(counts, ("hour_start", 0))
            )
            counts = aggregate_traffic(
                self.keys, counts, existing_df.join(counts, "hour_start", "semi")
            )
        self._upsert(counts, batch_id)


class ErrorAlerts(KeyedLiveTable):
    """Requests and failures per kind and hour, alerting when failure count and rate are high."""

    schema = (
        "kind string, hour_start timestamp, requests bigint, failures bigint, "
        "server_errors bigint, failure_rate double, alert boolean"
    )
    keys = ("kind", "hour_start")

    def _stream(self, feed: Feed) -> DataFrame:
        fields = ["timestamp", "response_code"]
        requests = col("requests")
        failures = col("failures")
        alert = (failures >= ALERT_MIN_FAILURES) & (
            100 * failures > ALERT_ABOVE_PERCENT * requests
        )
        return (
            union_by_kind(lambda kind: decode(feed.messages(kind), kind, fields))
            .filter(all_not_null(*fields))
            .groupBy("kind", utc_hour("timestamp").alias("hour_start"))
            .agg(
                count("*").alias("requests"),
                count_if(~is_success()).alias("failures"),
                count_if(is_server_error()).alias("server_errors"),
            )
            .withColumns({"failure_rate": failures / requests, "alert": alert})
        )


class BuyerTotals(KeyedLiveTable):
    """One profile per buyer: purchases, euro revenue, first and last purchase, last product."""

    schema = (
        "user_id string, purchases bigint, revenue double, "
        "first_purchase timestamp, last_purchase timestamp, last_product_id string"
    )
    keys = ("user_id",)
    buckets = 32

    def __init__(self, spark: SparkSession, output: str, rate: Rate = EURO_RATE):
        super().__init__(spark, output)
        self._rate = rate

    def _stream(self, feed: Feed) -> DataFrame:
        fields = [
            "timestamp",
            *VISITOR_PRODUCT_KEYS,
            "response_code",
            "total_amount",
            "shipping_cost",
        ]
        purchases = decode(feed.messages(PURCHASE), PURCHASE, fields, keep=MESSAGE_KEYS)
        # The latest purchase is chosen by event time, so a late message cannot overwrite it.
        latest = F.max(struct("timestamp", *MESSAGE_KEYS, "product_id"))
        return (
            filter_successful(purchases, "user_id", "timestamp")
            .groupBy("user_id")
            .agg(
                count("*").alias("purchases"),
                sum_or_zero(order_total(self._rate)).alias("revenue"),
                F.min("timestamp").alias("first_purchase"),
                latest["timestamp"].alias("last_purchase"),
                latest["product_id"].alias("last_product_id"),
            )
        )


class TrendingProducts(KeyedLiveTable):
    """The most viewed products per 24-hour window, sliding every 6 hours."""

    schema = "window_start timestamp, rank int, product_id string, views bigint"
    keys = ("window_start", "rank")

    def _stream(self, feed: Feed) -> DataFrame:
        views = decode(
            feed.messages(VIEW), VIEW, ["timestamp", "product_id", "response_code"]
        )
        return (
            filter_successful(views, "product_id", "timestamp")
            .groupBy(window("timestamp", TRENDING_WINDOW, TRENDING_SLIDE), "product_id")
            .agg(count("*").alias("views"))
            .select(col("window.start").alias("window_start"), "product_id", "views")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-rank only the previous top N and the updated counts, since counts never decrease."""
        with cached(batch_df):
            existing_df = self.read().join(
                batch_df.select("window_start").distinct(), "window_start"
            )
            candidates = (
                batch_df.unionByName(existing_df.drop("rank"))
                .groupBy("window_start", "product_id")
                .agg(F.max("views").alias("views"))
            )
            order_by = [desc("views"), "product_id"]
            top_products = top_n_per_key(
                candidates, ["window_start"], order_by, TRENDING_LIST_LENGTH
            )
            self._upsert(top_products, batch_id)
