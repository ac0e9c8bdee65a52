"""Streaming tables other than counts: enriched rows, hourly metrics, sessions, matches and alerts.

Except for the closed windows, results are independent of message arrival order and micro-batch
boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptrail.functions.money import EURO_RATE, Rate, to_decimal
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.geolocation import Locator
from shoptrail.plans.inputs import (
    build_country_locator,
    place_locator,
    create_stored_feed,
)
from shoptrail.schemas import COUNT_KEYS, MESSAGE_KEYS, PLACE_FIELDS, PURCHASE
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.streaming.aggregates import (
    BuyerTotals,
    ErrorAlerts,
    HourlyTraffic,
    TrendingProducts,
)
from shoptrail.streaming.appending import (
    ClosedWindows,
    DistinctPurchases,
    EnrichedEvents,
)
from shoptrail.streaming.matching import ViewPurchaseMatches
from shoptrail.streaming.running import Feed
from shoptrail.streaming.sessions import VisitorSessions


def stream_enriched_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    rate: Rate = EURO_RATE,
    locator: Locator | None = None,
) -> DataFrame:
    """Write enriched purchase events to a table partitioned by day.

    The table stores all enriched fields; the returned DataFrame has only the main order columns.
    """
    folder = resolve_job_folder(spark, output, "enriched-purchases")
    job = EnrichedEvents(
        spark, folder, PURCHASE, locator or place_locator(spark, data_dir), rate
    )
    purchases = job.run(feed or create_stored_feed(spark, data_dir))
    order_cols = [
        "event_date",
        "user_id",
        "product_id",
        "product_category",
        "total_price",
    ]
    return purchases.select(*MESSAGE_KEYS, *order_cols, *PLACE_FIELDS)


def stream_dedupe_purchases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    rate: Rate = EURO_RATE,
    locator: Locator | None = None,
) -> DataFrame:
    """Deduplicate redelivered purchases, then aggregate purchase counts and euro revenue."""
    folder = resolve_job_folder(spark, output, "distinct-purchases")
    job = DistinctPurchases(
        spark, folder, locator or place_locator(spark, data_dir), rate
    )
    purchases = job.run(feed or create_stored_feed(spark, data_dir))
    return purchases.groupBy(*COUNT_KEYS).agg(
        count("*").alias("total_purchases"),
        sum_or_zero(to_decimal("total_price")).cast("double").alias("revenue"),
    )


def stream_buyer_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    rate: Rate = EURO_RATE,
) -> DataFrame:
    """Upsert one profile row per buyer. Late messages never overwrite newer values."""
    job = BuyerTotals(spark, resolve_job_folder(spark, output, "buyer-totals"), rate)
    return job.run(feed or create_stored_feed(spark, data_dir))


def stream_hourly_traffic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    locator: Locator | None = None,
) -> DataFrame:
    """Maintain view and purchase counts per country and event hour, including late messages."""
    folder = resolve_job_folder(spark, output, "hourly-traffic")
    job = HourlyTraffic(
        spark, folder, locator or build_country_locator(spark, data_dir)
    )
    return job.run(feed or create_stored_feed(spark, data_dir))


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Emit final hourly view counts per category once, two hours after each window ends."""
    job = ClosedWindows(spark, resolve_job_folder(spark, output, "closed-windows"))
    return job.run(feed or create_stored_feed(spark, data_dir))


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain the ten most viewed products for each one-day sliding window."""
    job = TrendingProducts(
        spark, resolve_job_folder(spark, output, "trending-products")
    )
    return job.run(feed or create_stored_feed(spark, data_dir))


def stream_visitor_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain visitor sessions, merging them when a late message closes the gap between them."""
    job = VisitorSessions(spark, resolve_job_folder(spark, output, "live-sessions"))
    return job.run(feed or create_stored_feed(spark, data_dir))


def stream_view_purchase_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Match each purchase to the buyer's views of that product in the preceding 30 minutes."""
    job = ViewPurchaseMatches(
        spark, resolve_job_folder(spark, output, "view-purchase-matches")
    )
    matches = job.run(feed or create_stored_feed(spark, data_dir))
    return matches.select(*MESSAGE_KEYS, "matching_views", "last_view")


def stream_error_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Monitor failed requests, which the counts exclude, and flag hours with many failures."""
    job = ErrorAlerts(spark, resolve_job_folder(spark, output, "error-alerts"))
    return job.run(feed or create_stored_feed(spark, data_dir))
