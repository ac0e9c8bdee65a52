"""Visitor journeys: sessions, purchase attribution, abandoned products and product transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_micros, when

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.events import SUCCESS_CODE, filter_successful
from shoptrail.operators.ordering import (
    order_within_keys,
    last_of,
    max_of,
    min_of,
    sum_of,
)
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.sessions import (
    assign_session_numbers,
    count_product_transitions,
)
from shoptrail.operators.time_joins import asof_join
from shoptrail.plans.inputs import (
    read_archived_events,
    read_archived_purchases,
    read_archived_views,
)
from shoptrail.schemas import VISITOR_PRODUCT_KEYS

ATTRIBUTION_WINDOW = timedelta(days=1)
MIN_OPEN_VIEWS = 2
NUM_NEXT_PRODUCTS = 5


def _summarize_sessions(products: DataFrame) -> DataFrame:
    sessions = products.groupBy("user_id", "session").agg(
        F.min("first_seen").alias("session_start"),
        F.max("last_seen").alias("session_end"),
        sum_or_zero("views").alias("views"),
        sum_or_zero("purchases").alias("purchases"),
        count("product_id").alias("products"),
        sum_or_zero("revenue").cast("double").alias("revenue"),
    )
    return sessions.drop("session")


def visits(events: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Sessionize each visitor's successful views and purchases, returning one row per session."""
    tiebreakers = ["is_purchase", "event_id"]
    valid_events = filter_successful(events, "user_id", "timestamp").select(
        *VISITOR_PRODUCT_KEYS,
        "timestamp",
        *tiebreakers,
        order_total(rate).alias("total_price"),
    )
    is_purchase = col("is_purchase")
    session_products = assign_session_numbers(valid_events, tiebreakers).group(
        ["session", "product_id"],
        first_seen=min_of("timestamp"),
        last_seen=max_of("timestamp"),
        views=sum_of((~is_purchase).cast("int")),
        purchases=sum_of(is_purchase.cast("int")),
        revenue=sum_of("total_price"),
    )
    return session_products.apply(_summarize_sessions).rows()


def visitor_sessions(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Build visitor sessions with start and end times, event and product counts, and euro revenue.

    A session ends after 30 minutes of inactivity and may span midnight.
    """
    return visits(read_archived_events(spark, data_dir), rate)


def attribute_purchases(
    purchases: DataFrame, views: DataFrame, lookback: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Match each successful purchase to the buyer's last view of the product, even a failed one."""
    view_cols = ["event_id", "response_code"]
    matched = asof_join(
        filter_successful(purchases), views, VISITOR_PRODUCT_KEYS, lookback, view_cols
    )
    view = col("nearest")
    status = (
        when(view.isNull(), "no_view")
        .when(view["response_code"] == SUCCESS_CODE, "viewed")
        .otherwise("view_failed")
    )
    return matched.select(
        col("event_id").alias("purchase_event_id"),
        view["event_id"].alias("view_event_id"),
        seconds_between(view["timestamp"], "timestamp").alias("seconds_to_purchase"),
        status.alias("status"),
    )


def attribute_purchases_to_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the view that led to it, flagging failed or missing views."""
    return attribute_purchases(
        read_archived_purchases(spark, data_dir), read_archived_views(spark, data_dir)
    )


def _summarize_open_views(events: DataFrame) -> DataFrame:
    timestamp = col("timestamp")
    is_unconverted_view = ~col("is_purchase") & ~col("bought_since").eqNullSafe(True)
    is_first_at_timestamp = ~timestamp.eqNullSafe(col("next_time"))
    return (
        events.filter(is_unconverted_view & is_first_at_timestamp)
        .groupBy(*VISITOR_PRODUCT_KEYS)
        .agg(
            count("*").alias("open_views"),
            F.min(timestamp).alias("first_view"),
            F.max(timestamp).alias("last_view"),
        )
    )


def find_abandoned_products(
    events: DataFrame, min_views: int = MIN_OPEN_VIEWS
) -> DataFrame:
    """Find products a visitor viewed at ``min_views`` or more timestamps since last buying them."""
    valid_events = filter_successful(events, *VISITOR_PRODUCT_KEYS, "timestamp").select(
        *VISITOR_PRODUCT_KEYS,
        "timestamp",
        "event_id",
        "is_purchase",
        (-unix_micros("timestamp")).alias("age"),
        (~col("is_purchase")).alias("is_view"),
    )
    newest_first = ["age", "is_view", "event_id"]
    return (
        order_within_keys(valid_events, VISITOR_PRODUCT_KEYS, newest_first)
        .look_back(bought_since=max_of("is_purchase"), next_time=last_of("timestamp"))
        .apply(_summarize_open_views)
        .rows()
        .filter(col("open_views") >= min_views)
    )


def abandoned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the retargeting audience: repeatedly viewed products with no subsequent purchase."""
    return find_abandoned_products(read_archived_events(spark, data_dir))


def rank_product_transitions(
    views: DataFrame, top_n: int = NUM_NEXT_PRODUCTS
) -> DataFrame:
    """Rank each product's most frequent successors, with their share of outgoing transitions."""
    transitions = count_product_transitions(views).filter(col("source").isNotNull())
    source_totals = transitions.groupBy("source").agg(
        F.sum("moves").alias("departures")
    )
    top_transitions = top_n_per_key(
        transitions, ["source"], [desc("moves"), "target"], top_n
    )
    return top_transitions.join(source_totals, "source").select(
        col("source").alias("product_id"),
        "rank",
        col("target").alias("next_product_id"),
        "moves",
        (col("moves") / col("departures")).alias("share"),
    )


def next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, list the five products that visitors most often view next."""
    return rank_product_transitions(read_archived_views(spark, data_dir))
