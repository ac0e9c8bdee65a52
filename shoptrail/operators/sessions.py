"""Sessionization: group a user's consecutive events that are less than 30 minutes apart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shoptrail.functions.clock import MINUTE, time_bucket_index, seconds_between
from shoptrail.operators.events import filter_successful
from shoptrail.operators.ordering import OrderedRows, order_within_keys, last_of

SESSION_GAP_SECONDS = 30 * MINUTE


def _is_same_session(earlier: Column | str, later: Column | str) -> Column:
    return (seconds_between(earlier, later) < SESSION_GAP_SECONDS).eqNullSafe(True)


def assign_session_numbers(events: DataFrame, tiebreak: Sequence[str]) -> OrderedRows:
    """Add ``session``, which numbers each ``user_id``'s sessions from 1."""
    ordered = order_within_keys(events, ["user_id"], ["timestamp", *tiebreak])
    with_previous_time = ordered.look_back(previous_time=last_of("timestamp"))
    return with_previous_time.number_runs(
        "session", ~_is_same_session("previous_time", "timestamp")
    )


def build_partial_sessions(views: DataFrame) -> DataFrame:
    """Aggregate each user's views into 30-minute buckets. A bucket's views share one session.

    This is a plain aggregation that yields at most 48 rows per user per day, even for a crawler.
    """
    return (
        views.groupBy(
            "user_id",
            time_bucket_index("timestamp", SESSION_GAP_SECONDS).alias("period"),
        )
        .agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            count("*").alias("views"),
        )
        .drop("period")
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge partial or complete sessions that overlap or are less than the session gap apart."""
    window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", ~_is_same_session(max_previous_end, "session_start")
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("views").alias("views"),
        )
        .drop("session")
    )


def build_product_paths(views: DataFrame) -> OrderedRows:
    """Order each user's successful product views and add the session's ``previous_product``."""
    successful_views = filter_successful(views, "user_id", "product_id", "timestamp")
    order = ["timestamp", "event_id"]
    previous_in_session = when(
        _is_same_session("previous_time", "timestamp"), col("previous_product")
    )
    return (
        order_within_keys(
            successful_views.select("user_id", *order, "product_id"), ["user_id"], order
        )
        .look_back(
            previous_time=last_of("timestamp"), previous_product=last_of("product_id")
        )
        .apply(lambda df: df.withColumn("previous_product", previous_in_session))
    )


def count_product_transitions(views: DataFrame) -> DataFrame:
    """Count the transitions (``moves``) from each ``source`` product to each ``target`` product.

    A transition is two consecutive successful views of different products in one session. Other
    views (a session's first view, a reload) have a null source, so every product is a target.
    """
    previous = col("previous_product")
    product = col("product_id")
    edge_columns = when(previous != product, previous).alias("source"), product.alias(
        "target"
    )
    return (
        build_product_paths(views)
        .rows()
        .groupBy(*edge_columns)
        .agg(count("*").alias("moves"))
    )
