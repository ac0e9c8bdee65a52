"""Browsing path models: product PageRank and Markov chain attribution by category."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.events import filter_successful
from shoptrail.operators.markov import compute_absorption_probabilities
from shoptrail.operators.ordering import order_within_keys, last_of
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.sessions import count_product_transitions
from shoptrail.plans.inputs import read_archived_events, read_archived_views
from shoptrail.sources.scratch import WorkingTable

_EPSILON = 1e-9


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their PageRank centrality in visitors' browsing paths.

    The scores are the stationary distribution of a random walk that follows observed transitions
    and occasionally teleports to a random product. They sum to 1.
    """
    edges = count_product_transitions(
        read_archived_views(spark, data_dir)
    ).withColumnRenamed("moves", "weight")
    return pagerank(edges).withColumnRenamed("node", "product_id")


def _count_category_transitions(events: DataFrame) -> DataFrame:
    """Count category transitions. A null source starts a journey; a null target is a purchase."""
    is_purchase = col("is_purchase")
    category = col("product_category")
    order_cols = ["timestamp", "is_purchase", "event_id"]
    journey_events = (
        filter_successful(events, "user_id", "timestamp")
        .filter(is_purchase | category.isNotNull())
        .select("user_id", *order_cols, when(~is_purchase, category).alias("target"))
    )
    return (
        order_within_keys(journey_events, ["user_id"], order_cols)
        .look_back(previous=last_of(struct("target")))
        .rows()
        .groupBy(col("previous.target").alias("source"), "target")
        .agg(count("*").alias("steps"))
        .filter(coalesce("source", "target").isNotNull())
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(value < _EPSILON, 0.0).otherwise(value)


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Compute each category's conversion probability and removal effect (share of purchases lost).

    A journey is a visitor's views up to the next purchase, and a Markov chain is fitted to all
    journeys. Removing a category loses exactly the paths that reach it and go on to convert, so
    the chain only needs to be solved once for all categories.
    """
    transitions = WorkingTable(
        _count_category_transitions(events),
        "journey-steps",
        started=sum_or_zero(when(col("source").isNull(), col("steps"))),
        bought=sum_or_zero(when(col("target").isNull(), col("steps"))),
    )
    # A chain fitted to complete journeys reproduces the observed conversion rate exactly.
    lost_purchases = col("reached") * col("to_goal") * transitions.figures["started"]
    return compute_absorption_probabilities(transitions.rows).select(
        col("state").alias("product_category"),
        _zero_if_negligible(col("to_goal")).alias("conversion_probability"),
        _zero_if_negligible(
            try_divide(lost_purchases, lit(transitions.figures["bought"]))
        ).alias("removal_effect"),
    )


def category_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to categories by the share that would be lost if each were removed."""
    return compute_removal_effects(read_archived_events(spark, data_dir))
