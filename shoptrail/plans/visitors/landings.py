"""Session entry, exit and bounce metrics per product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, stack, try_divide

from shoptrail.operators.counts import sum_partial_counts
from shoptrail.operators.ordering import last_of
from shoptrail.operators.sessions import build_product_paths
from shoptrail.plans.inputs import read_archived_views

_MEASURES = ["views", "entries", "exits", "bounces"]


def count_entries_and_exits(views: DataFrame) -> DataFrame:
    """Count how often each product is a session's first (entry), last (exit) or only view (bounce).

    Every view is initially counted as an exit, and the next view in the session retracts that
    count, so the views only need to be sorted once.
    """
    is_entry = col("previous_product").isNull().cast("int")
    paths = build_product_paths(views).look_back(after_entry=last_of(is_entry)).rows()
    increment = col("product_id"), lit(1), is_entry, lit(1), is_entry
    retraction = col("previous_product"), lit(0), lit(0), lit(-1), -col("after_entry")
    deltas = paths.select(
        stack(lit(2), *increment, *retraction).alias("product_id", *_MEASURES)
    )
    product_counts = sum_partial_counts(
        ["product_id"], _MEASURES, deltas.filter(col("product_id").isNotNull())
    )
    return product_counts.withColumn("bounce_rate", try_divide("bounces", "entries"))


def landing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute entries, exits and bounce rate per product from the archived views."""
    return count_entries_and_exits(read_archived_views(spark, data_dir))
