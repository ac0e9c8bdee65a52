"""Approximate distinct visitor counts using bounded-size HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from shoptrail.functions.clock import utc_date
from shoptrail.operators.events import filter_date_range, filter_successful
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ordering import order_within_keys, sum_of
from shoptrail.plans.inputs import read_archived_views, build_country_locator
from shoptrail.schemas import COUNT_KEYS
from shoptrail.settings import SHUFFLE_PARTITIONS
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.versioned_table import VersionedTable

# 2^14 registers: standard error 0.8%.
COUNT_PRECISION = 14
# 2^16 registers: standard error 0.4%. Inclusion-exclusion adds up the errors of three estimates.
OVERLAP_PRECISION = 16

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def _visitor_sketch(precision: int) -> Column:
    """Sketch user IDs, hashing them first because HLL skips empty strings, which are valid IDs."""
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    return hll_sketch_agg(user_hash, precision)


def estimate_unique_visitors(views: DataFrame, locator: Locator) -> DataFrame:
    """Return exact view counts and estimated distinct visitors per country and category."""
    visitors = hll_sketch_estimate(_visitor_sketch(COUNT_PRECISION))
    grouped = locator.locate(filter_successful(views)).groupBy(*COUNT_KEYS)
    return grouped.agg(count("*").alias("total_views"), visitors.alias("visitors"))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per country and category from the archived views."""
    return estimate_unique_visitors(
        read_archived_views(spark, data_dir), build_country_locator(spark, data_dir)
    )


def daily_sketches(views: DataFrame) -> DataFrame:
    """Build one visitor ``sketch`` per UTC day."""
    return (
        filter_successful(views, "user_id", "timestamp")
        .groupBy(utc_date("timestamp").alias("event_date"))
        .agg(_visitor_sketch(COUNT_PRECISION).alias("sketch"))
    )


def active_visitors(
    sketches: DataFrame, windows: tuple[int, ...] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct visitors over trailing ``windows`` (in days) for each day with a sketch."""
    age = col("age")

    def estimate_visitors(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"visitors_{days}d")

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(windows) - 1))))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(F.min(age).alias("age"), *map(estimate_visitors, windows))
        .filter(age == 0)
        .drop("age")
    )


def approx_rolling_visitors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Estimate 1-day, 7-day and 28-day active visitors from stored daily sketches.

    If ``first_day`` is set, only views from that day onward are read; earlier sketches are kept.
    """
    output_dir = resolve_job_folder(spark, output, "daily-sketches")
    sketches = VersionedTable(
        spark, output_dir, "event_date date, sketch binary", ["event_date"]
    )
    sketches.upsert(
        daily_sketches(
            filter_date_range(read_archived_views(spark, data_dir), first_day)
        )
    )
    return active_visitors(sketches.read())


def estimate_audience_overlaps(views: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of categories.

    Visitors are aggregated into one sketch per category. Pairs are generated from category indices
    alone, one per output row, and the sketches are joined in afterwards.
    """
    sketches = (
        filter_successful(views, "user_id", "product_category")
        .groupBy("product_category")
        .agg(_visitor_sketch(OVERLAP_PRECISION).alias("sketch"))
    )
    indexed = (
        order_within_keys(sketches, [], ["product_category"])
        .look_back(b=sum_of(lit(1)))
        .rows()
    )
    audiences = Lookup(indexed.select("b", "product_category", "sketch"), "audiences")
    pairs = (
        audiences.rows.filter(col("b") > 0)
        .select(explode(sequence(lit(0), col("b") - 1)).alias("a"), "b")
        .repartition(SHUFFLE_PARTITIONS.of(views.sparkSession), "a", "b")
    )
    for side in "ab":
        side_sketches = audiences.for_join().toDF(
            side, f"category_{side}", f"sketch_{side}"
        )
        pairs = pairs.join(side_sketches, side)

    size_a = hll_sketch_estimate("sketch_a")
    size_b = hll_sketch_estimate("sketch_b")
    union_size = col("either_visitors")
    overlap = greatest(
        lit(0), least(size_a + size_b - union_size, size_a, size_b, union_size)
    )
    return pairs.withColumn(
        "either_visitors", hll_sketch_estimate(hll_union("sketch_a", "sketch_b"))
    ).select("category_a", "category_b", union_size, overlap.alias("shared_visitors"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of product categories."""
    return estimate_audience_overlaps(read_archived_views(spark, data_dir))
