"""Behavioural segmentation of visitors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    stddev_pop,
    when,
)

from shoptrail.functions.clock import utc_date
from shoptrail.operators.events import filter_successful
from shoptrail.plans.inputs import read_archived_events
from shoptrail.sources.scratch import WorkingTable, materialize

NUM_SEGMENTS = 6
MEASURES = ("views", "purchases", "categories", "active_days")

_MIN_STDDEV = 1e-12


def visitor_activity(events: DataFrame) -> DataFrame:
    """Compute ``MEASURES`` for each visitor with at least one successful view."""
    is_view = ~col("is_purchase")
    return (
        filter_successful(events, "user_id")
        .groupBy("user_id")
        .agg(
            count_if(is_view).alias("views"),
            count_if(~is_view).alias("purchases"),
            count_distinct(when(is_view, col("product_category"))).alias("categories"),
            count_distinct(when(is_view, utc_date("timestamp"))).alias("active_days"),
        )
        .filter(col("views") > 0)
    )


def with_segments(
    activity: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add ``segment`` by running k-means on the log-transformed, standardized measures.

    The measures are small integers, so many visitors have the same feature vector. K-means is
    fitted on the much smaller set of distinct points, weighted by visitor count.
    """
    means = {f"mean_{name}": avg(log1p(name)) for name in MEASURES}
    stddevs = {f"spread_{name}": stddev_pop(log1p(name)) for name in MEASURES}
    visitors = WorkingTable(activity, "visitor-activity", **means, **stddevs)
    non_constant_cols = [
        name
        for name in MEASURES
        if (visitors.figures[f"spread_{name}"] or 0) > _MIN_STDDEV
    ]
    if not non_constant_cols:
        return visitors.rows.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean = visitors.figures[f"mean_{name}"]
        stddev = visitors.figures[f"spread_{name}"]
        return (log1p(name) - mean) / stddev

    features = array_to_vector(array(*map(standardize, non_constant_cols)))
    distinct_points = materialize(
        visitors.rows.groupBy(*MEASURES).count(), "distinct-points"
    )
    model = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=5e-3,
        seed=seed,
    ).fit(distinct_points.withColumn("features", features))
    return model.transform(visitors.rows.withColumn("features", features)).drop(
        "features"
    )


def visitor_segments(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster visitors into six segments by activity, number of categories viewed and purchases."""
    return with_segments(
        visitor_activity(read_archived_events(spark, data_dir)), seed=seed
    )
