"""Top-N rows and exact medians per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from shoptrail.operators.ordering import order_within_keys, sum_of


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based ``rank``.

    Spark pushes the rank filter below the shuffle as a window group limit, so each task shuffles
    at most ``n`` rows of a hot key. This optimization applies for ``n`` up to 1,000.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def compute_exact_medians(
    histogram: DataFrame, key: str, value_col: str, count_col: str
) -> DataFrame:
    """Compute each key's ``median`` from a histogram of values and their counts.

    Spark's built-in median holds a key's values in one task's memory; this uses a running sum
    instead. A leading row per key starts the sum at minus the total count and every other row adds
    twice its count, so the middle values are those where the sum crosses zero.
    """
    non_null = histogram.filter(col(value_col).isNotNull())
    offsets = non_null.groupBy(key).agg((-F.sum(count_col)).alias("step"))
    increments = non_null.select(key, value_col, (2 * col(count_col)).alias("step"))
    ordered = order_within_keys(
        increments.unionByName(offsets, allowMissingColumns=True), [key], [value_col]
    )
    crosses_zero = (col("before") <= 0) & (col("before") + col("step") >= 0)
    middle_rows = ordered.look_back(before=sum_of("step")).rows().filter(crosses_zero)
    median = (F.min(value_col) + F.max(value_col)) / 2
    return middle_rows.groupBy(key).agg(median.cast("double").alias("median"))
