"""Traffic distributions: order value percentiles, heavy-hitter IPs and stratified sampling."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.sampling import lot
from shoptrail.operators.events import filter_successful
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.plans.inputs import (
    read_archived_purchases,
    read_archived_views,
    build_country_locator,
)
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import save_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HEAVY_HITTER_MIN_SHARE = 0.002
SAMPLE_ROWS_PER_COUNTRY = 200

# Pre-aggregate per-task sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 512


def estimate_order_value_quantiles(
    purchases: DataFrame, locator: Locator, rate: Rate = EURO_RATE
) -> DataFrame:
    """Return the count of priced purchases and approximate order value quantiles per country."""
    estimates = percentile_approx(
        "total_price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (estimates[index].alias(name) for index, name in enumerate(QUANTILES))
    return (
        locator.locate(filter_successful(purchases))
        .withColumn("total_price", order_total(rate).cast("double"))
        .groupBy("country")
        .agg(F.count("total_price").alias("purchases"), *quantiles)
        .filter(col("purchases") > 0)
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Estimate the median and upper percentiles of order value in euros per country."""
    purchases = read_archived_purchases(spark, data_dir)
    return estimate_order_value_quantiles(
        purchases, build_country_locator(spark, data_dir), rate
    )


def find_heavy_hitter_ips(
    views: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find every IP address that sends at least ``min_share`` of all requests, in a single pass.

    The frequent-items sketch never underestimates. It is sized to overestimate by less than
    ``min_share / 7``, so an address just below the threshold may also be returned.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        views.filter(col("ip").isNotNull())
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            expr(f"approx_top_k_accumulate(ip, {max_items_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
        # Without a grouping key, a task with no sketches would fail on its empty partial aggregate.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select("total", frequent_items.alias("ip", "requests"))
        .filter(col("requests") / col("total") >= min_share)
        .drop("total")
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP addresses, such as gateways and crawlers, in the archived views."""
    return find_heavy_hitter_ips(read_archived_views(spark, data_dir))


def stratified_sample_by_country(
    views: DataFrame, locator: Locator, seed: int, size: int = SAMPLE_ROWS_PER_COUNTRY
) -> DataFrame:
    """Sample up to ``size`` successful views per country, weighted by the inverse sampling rate.

    Rows with the lowest seeded hash values are selected, so the sample is deterministic across
    partitionings and task retries. Candidates are prefiltered by hash value before sorting; the
    probability that too few pass the filter is below 1 in 10^30.
    """
    located = locator.locate(filter_successful(views)).select(
        "event_id", "country", "product_category"
    )
    count = col("count")
    candidates = (
        Lookup(located.groupBy("country").count(), "country-views")
        .onto(located, "country")
        .withColumn("lot", lot(lit(seed), "event_id"))
        .filter(col("lot") * count <= 2 * size + 150)
    )
    sample = top_n_per_key(candidates, ["country"], ["lot", "event_id"], size)
    return sample.select(
        *located.columns, (count / least(count, lit(size))).alias("weight")
    )


def sample_views_by_country(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a weighted view sample, sized for desktop tools, that covers low-traffic countries."""
    sample = stratified_sample_by_country(
        read_archived_views(spark, data_dir),
        build_country_locator(spark, data_dir),
        seed,
    )
    return save_table(sample, resolve_job_folder(spark, output, "view-sample"))
