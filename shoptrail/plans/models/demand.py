"""Demand forecasting and price sensitivity by product category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    lit,
    log,
    median,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from shoptrail.functions.clock import utc_date
from shoptrail.functions.money import is_finite_positive
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.counts import counts_by_kind
from shoptrail.operators.events import filter_successful
from shoptrail.operators.lookups import Lookup
from shoptrail.plans.inputs import read_archived_events, read_archived_purchases
from shoptrail.plans.models import TRAINING_CUTOFF
from shoptrail.sources.scratch import materialize

FORECAST_DAYS = 14

# Half-life of the exponential decay used to weight historical days.
HALF_LIFE_DAYS = 21
# Daily trend damping factor, so that growth from a launch is not extrapolated indefinitely.
DAMPING = 0.9

# Weighted medians need integer frequencies. Weights are scaled by this factor, with a minimum of 1.
_WEIGHT_SCALE = 10**9
_EPSILON = 1e-9


def _weekday() -> Column:
    return pmod("day", lit(7)).alias("weekday")


def _compute_total_daily_demand(history: DataFrame) -> DataFrame:
    """Return the total ``count`` per ``day`` since the first purchase, filling gaps with 0."""
    calendar = history.select(explode(sequence(F.min("day"), lit(-1))).alias("day"))
    by_day = calendar.join(history, "day", "left").groupBy("day")
    return by_day.agg(sum_or_zero("count").alias("count"))


def _estimate_daily_growth(demand: DataFrame, weight: Column) -> float:
    """Fit a weighted least-squares slope of log demand per weekday and return the median slope."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    day = col("day").cast("double")
    log_demand = log(col("count") + 0.5)
    variance = when(
        F.count("*") > 1, weighted_mean(day * day) - weighted_mean(day) ** 2
    )
    slope = try_divide(
        weighted_mean(day * log_demand)
        - weighted_mean(day) * weighted_mean(log_demand),
        variance,
    )
    slopes = demand.groupBy(_weekday()).agg(slope.alias("slope"))
    return slopes.agg(median("slope")).first()[0] or 0.0


def compute_demand_forecast(
    purchases: DataFrame,
    cutoff: date,
    horizon_days: int = FORECAST_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
    damping: float = DAMPING,
) -> DataFrame:
    """Return forecast and actual purchases per category for ``horizon_days`` from ``cutoff``.

    The forecast is the shop-wide weekday baseline times a damped growth trend times the category's
    share. The baseline is a median, so a past promotion spike does not recur in the forecast.
    Weekly seasonality is pooled across categories because it is too noisy for small ones.
    All history is used, with weights that decay exponentially with age.
    """
    day, count = col("day"), col("count")
    daily_demand = materialize(
        filter_successful(purchases, "timestamp", "product_category")
        .groupBy(
            "product_category",
            datediff(utc_date("timestamp"), lit(cutoff)).alias("day"),
        )
        .count(),
        "daily-demand",
    )
    history = daily_demand.filter(day < 0)
    total_demand = _compute_total_daily_demand(history)
    weight = 2 ** (day / half_life_days)
    trend_days = when(day < 0, day).otherwise((1 - damping**day) / (1 - damping))
    growth = exp(_estimate_daily_growth(total_demand, weight) * trend_days)
    frequency = floor(weight * _WEIGHT_SCALE) + 1
    baseline = percentile(try_divide(count, growth), 0.5, frequency)
    weekday_baselines = total_demand.groupBy(_weekday()).agg(baseline.alias("usual"))
    weighted_count = F.sum(count * weight)
    share = try_divide("weighted", history.agg(weighted_count).scalar())
    return (
        history.groupBy("product_category")
        .agg(weighted_count.alias("weighted"))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("weekday", _weekday())
        .join(weekday_baselines, "weekday", "left")
        .join(daily_demand, ["product_category", "day"], "left")
        .select(
            "product_category",
            date_add(lit(cutoff), day).alias("forecast_date"),
            coalesce(count, lit(0)).alias("actual"),
            coalesce(col("usual") * growth * share, lit(0.0)).alias("forecast"),
        )
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast daily purchases per category two weeks ahead, with actuals for comparison."""
    return compute_demand_forecast(read_archived_purchases(spark, data_dir), cutoff)


def compute_price_slopes(events: DataFrame) -> DataFrame:
    """Compute the view-weighted regression slope of conversion rate on log price per category.

    Log prices are centred on each product's mean, so the slope measures the effect of repricing
    a product rather than differences between cheap and expensive products.
    """
    product_keys = ["product_category", "product_id"]
    views = col("total_views")
    log_price = log("product_price")
    price_points = (
        filter_successful(events, *product_keys)
        .filter(is_finite_positive("product_price"))
        .groupBy(*product_keys, "product_price")
        .agg(*counts_by_kind())
        .filter(views > 0)
    )
    price_points = materialize(price_points, "price-points")
    mean_log_price = F.sum(views * log_price) / F.sum(views)
    repriced_products = (
        price_points.groupBy(*product_keys)
        .agg(mean_log_price.alias("mean_log_price"), F.count("*").alias("prices"))
        .filter(col("prices") >= 2)
    )
    x = log_price - col("mean_log_price")
    slope = try_divide(F.sum(x * col("total_purchases")), F.sum(views * x * x))
    return (
        Lookup(repriced_products, "repriced-products")
        .onto(price_points, product_keys)
        .groupBy("product_category")
        .agg(
            count_distinct("product_id").alias("products"),
            F.sum(views).alias("views"),
            when(F.abs(slope) >= _EPSILON, slope).otherwise(0.0).alias("slope"),
        )
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how conversion responds to within-product price changes in each category."""
    return compute_price_slopes(read_archived_events(spark, data_dir))
