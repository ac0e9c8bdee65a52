"""Sales and traffic reports by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    floor,
    grouping,
    try_divide,
    when,
)

from shoptrail.functions.money import EURO_RATE, Rate, convert_to_euros, order_total
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.counts import counts_by_kind
from shoptrail.operators.events import filter_successful
from shoptrail.operators.geolocation import Ipv4Locator, Locator
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.plans.inputs import (
    read_archived_events,
    read_archived_purchases,
    build_country_locator,
    place_locator,
    build_position_locator,
)
from shoptrail.schemas import COUNT_KEYS

BEST_SELLERS_PER_COUNTRY = 10

_GEO_LEVELS = ("country", "region", "city")


def compute_conversion_rates(
    events: DataFrame, locator: Locator, rate: Rate = EURO_RATE
) -> DataFrame:
    """Compute counts, conversion rate, revenue and average order value per country and category."""
    located_events = locator.locate(filter_successful(events)).withColumn(
        "total_price", order_total(rate)
    )
    totals = located_events.groupBy(*COUNT_KEYS).agg(
        *counts_by_kind(),
        sum_or_zero("total_price").cast("double").alias("revenue"),
        count("total_price").alias("priced"),
    )
    return totals.select(
        *COUNT_KEYS,
        "total_views",
        "total_purchases",
        try_divide("total_purchases", "total_views").alias("conversion"),
        "revenue",
        try_divide("revenue", "priced").alias("avg_order_value"),
    )


def conversion_by_country_category(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Report event counts, conversion rate and euro revenue for each country and category."""
    events = read_archived_events(spark, data_dir)
    return compute_conversion_rates(
        events, build_country_locator(spark, data_dir), rate
    )


def roll_up_revenue_by_location(
    purchases: DataFrame, locator: Locator, rate: Rate = EURO_RATE
) -> DataFrame:
    """Roll up purchases, distinct buyers and revenue by city, region, country and grand total.

    ``level`` distinguishes rollup nulls from null locations. Purchases are pre-aggregated by buyer
    and city, so the four rollup levels expand those rows, not individual purchases.
    """
    level = (
        when(grouping("city") == 0, "city")
        .when(grouping("region") == 0, "region")
        .when(grouping("country") == 0, "country")
        .otherwise("total")
    )
    return (
        locator.locate(filter_successful(purchases))
        .groupBy(*_GEO_LEVELS, "user_id")
        .agg(count("*").alias("purchases"), F.sum(order_total(rate)).alias("revenue"))
        .rollup(*_GEO_LEVELS)
        .agg(
            level.alias("level"),
            F.sum("purchases").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            sum_or_zero("revenue").cast("double").alias("revenue"),
        )
        .select("level", *_GEO_LEVELS, "purchases", "buyers", "revenue")
    )


def revenue_geo_rollup(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Report purchases, buyers and euro revenue in total and by country, region and city."""
    locator = place_locator(spark, data_dir, *_GEO_LEVELS)
    return roll_up_revenue_by_location(
        read_archived_purchases(spark, data_dir), locator, rate
    )


def rank_best_sellers(
    purchases: DataFrame, locator: Locator, rate: Rate = EURO_RATE
) -> DataFrame:
    """Return each country's top products by euro revenue, excluding shipping."""
    sales = (
        locator.locate(filter_successful(purchases, "product_id"))
        .groupBy("country", "product_id")
        .agg(
            count("*").alias("purchases"),
            sum_or_zero("quantity").alias("units"),
            sum_or_zero(convert_to_euros("total_amount", rate)).alias("revenue"),
        )
    )
    top_products = top_n_per_key(
        sales, ["country"], [desc("revenue"), "product_id"], BEST_SELLERS_PER_COUNTRY
    )
    revenue = col("revenue").cast("double")
    return top_products.select(
        "country", "rank", "product_id", "purchases", "units", revenue
    )


def top_products_by_country(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """List each country's ten best-selling products by euro revenue."""
    return rank_best_sellers(
        read_archived_purchases(spark, data_dir),
        build_country_locator(spark, data_dir),
        rate,
    )


def count_events_by_grid_cell(events: DataFrame, locator: Ipv4Locator) -> DataFrame:
    """Count views and purchases per one-degree cell. Events with no position share a null cell."""
    cell_cols = (
        floor("position.lat").cast("int").alias("lat_cell"),
        floor("position.lon").cast("int").alias("lon_cell"),
    )
    return (
        locator.match(filter_successful(events))
        .groupBy(*cell_cols)
        .agg(*counts_by_kind())
    )


def traffic_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views and purchases on a one-degree latitude/longitude grid."""
    return count_events_by_grid_cell(
        read_archived_events(spark, data_dir), build_position_locator(spark, data_dir)
    )
