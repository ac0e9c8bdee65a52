"""Product and category reports: ABC classification, revenue trends and price history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    unix_date,
    when,
)

from shoptrail.functions.clock import utc_date
from shoptrail.functions.money import (
    EURO_RATE,
    Rate,
    convert_to_euros,
    is_finite_positive,
    order_total,
)
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.events import filter_successful
from shoptrail.operators.ordering import order_within_keys, last_of, sum_of
from shoptrail.plans.inputs import read_archived_purchases, read_archived_views

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def classify_products_by_revenue(
    purchases: DataFrame, rate: Rate = EURO_RATE
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the share of higher-ranked products."""
    revenue = col("revenue")
    revenue_before = col("revenue_before")
    products = (
        filter_successful(purchases, "product_id")
        .groupBy("product_id")
        .agg(F.sum(convert_to_euros("total_amount", rate)).alias("revenue"))
        .filter(revenue > 0)
        .withColumn("falling", -revenue)
    )
    ordered = order_within_keys(products, [], ["falling", "product_id"])
    total = ordered.rows().agg(F.sum(revenue)).scalar()
    abc_class = (
        when(100 * revenue_before < CLASS_A_PERCENT * total, "A")
        .when(100 * revenue_before < CLASS_B_PERCENT * total, "B")
        .otherwise("C")
    )
    ranked = ordered.look_back(
        ahead=sum_of(lit(1)), revenue_before=sum_of(revenue)
    ).rows()
    return ranked.select(
        "product_id",
        (col("ahead") + 1).alias("rank"),
        revenue.cast("double"),
        ((revenue_before + revenue).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Run an ABC analysis to identify the products that generate most of the revenue."""
    return classify_products_by_revenue(read_archived_purchases(spark, data_dir), rate)


def compute_daily_revenue(purchases: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Compute daily revenue per section and category, with a rolling 7-day total and its growth.

    ``growth`` is the ratio of that total to the preceding 7-day total, so 1 means no change.
    """
    category_keys = ["product_section", "product_category"]
    daily_totals = (
        filter_successful(purchases, "timestamp")
        .groupBy(*category_keys, utc_date("timestamp").alias("event_date"))
        .agg(
            count("*").alias("purchases"),
            sum_or_zero(order_total(rate)).alias("revenue"),
        )
    )
    date_window = Window.partitionBy(*category_keys).orderBy(unix_date("event_date"))
    this_week = F.sum("revenue").over(date_window.rangeBetween(-6, 0)).cast("double")
    last_week = F.sum("revenue").over(date_window.rangeBetween(-13, -7)).cast("double")
    growth = when(last_week > 0, this_week / last_week)
    trend = daily_totals.withColumns({"revenue_7d": this_week, "growth": growth})
    return trend.withColumn("revenue", col("revenue").cast("double"))


def category_revenue_trend(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Report daily euro revenue by section and category, with week-on-week growth."""
    return compute_daily_revenue(read_archived_purchases(spark, data_dir), rate)


def _summarize_versions(views: DataFrame) -> DataFrame:
    """Aggregate views into one row per product and price version.

    A version's first view also sets the previous version's ``valid_to``, so it is exploded into
    both groups.
    """
    version = col("version")
    timestamp = col("timestamp")
    is_price_change = col("previous_price") != col("product_price")
    version_offsets = when(is_price_change, array(lit(0), lit(1))).otherwise(
        array(lit(0))
    )
    is_own_version = col("step_back") == 0
    return (
        views.withColumn("step_back", explode(version_offsets))
        .groupBy("product_id", (version - col("step_back")).alias("version"))
        .agg(
            F.min(when(is_own_version, col("product_price"))).alias("product_price"),
            F.min(timestamp).alias("valid_from"),
            F.min(when(~is_own_version, timestamp)).alias("valid_to"),
            count_if(is_own_version).alias("views"),
        )
    )


def build_price_history(views: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a product's views at the same price."""
    priced_views = filter_successful(views, "product_id", "timestamp").filter(
        is_finite_positive("product_price")
    )
    priced_views = priced_views.select(
        "product_id", "timestamp", "event_id", "product_price"
    )
    return (
        order_within_keys(priced_views, ["product_id"], ["timestamp", "event_id"])
        .look_back(previous_price=last_of("product_price"))
        .number_runs("version", ~col("previous_price").eqNullSafe(col("product_price")))
        .apply(_summarize_versions)
        .rows()
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history from the prices that visitors were shown."""
    return build_price_history(read_archived_views(spark, data_dir))
