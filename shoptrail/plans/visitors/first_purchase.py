"""Time to first purchase as a survival curve (Kaplan and Meier, 1958)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, floor, product, struct

from shoptrail.functions.clock import DAY, seconds_between
from shoptrail.operators.events import filter_successful
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.plans.inputs import read_archived_events, build_country_locator


def compute_first_purchase_curves(events: DataFrame, locator: Locator) -> DataFrame:
    """Estimate the share of visitors with no purchase after ``days``, by country of first view.

    Visitors with no purchase by the last event are ``censored``: they count as at risk only for
    the period in which they were observed.
    """
    valid_events = filter_successful(events, "user_id", "timestamp")
    is_purchase = col("is_purchase")
    first_view = F.min(struct("timestamp", "event_id", "ip"))
    start = first_view["timestamp"].alias("start")
    ip = first_view["ip"].alias("ip")
    first_views = Lookup(
        valid_events.filter(~is_purchase).groupBy("user_id").agg(start, ip), "starts"
    )
    conversions = (
        first_views.onto(
            valid_events.filter(is_purchase).select("user_id", "timestamp"), "user_id"
        )
        .filter(col("timestamp") >= col("start"))
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("bought_at"))
    )
    end_time = coalesce("bought_at", valid_events.agg(F.max("timestamp")).scalar())
    durations = (
        locator.locate(first_views.rows)
        .join(conversions, "user_id", "left")
        .withColumn("days", floor(seconds_between("start", end_time) / DAY).cast("int"))
        .groupBy("country", "days")
        .agg(count("*").alias("visitors"), count("bought_at").alias("converted"))
    )
    window = Window.partitionBy("country")
    converted = col("converted")
    at_risk = F.sum("visitors").over(window.orderBy(desc("days")))
    survival_prob = product(1 - converted / col("at_risk")).over(window.orderBy("days"))
    return durations.withColumn("at_risk", at_risk).select(
        *("country", "days", "at_risk", "converted"),
        (col("visitors") - converted).alias("censored"),
        survival_prob.alias("not_yet_bought"),
    )


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-first-purchase curves per country, accounting for right censoring."""
    return compute_first_purchase_curves(
        read_archived_events(spark, data_dir), build_country_locator(spark, data_dir)
    )
