"""Conversion funnels, cohort retention and RFM scores."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    lag,
    lit,
    unix_date,
    when,
)

from shoptrail.functions.clock import utc_date, utc_week
from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.nulls import all_not_null, sum_or_zero
from shoptrail.operators.events import filter_successful
from shoptrail.operators.ordering import order_within_keys, sum_of
from shoptrail.plans.inputs import (
    read_archived_events,
    read_archived_purchases,
    read_archived_views,
)
from shoptrail.sources.scratch import materialize

MAX_RFM_SCORE = 5

# Maps each score column to its underlying measure. Higher is better for all three.
_SCORED_MEASURES = {
    "r_score": "last_day",
    "f_score": "frequency",
    "m_score": "monetary",
}


def count_funnel_stages(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count each category's viewers and those who reached checkout, purchase and repeat purchase.

    A visitor's stage depends on three timestamps: the last attempt, the last purchase and, for
    repeat purchases, the last purchase on an earlier day. Each is a max aggregate, which avoids
    joining views to purchases.
    """
    keys = ["product_category", "user_id"]
    timestamp = col("timestamp")
    has_required_fields = all_not_null("user_id", "timestamp")
    entries = (
        filter_successful(views)
        .filter(has_required_fields)
        .select(*keys, timestamp.alias("entry"))
    )
    attempts = purchases.filter(has_required_fields).select(
        *keys, timestamp.alias("attempt")
    )
    previous_purchase = lag("purchase").over(
        Window.partitionBy(*keys).orderBy("purchase")
    )
    purchase_days = (
        filter_successful(purchases)
        .filter(has_required_fields)
        .groupBy(*keys, utc_date(timestamp))
        .agg(F.max(timestamp).alias("purchase"))
        .select(*keys, "purchase", previous_purchase.alias("earlier_purchase"))
    )
    stages = {
        "attempters": "attempt",
        "buyers": "purchase",
        "repeat_buyers": "earlier_purchase",
    }
    visitors = (
        entries.unionByName(attempts, allowMissingColumns=True)
        .unionByName(purchase_days, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("entry").alias("entry"),
            *(F.max(ts).alias(ts) for ts in stages.values()),
        )
        .filter(col("entry").isNotNull())
    )
    return visitors.groupBy("product_category").agg(
        count("*").alias("viewers"),
        *(
            count_if(col(ts) >= col("entry")).alias(stage)
            for stage, ts in stages.items()
        ),
    )


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each category's conversion funnel: view, checkout, purchase and repeat purchase."""
    return count_funnel_stages(
        read_archived_views(spark, data_dir), read_archived_purchases(spark, data_dir)
    )


def compute_cohort_activity(events: DataFrame) -> DataFrame:
    """Count active visitors and buyers by cohort (week of first activity) and week offset."""
    weekly_activity = (
        filter_successful(events, "user_id", "timestamp")
        .groupBy("user_id", utc_week("timestamp").alias("week"))
        .agg(bool_or("is_purchase").alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = weekly_activity.groupBy(
        "cohort_week", week_offset.alias("week_offset")
    ).agg(count("*").alias("active_visitors"), count_if("bought").alias("buyers"))
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", col("active_visitors") / cohort_size)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and buyer counts for each cohort of new visitors."""
    return compute_cohort_activity(read_archived_events(spark, data_dir))


def _compute_score_bands(buyers: DataFrame) -> list[Row]:
    """Collect the ``lowest`` and ``highest`` value per measure and score (at most 15 rows)."""
    measures = (col(name).cast("decimal(38,2)") for name in _SCORED_MEASURES.values())
    values = buyers.select(*measures).unpivot([], None, "measure", "value")
    histogram = materialize(
        values.groupBy("measure", "value").count(), "measure-values"
    )
    ranked = (
        order_within_keys(histogram, ["measure"], ["value"])
        .look_back(worse=sum_of("count"))
        .rows()
    )
    score = 1 + floor(MAX_RFM_SCORE * col("worse") / buyers.agg(count("*")).scalar())
    bands = ranked.withColumn("score", score).groupBy("measure", "score")
    return bands.agg(
        F.min("value").alias("lowest"), F.max("value").alias("highest")
    ).collect()


def _score_from_bands(measure: str, bands: list[Row]) -> Column:
    score = lit(1)
    for band in sorted(
        (b for b in bands if b.measure == measure), key=lambda b: b.score
    ):
        score = when(col(measure) >= band.lowest, band.score).otherwise(score)
    return score


def compute_rfm_scores(purchases: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Score buyers by the share of buyers with a strictly lower value; ties get the same score.

    Exact score boundaries are computed from a histogram of each measure, which avoids sorting the
    buyers.
    """
    buyers = materialize(
        filter_successful(purchases, "user_id", "timestamp")
        .groupBy("user_id")
        .agg(
            unix_date(utc_date(F.max("timestamp"))).alias("last_day"),
            count("*").alias("frequency"),
            sum_or_zero(order_total(rate)).alias("monetary"),
        ),
        "buyers",
    )
    bands = _compute_score_bands(buyers)
    latest_day = max(
        (int(band.highest) for band in bands if band.measure == "last_day"), default=0
    )
    return buyers.select(
        "user_id",
        (latest_day - col("last_day")).alias("recency_days"),
        "frequency",
        col("monetary").cast("double"),
        *(
            _score_from_bands(measure, bands).alias(name)
            for name, measure in _SCORED_MEASURES.items()
        ),
    )


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and euro spend."""
    return compute_rfm_scores(read_archived_purchases(spark, data_dir), rate)
