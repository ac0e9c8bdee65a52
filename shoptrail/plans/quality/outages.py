"""Detection of server outages, during which event counts understate demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    session_window,
    timestamp_seconds,
    when,
)

from shoptrail.functions.clock import MINUTE, time_bucket_index
from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.events import is_server_error
from shoptrail.plans.inputs import read_archived_events

# A time slot is an outage if server errors reach the minimum count and exceed the rate threshold.
SLOT_SECONDS = 30 * MINUTE
MIN_SERVER_ERRORS = 3
OUTAGE_THRESHOLD_PERCENT = 20


def detect_outages(events: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Merge consecutive outage slots into periods, with the count and value of failed checkouts."""
    error_count = col("server_errors")
    slot_start = timestamp_seconds(
        time_bucket_index("timestamp", SLOT_SECONDS) * SLOT_SECONDS
    )
    outage_slots = (
        events.filter(col("timestamp").isNotNull())
        .groupBy(slot_start.alias("slot_start"))
        .agg(
            count("*").alias("requests"),
            count_if(is_server_error()).alias("server_errors"),
            count_if(is_server_error() & col("is_purchase")).alias("failed_checkouts"),
            F.sum(when(is_server_error(), order_total(rate))).alias("failed_value"),
        )
        .filter(error_count >= MIN_SERVER_ERRORS)
        .filter(100 * error_count > OUTAGE_THRESHOLD_PERCENT * col("requests"))
    )
    # Merge adjacent slots. A constant grouping key is safe: there are at most 48 slots per day.
    count_cols = ["requests", "server_errors", "failed_checkouts"]
    return (
        outage_slots.groupBy(
            lit("shop"), session_window("slot_start", f"{SLOT_SECONDS} seconds")
        )
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            sum_or_zero("failed_value").cast("double").alias("failed_value"),
        )
        .select(
            col("session_window.start").alias("outage_start"),
            col("session_window.end").alias("outage_end"),
            *count_cols,
            "failed_value",
        )
    )


def outage_periods(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Report periods with a high server error rate and the euro value of the failed orders."""
    return detect_outages(read_archived_events(spark, data_dir), rate)
