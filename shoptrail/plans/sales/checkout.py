"""Checkout reports: conversion by device, payment and shipping mix, and failed checkouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    struct,
    try_divide,
    when,
)

from shoptrail.functions.money import EURO_RATE, Rate, order_total
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.events import is_success, filter_successful
from shoptrail.operators.ranking import compute_exact_medians
from shoptrail.operators.time_joins import asof_join
from shoptrail.plans.inputs import read_archived_events, read_archived_purchases
from shoptrail.schemas import DEVICE_FIELDS, VISITOR_PRODUCT_KEYS
from shoptrail.sources.scratch import materialize

RETRY_WINDOW = timedelta(minutes=30)


def build_device_cube(events: DataFrame) -> DataFrame:
    """Compute conversion and failure rates over a cube of device type, OS and browser.

    ``rolled_up`` is the grouping ID, with bits 4, 2 and 1 marking the rolled-up columns. Events are
    pre-aggregated by all three dimensions, so the cube expands those few rows, not the raw events.
    """
    is_purchase = col("is_purchase")
    measures = {
        "total_views": is_success() & ~is_purchase,
        "total_purchases": is_success() & is_purchase,
        "failed_requests": ~is_success(),
    }
    views, purchases, failures = (col(name) for name in measures)
    return (
        events.groupBy(*DEVICE_FIELDS)
        .agg(*(count_if(condition).alias(name) for name, condition in measures.items()))
        .cube(*DEVICE_FIELDS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            "rolled_up",
            *DEVICE_FIELDS,
            *measures,
            try_divide(purchases, views).alias("conversion"),
            (failures / (views + purchases + failures)).alias("failure_rate"),
        )
    )


def device_conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare conversion and failure rates across device types, operating systems and browsers."""
    return build_device_cube(read_archived_events(spark, data_dir))


def compute_method_mix(purchases: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Compute counts, revenue and exact median order value per payment and shipping method."""
    grouped = purchases.groupBy(
        struct("payment_method", "shipping_method").alias("methods"),
        when(is_success(), order_total(rate)).alias("total_price"),
    )
    histogram = materialize(
        grouped.agg(
            count("*").alias("attempts"),
            count_if(is_success()).alias("purchases"),
            count_if(is_success() & (col("shipping_cost") == 0)).alias("free_shipping"),
        ),
        "order-values",
    )
    count_cols = ["attempts", "purchases", "free_shipping"]
    totals = histogram.groupBy("methods").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        sum_or_zero(col("total_price") * col("purchases"))
        .cast("double")
        .alias("revenue"),
    )
    medians = compute_exact_medians(histogram, "methods", "total_price", "purchases")
    return totals.join(medians, "methods", "left").select(
        "methods.*", *count_cols, "revenue", col("median").alias("median_order_value")
    )


def payment_shipping_mix(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Break down checkout attempts, purchases and order value by payment and shipping method."""
    return compute_method_mix(read_archived_purchases(spark, data_dir), rate)


def failed_checkouts(purchases: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Aggregate failures, recovered failures and lost revenue per response code and category.

    A failure is recovered if the visitor buys the same product within ``RETRY_WINDOW``. Only
    unrecovered failures count as lost revenue.
    """
    failures = purchases.filter(~is_success()).withColumn(
        "total_price", order_total(rate)
    )
    successes = filter_successful(purchases)
    with_retries = asof_join(
        failures, successes, VISITOR_PRODUCT_KEYS, RETRY_WINDOW, ahead=True
    )
    is_recovered = col("nearest").isNotNull()
    return with_retries.groupBy("response_code", "product_category").agg(
        count("*").alias("failures"),
        count_if(is_recovered).alias("recovered"),
        sum_or_zero(when(~is_recovered, col("total_price")))
        .cast("double")
        .alias("lost_revenue"),
    )


def lost_revenue(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """Report revenue lost to failed checkouts that the visitor did not complete on a retry."""
    return failed_checkouts(read_archived_purchases(spark, data_dir), rate)
