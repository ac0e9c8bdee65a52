"""Tests that task count scales with input size, with bounded task sizes and unchanged results."""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shoptrail.operators.events import union_views_and_purchases
from shoptrail.operators.sessions import assign_session_numbers, build_product_paths
from shoptrail.plans.models.similarity import compared_products, find_nearest_products
from shoptrail.plans.visitors.journeys import visits
from shoptrail.settings import (
    HOT_KEY_MIN_ROWS,
    ROWS_PER_TASK,
    SHUFFLE_PARTITIONS,
    overridden,
)
from tests.support import assert_rows_equal, get_physical_plan, normalize_rows

TASK_ROWS = 200
SMALL_TASK_CONFIG = {
    ROWS_PER_TASK.key: TASK_ROWS,
    HOT_KEY_MIN_ROWS.key: 50,
    SHUFFLE_PARTITIONS.key: 1,
}

# Keys and slices are hash-partitioned, so some tasks get several times the target row count.
MAX_TASK_ROWS = 5 * TASK_ROWS


def generate_skewed_views(spark, num_crawlers):
    """Generate 6,000 views: 25% per crawler, and the rest from visitors with up to 20 each."""
    return spark.range(6_000).selectExpr(
        "id AS event_id",
        f"IF(id % 4 < {num_crawlers}, concat('crawler ', id % 4), string(id DIV 20)) AS user_id",
        "string(pmod(hash(id), 30)) AS product_id",
        "timestamp_seconds(id + 1800 * (id DIV 12)) AS timestamp",
        "200 AS response_code",
    )


def generate_crawler_session(spark, num_events):
    """Generate one session with an event per second and the same products in both halves.

    Every tenth event is a $10 purchase with a null product ID.
    """
    return spark.range(num_events).selectExpr(
        "id AS event_id",
        "'crawler' AS user_id",
        "id % 10 = 0 AS is_purchase",
        f"IF(id % 10 = 0, NULL, string(id % {num_events // 2})) AS product_id",
        "timestamp_seconds(id) AS timestamp",
        "200 AS response_code",
        "IF(id % 10 = 0, 10D, NULL) AS total_amount",
        "0 AS shipping_cost",
    )


def get_max_task_rows(ordered_events):
    events_pdf = (
        ordered_events.rows().select(spark_partition_id().alias("task"), "*").toPandas()
    )
    return events_pdf["task"].value_counts().max()


@pytest.mark.parametrize("crawlers", [0, 3])
def test_product_similarity_has_bounded_task_size(spark, crawlers):
    views_df = generate_skewed_views(spark, crawlers)
    single_task_rows = normalize_rows(find_nearest_products(views_df))
    with overridden(spark, SMALL_TASK_CONFIG):
        assert get_max_task_rows(build_product_paths(views_df)) <= MAX_TASK_ROWS
        assert_rows_equal(find_nearest_products(views_df), single_task_rows)


@pytest.mark.parametrize("crawlers", [0, 3])
def test_sessionization_has_bounded_task_size(spark, crawlers):
    views_df = generate_skewed_views(spark, crawlers)
    amount_columns = {"total_amount": col("event_id") / 100, "shipping_cost": lit(5)}
    events_df = union_views_and_purchases(
        views_df, views_df.where("event_id % 7 = 0").withColumns(amount_columns)
    )
    single_task_rows = normalize_rows(visits(events_df))
    with overridden(spark, SMALL_TASK_CONFIG):
        assert (
            get_max_task_rows(
                assign_session_numbers(events_df, ["is_purchase", "event_id"])
            )
            <= MAX_TASK_ROWS
        )
        assert_rows_equal(visits(events_df), single_task_rows)


def test_hot_key_slices_are_distributed_across_tasks(spark):
    exact_bounds_config = {
        "spark.sql.execution.rangeExchange.sampleSizePerPartition": 6_000
    }
    with overridden(spark, SMALL_TASK_CONFIG | exact_bounds_config):
        sessions = assign_session_numbers(
            generate_crawler_session(spark, 6_000), ["event_id"]
        )
        assert get_max_task_rows(sessions) <= TASK_ROWS


@pytest.mark.parametrize("length", [2_000, 6_000])
@pytest.mark.parametrize(
    ("job", "last_key"), [(visits, "product_id"), (compared_products, "b")]
)
def test_distinct_product_partition_count_scales_with_session_length(
    spark, job, last_key, length
):
    with overridden(spark, SMALL_TASK_CONFIG):
        plan = get_physical_plan(job(generate_crawler_session(spark, length)))
    [num_partitions] = re.findall(
        rf"hashpartitioning\(user_id#[^)]*, {last_key}#\d+, (\d+)\)", plan
    )
    assert int(num_partitions) * TASK_ROWS >= length * 9 // 10


def test_session_spanning_multiple_slices_counts_each_product_once(spark):
    start, end = (datetime.fromtimestamp(second, UTC) for second in (0, 1_999))
    with overridden(spark, SMALL_TASK_CONFIG):
        assert_rows_equal(
            visits(generate_crawler_session(spark, 2_000)),
            [("crawler", start, end, 1_800, 200, 900, 1_840.0)],
        )
