"""Test that ordered calculations give the same results whether or not a key spans partitions."""

import random
import statistics
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id, when

from shoptrail.operators.ordering import order_within_keys, last_of, max_of, sum_of
from shoptrail.operators.ranking import compute_exact_medians
from shoptrail.operators.time_joins import asof_join, count_in_lookback_window
from shoptrail.settings import overridden
from tests.shop import at, table
from tests.support import assert_rows_equal

KEYS = ["hot"] * 20 + [None] * 10 + [f"key {number}" for number in range(30)]
WINDOW_DURATION = timedelta(seconds=5)
TIMED_SCHEMA = "key string, timestamp timestamp, event_id bigint, weight bigint"


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "as one sequence"])
def test_look_back_matches_brute_force(spark, at_any_size, keys):
    rng = random.Random(6)
    values = [None] * 40 + list(range(-5, 6))
    rows = [(rng.choice(KEYS), step, rng.choice(values)) for step in range(600)]
    expected = []
    for key, step, value in rows:
        preceding = [
            v for k, _, v in rows[:step] if v is not None and (k == key or not keys)
        ]
        last_value = preceding[-1] if preceding else None
        expected.append(
            (key, step, value, last_value, max(preceding, default=None), sum(preceding))
        )

    shuffled_df = table(
        spark, "key string, step int, value bigint", rng.sample(rows, len(rows))
    )
    aggregates = {
        "last": last_of("value"),
        "largest": max_of("value"),
        "total": sum_of("value"),
    }
    assert_rows_equal(
        order_within_keys(shuffled_df, keys, ["step"]).look_back(**aggregates).rows(),
        expected,
    )


def test_hot_key_is_spread_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000)
    skewed_df = spark.range(600_000).withColumn("key", key)
    # Adaptive query execution would otherwise coalesce partitions smaller than 1 MB.
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        counts_df = (
            order_within_keys(skewed_df, ["key"], ["id"])
            .look_back(before=sum_of(lit(1)))
            .rows()
        )
        hot_key_df = counts_df.withColumn("task", spark_partition_id()).filter(
            "key = -1"
        )
        correct_rows_by_partition = dict(
            hot_key_df.groupBy("task").agg(count_if(expr("before * 3 = id"))).collect()
        )
    assert sum(correct_rows_by_partition.values()) == 200_000
    assert max(correct_rows_by_partition.values()) < 100_000


def make_timed_rows(seed):
    rng = random.Random(seed)
    timestamps = [
        None,
        *(at(seconds=second) for second in range(0, 200, 5)),
        at(seconds=5.000001),
    ]
    return [
        (rng.choice(KEYS), rng.choice(timestamps), n, rng.randint(1, 3))
        for n in range(150)
    ]


def find_marks_in_window(left_row, right_rows, ahead=False):
    candidates = [
        r
        for r in right_rows
        if None not in (*r[:2], left_row[1]) and r[0] == left_row[0]
    ]
    distances = (
        (r[1] - left_row[1] if ahead else left_row[1] - r[1], -r[2], r)
        for r in candidates
    )
    return [
        row
        for distance, _, row in sorted(distances)
        if timedelta(0) <= distance <= WINDOW_DURATION
    ]


@pytest.mark.parametrize("ahead", [False, True])
def test_asof_join_matches_brute_force(spark, at_any_size, ahead):
    left_rows = make_timed_rows(7)
    right_rows = make_timed_rows(8)
    input_dfs = table(spark, TIMED_SCHEMA, left_rows), table(
        spark, TIMED_SCHEMA, right_rows
    )
    joined_df = asof_join(*input_dfs, ["key"], WINDOW_DURATION, ["event_id"], ahead)
    expected = [
        (
            row[2],
            next((r[2] for r in find_marks_in_window(row, right_rows, ahead)), None),
        )
        for row in left_rows
    ]
    assert_rows_equal(
        joined_df.select("event_id", col("nearest.event_id").alias("mark")), expected
    )


def test_lookback_window_count_matches_brute_force(spark, at_any_size):
    left_rows = make_timed_rows(9)
    right_rows = make_timed_rows(10)
    expected = []
    for left_row in left_rows:
        matches = find_marks_in_window(left_row, right_rows)
        expected.append(
            (
                left_row[2],
                sum(row[3] for row in matches),
                matches[0][1] if matches else None,
            )
        )
    counts_df = count_in_lookback_window(
        table(spark, TIMED_SCHEMA, left_rows),
        table(spark, TIMED_SCHEMA, right_rows),
        ["key"],
        WINDOW_DURATION,
    )
    assert_rows_equal(counts_df.select("event_id", "matches", "last_match"), expected)


def test_histogram_medians_are_exact(spark, at_any_size):
    rng = random.Random(11)
    values = {key: rng.choices(range(-9, 40), k=key * key) for key in range(1, 12)}
    rows = [
        (key, *value_count)
        for key in values
        for value_count in Counter(values[key]).items()
    ]
    histogram_df = table(
        spark, "key int, value bigint, n bigint", [*rows, (1, None, 5), (0, None, 1)]
    )
    expected = [(key, float(statistics.median(values[key]))) for key in values]
    assert_rows_equal(
        compute_exact_medians(histogram_df, "key", "value", "n"), expected
    )
