"""Test that sketches and samples stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoptrail.plans.estimates.audiences import (
    approx_audience_overlap,
    approx_rolling_visitors,
    approx_unique_visitors,
)
from shoptrail.plans.estimates.distributions import (
    approx_heavy_addresses,
    approx_order_value_quantiles,
    find_heavy_hitter_ips,
    sample_views_by_country,
)
from shoptrail.schemas import VIEW
from tests.shop import at, event, to_archive_rows, write_tables
from tests.support import ask, assert_rows_equal, normalize_rows

FROM_VIEWS_SQL = "FROM counted_events WHERE kind = 'view'"


def audiences_by(data, group_expr):
    rows = ask(
        data,
        f"SELECT {group_expr}, list(user_id) {FROM_VIEWS_SQL} AND user_id IS NOT NULL GROUP BY 1",
    )
    return {group: set(visitors) for group, visitors in rows if group is not None}


def test_unique_visitors(spark, data):
    exact_sql = f"SELECT country, product_category, count(*), count(DISTINCT user_id) {FROM_VIEWS_SQL}"
    expected = {row[:3]: row[3] for row in ask(data, f"{exact_sql} GROUP BY ALL")}
    estimated = {
        row[:3]: row[3] for row in normalize_rows(approx_unique_visitors(spark, data))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)
    assert all(estimated[key] == 0 for key in expected if expected[key] == 0)


def test_rolling_visitors(spark, data):
    daily_visitors = audiences_by(data, "timestamp::DATE")
    rows = normalize_rows(approx_rolling_visitors(spark, data))
    assert sorted(row[0] for row in rows) == sorted(daily_visitors)
    for day, *estimates in rows:
        windows = (
            [daily_visitors[d] for d in daily_visitors if 0 <= (day - d).days < days]
            for days in (1, 7, 28)
        )
        expected = [len(set().union(*window)) for window in windows]
        assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_daily_sketches_update_incrementally_without_earlier_views(spark, tmp_path):
    for day, visitors in enumerate(["abc", "cd"]):
        views = to_archive_rows(
            event(VIEW, user_id=user_id, timestamp=at(days=day)) for user_id in visitors
        )
        data = write_tables(tmp_path / f"day-{day}", view_events=views)
        result_df = approx_rolling_visitors(
            spark, data, f"{tmp_path}/sketches", at(days=day).date()
        )
    assert_rows_equal(result_df, [(at().date(), 3, 3, 3), (at(days=1).date(), 2, 4, 4)])


def test_audience_overlap(spark, data):
    audiences = audiences_by(data, "product_category")
    rows = normalize_rows(approx_audience_overlap(spark, data))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, union_size, intersection_size in rows:
        expected = len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b])
        assert (union_size, intersection_size) == pytest.approx(
            expected, abs=max(2, 0.03 * expected[0])
        )
        assert 0 <= intersection_size <= union_size


def test_order_value_quantiles(spark, data):
    from_orders_sql = "FROM counted_events WHERE total_price IS NOT NULL GROUP BY 1"
    order_values = dict(
        ask(
            data,
            f"SELECT country, list_sort(list(total_price::DOUBLE)) {from_orders_sql}",
        )
    )
    rows = normalize_rows(approx_order_value_quantiles(spark, data))
    assert {row[0]: row[1] for row in rows} == {
        name: len(amounts) for name, amounts in order_values.items()
    }
    for country, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n))
            assert (
                order_values[country][min_rank - 1]
                <= estimate
                <= order_values[country][max_rank - 1]
            )


def assert_heavy_addresses(result_df, request_counts, total_requests):
    estimates = dict(normalize_rows(result_df))
    assert {
        ip for ip, count in request_counts.items() if count >= 0.002 * total_requests
    } <= set(estimates)
    for ip, estimate in estimates.items():
        assert request_counts[ip] >= 0.0015 * total_requests
        assert abs(estimate - request_counts[ip]) <= 0.0005 * total_requests


def test_heavy_hitter_ips(spark, data):
    counts = dict(
        ask(
            data, "SELECT ip, count(*) FROM view_events WHERE ip IS NOT NULL GROUP BY 1"
        )
    )
    assert_heavy_addresses(
        approx_heavy_addresses(spark, data), counts, sum(counts.values())
    )


def test_heavy_hitter_ips_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 1500 IN (1, 2, 4) THEN 'just' ELSE id || '' END"
    views_df = spark.range(600_000).selectExpr(f"{ip_expr} AS ip")
    assert_heavy_addresses(
        find_heavy_hitter_ips(views_df), {"hot": 200_000, "just": 1_200}, 600_000
    )


def test_stratified_sample_is_uniform_within_each_country(spark, data):
    views_by_country = defaultdict(set)
    samples_by_country = defaultdict(list)
    for row in ask(
        data, f"SELECT event_id, country, product_category {FROM_VIEWS_SQL}"
    ):
        views_by_country[row[1]].add(row)
    for *row, weight in normalize_rows(sample_views_by_country(spark, data)):
        samples_by_country[row[1]].append(tuple(row))
        assert weight == pytest.approx(max(1, len(views_by_country[row[1]]) / 200))
    for country, population in views_by_country.items():
        sample = samples_by_country[country]
        assert len(sample) == len(set(sample) & population) == min(len(population), 200)
        sample_counts = Counter(row[2] for row in sample)
        for category, count in Counter(row[2] for row in population).items():
            assert (
                abs(sample_counts[category] / len(sample) - count / len(population))
                <= 0.2
            )
        ranks = {
            event_id: n
            for n, event_id in enumerate(sorted(row[0] for row in population))
        }
        for n, event_id in enumerate(sorted(row[0] for row in sample)):
            assert abs(n / len(sample) - ranks[event_id] / len(population)) <= 0.2


def test_sample_is_determined_by_seed(spark, sample_data):
    first_df, same_seed_df, other_seed_df = (
        sample_views_by_country(spark, sample_data, seed=s) for s in (1, 1, 2)
    )
    assert_rows_equal(same_seed_df, first_df)
    assert normalize_rows(other_seed_df) != normalize_rows(first_df)
