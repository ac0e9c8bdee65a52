"""Tests on small datasets with hand-computed results, covering both sides of each boundary."""

import math
from datetime import date

import pytest

from shoptrail.plans import discover_jobs
from shoptrail.schemas import PURCHASE, VIEW
from tests.shop import (
    SAMPLE_IP_RANGES,
    at,
    event,
    ip_range,
    messages,
    to_archive_rows,
    write_tables,
)
from tests.support import assert_rows_equal


@pytest.fixture
def answer(spark, tmp_path):
    def run_job(job_name, views=(), purchases=(), **tables):
        archives = {
            "view_events": to_archive_rows(views),
            "purchase_events": to_archive_rows(purchases),
        }
        data = write_tables(
            tmp_path, **{"ip_ranges": SAMPLE_IP_RANGES, **archives, **tables}
        )
        return discover_jobs()[job_name](spark, data)

    return run_job


def view(user_id="ann", timestamp=at(), **fields):
    return event(VIEW, user_id=user_id, timestamp=timestamp, **fields)


def purchase(user_id="ann", timestamp=at(), **fields):
    return event(PURCHASE, user_id=user_id, timestamp=timestamp, **fields)


def test_funnel_starts_at_first_view_and_repeat_purchases_require_two_dates(answer):
    purchases = [
        purchase("early", at(seconds=-1)),
        purchase("failed", response_code=500),
        *(purchase("one day", time) for time in (at(), at(days=1, seconds=-1))),
        *(purchase("two days", time) for time in (at(days=1, seconds=-1), at(days=1))),
        purchase("no view"),
    ]
    views = [view(user_id) for user_id in ("early", "failed", "one day", "two days")]
    assert_rows_equal(
        answer("category_funnel", views, purchases), [("coats", 4, 3, 2, 1)]
    )


def test_retention_week_starts_on_monday_utc(answer):
    views = [
        view("a", at(seconds=-1)),
        view("a"),
        view("b"),
        view("b", at(days=7, seconds=-1)),
    ]
    purchases = [purchase("c"), purchase("c", at(days=14))]
    first_cohort = date(2025, 2, 24)
    second_cohort = date(2025, 3, 3)
    expected = [(first_cohort, 0, 1, 0, 1.0), (first_cohort, 1, 1, 0, 1.0)]
    expected += [(second_cohort, 0, 2, 1, 1.0), (second_cohort, 2, 1, 1, 0.5)]
    assert_rows_equal(answer("weekly_retention", views, purchases), expected)


def test_tied_buyers_get_equal_rfm_scores(answer):
    purchases = [purchase("a"), purchase("a"), purchase("b", at(hours=23))]
    purchases += [
        purchase("c", at(seconds=-1)),
        purchase("d", at(days=-9), total_amount=None),
    ]
    expected = [("a", 0, 2, 177.92, 3, 4, 4), ("b", 0, 1, 88.96, 3, 1, 2)]
    expected += [("c", 1, 1, 88.96, 2, 1, 2), ("d", 9, 1, 0.0, 1, 1, 1)]
    assert_rows_equal(answer("buyer_rfm_scores", purchases=purchases), expected)


def test_flags_traffic_beyond_five_median_absolute_deviations(answer):
    weekly_counts = {0: [1, 1, 6], 1: [1, 1, 7], 2: [1, 3, 13], 3: [1, 3, 14]}
    views = [
        view(timestamp=at(weeks=week, hours=hour))
        for hour, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    expected = [("XN", at(weeks=2, hours=1), 7, 1.0, 0.0)]
    expected += [("XN", at(weeks=2, hours=3), 14, 3.0, 2.0)]
    assert_rows_equal(answer("traffic_anomalies", views), expected)


def test_flags_impossible_travel_above_500_km_and_1000_km_per_hour(answer):
    # At the equator, 4.49 degrees is 499.3 km; 4.5 degrees takes 1801.4 s at the speed threshold.
    coords_by_ip = {"0.0.0.1": "0,0", "0.0.0.2": "0,4.49", "0.0.0.3": "0,4.5"}
    ranges = [
        ip_range(n, ip, ip, ("", "", "XN", coords_by_ip[ip]))
        for n, ip in enumerate(coords_by_ip)
    ]
    trips = [
        ("near", 0, "0.0.0.2"),
        ("slow", 1802, "0.0.0.3"),
        ("fast", 1801, "0.0.0.3"),
    ]
    views = [view(user_id, ip="0.0.0.1") for user_id, _, _ in trips]
    views += [
        view(user_id, at(seconds=seconds), ip=ip) for user_id, seconds, ip in trips
    ]
    expected = [(6, 3, "fast", 6371 * math.radians(4.5), 1801.0)]
    assert_rows_equal(answer("impossible_travel", views, ip_ranges=ranges), expected)


def test_price_sensitivity_when_doubling_price_halves_conversion(answer):
    views = [view(product_price=price) for price in [10.0, 20.0] * 4 + [0.0]]
    views.append(view(product_id="one price only"))
    purchases = [purchase(product_price=price) for price in (10.0, 10.0, 20.0, 15.0)]
    expected = [("coats", 1, 8, (1 / 4 - 2 / 4) / math.log(2))]
    assert_rows_equal(answer("price_sensitivity", views, purchases), expected)


def test_reverting_to_previous_price_creates_new_version(answer):
    hourly_prices = [(0, 5.0), (1, math.nan), (2, 5.0), (3, 4.0), (3, 5.0), (4, 0.0)]
    views = [
        view(timestamp=at(hours=hour), product_price=price)
        for hour, price in hourly_prices
    ]
    changed_at = at(hours=3)
    expected = [
        (1, 5.0, at(), changed_at, 2),
        (2, 4.0, changed_at, changed_at, 1),
        (3, 5.0, changed_at, None, 1),
    ]
    assert_rows_equal(
        answer("product_price_history", views).drop("product_id"), expected
    )


def test_amount_audit_flags_each_issue_type_and_accepts_large_valid_order(answer):
    orders = [(math.inf, 0, 1.0), (5.0, 0, 0.0), (5.0, 2, 10.005), (5.0, 2, 10.004)]
    orders += [(29.9, 3, 89.7), (1e18, 1, 1e18)]
    purchases = [
        purchase(product_price=p, quantity=n, total_amount=t) for p, n, t in orders
    ]
    expected = [(1, "incomplete", None), (2, "not_positive", None)]
    expected += [(3, "amount_mismatch", 0.01), (5, "rounding_gap", -0.01)]
    assert_rows_equal(answer("order_amount_audit", purchases=purchases), expected)


def test_session_times_out_after_30_minutes_and_single_view_is_a_bounce(answer):
    path = [(0, "a"), (1799, "b"), (3599, "a")]
    views = [
        view(timestamp=at(seconds=second), product_id=product)
        for second, product in path
    ]
    expected = [("a", 2, 2, 1, 1, 0.5), ("b", 1, 0, 1, 0, None)]
    assert_rows_equal(answer("landing_products", views), expected)


def test_category_spellings_normalize_case_whitespace_and_unicode_but_keep_accents(
    answer,
):
    views_by_category = {"pr\xeat": 9, "PR\xcaT": 3, " prêt ": 2, "pret": 1, None: 1}
    counts = [
        (0, "XN", category, total) for category, total in views_by_category.items()
    ]
    expected = [("PR\xcaT", "pr\xeat", 3, 0), (" prêt ", "pr\xeat", 2, 0)]
    assert_rows_equal(answer("category_spellings", stored_view_counts=counts), expected)


def test_message_arriving_exactly_at_lateness_threshold_is_not_missed(answer):
    arrival_times = [
        at(minutes=60),
        at(minutes=61),
        at(minutes=61, seconds=1),
        at(days=9),
    ]
    sent = messages(VIEW, [view(timestamp=at(minutes=5))] * 4)
    received = [
        row | {"received_at": time}
        for row, time in zip(sent, arrival_times, strict=True)
    ]
    coverage_df = answer("waiting_time_coverage", view_messages=received).filter(
        "wait_minutes <= 10"
    )
    assert_rows_equal(
        coverage_df.select("wait_minutes", "missed_pct"),
        [(0, 75.0), (1, 50.0), (10, 25.0)],
    )


def test_time_to_first_purchase_censors_visitors_with_short_follow_up(answer):
    views = [*map(view, "abcd"), view("brief", at(days=2))]
    purchases = [purchase("a", at(days=1, seconds=-1)), purchase("b", at(days=1))]
    purchases += [
        purchase("c", at(seconds=-1)),
        purchase("no view", at(days=2, hours=1)),
    ]
    expected = [
        ("XN", 0, 5, 1, 1, 4 / 5),
        ("XN", 1, 3, 1, 0, 8 / 15),
        ("XN", 2, 2, 0, 2, 8 / 15),
    ]
    assert_rows_equal(answer("time_to_first_purchase", views, purchases), expected)


def test_hit_and_checkout_use_catalog_version_as_of_hit_time(answer):
    catalog_files = {
        1: (at(), ["p1,10,old"]),
        2: (at(days=1), ["p1,n/a,bad", "p1,20,new", "p1,30,other"]),
    }
    lines = [
        (file_id, line_no, time, line)
        for file_id, (time, product_lines) in catalog_files.items()
        for line_no, line in enumerate(["sku,price,terms", *product_lines], 1)
    ]
    hit_times = [at(seconds=-1), None, at(days=1, seconds=-1), at(days=1)]
    hits = [
        view(timestamp=time, hit_id=hit_id) for hit_id, time in enumerate(hit_times)
    ]
    checkouts = [
        purchase(timestamp=at(days=2), checkout_id=n, hit_id=n) for n in (0, 2, 3)
    ]
    tables = {"catalog_lines": lines, "page_hits": hits, "checkouts": checkouts}
    reports_df = answer("catalog_files_to_reports", **tables).filter(
        "report = 'category'"
    )
    expected = [(None, 2, 1, 0.0), ("old", 1, 1, 27.6), ("new", 1, 1, 55.2)]
    assert_rows_equal(reports_df.drop("report", "country", "pct"), expected)
