"""Test job thresholds with hand-built boundary cases."""

import random
from itertools import combinations

from shoptrail.plans.quality.outages import detect_outages
from shoptrail.plans.quality.traffic import find_high_rate_ips
from shoptrail.plans.sales.baskets import mine_category_itemsets, find_product_pairs
from shoptrail.plans.sales.products import classify_products_by_revenue
from shoptrail.plans.visitors.identity import build_identity_clusters
from shoptrail.schemas import PURCHASE, VIEW
from tests.shop import archive, at, event, create_events_df
from tests.support import assert_rows_equal


def test_request_rate_uses_sliding_minute_with_exclusive_end(spark):
    last_request_seconds = {"fast": 89.999, "just too slow": 90}
    views = [
        event(VIEW, ip=ip, timestamp=at(seconds=second))
        for ip, last_second in last_request_seconds.items()
        for second in [30] * 15 + [61] * 14 + [last_second]
    ]
    assert_rows_equal(
        find_high_rate_ips(archive(spark, VIEW, views)), [("fast", 30, 30, 30, 1)]
    )


def test_shared_signature_links_five_user_ids_but_not_six(spark):
    visitors_by_ip = {"home": "abcde", "flat": "ef", "office": "fuvwxy", None: "az"}
    views = [
        event(VIEW, ip=ip, user_id=user_id)
        for ip in visitors_by_ip
        for user_id in [*visitors_by_ip[ip], ""]
    ]
    expected = [
        *((user_id, "a", 6) for user_id in "abcdef"),
        *((user_id, user_id, 1) for user_id in "uvwxyz"),
    ]
    assert_rows_equal(
        build_identity_clusters(archive(spark, VIEW, views * 2)), expected
    )


def test_outage_spans_adjacent_windows_but_not_low_traffic_ones(spark):
    errors_by_minute = {0: 2, 59: 3, 60: 2, 90: 3, 150: 3}
    error_minutes = [
        minute
        for minute, error_count in errors_by_minute.items()
        for _ in range(error_count)
    ]
    views = [
        event(VIEW, timestamp=at(minutes=minute), response_code=503)
        for minute in error_minutes
    ]
    views += [event(VIEW, timestamp=at(minutes=150))] * 12
    events_df = create_events_df(
        spark, views, [event(PURCHASE, response_code=500), event(PURCHASE)]
    )
    assert_rows_equal(
        detect_outages(events_df),
        [
            (at(), at(minutes=60), 7, 6, 1, 88.96),
            (at(minutes=90), at(minutes=120), 3, 3, 0, 0.0),
        ],
    )


def test_abc_classes_split_exactly_at_revenue_share_thresholds(spark):
    amounts = {"a": 80.0, "b": 15.0, "c": 5.0, "refunded": -1.0}
    purchases = [
        event(PURCHASE, product_id=product_id, total_amount=amounts[product_id])
        for product_id in amounts
    ]
    classes_df = classify_products_by_revenue(archive(spark, PURCHASE, purchases))
    assert_rows_equal(
        classes_df.select("product_id", "abc_class"), zip("abc", "ABC", strict=True)
    )


def test_category_itemsets_require_at_least_one_percent_support(spark):
    baskets = [["hats", "bags"]] * 6 + [["hats"]] + [[f"rare {n}"] for n in range(693)]
    purchases = [
        event(PURCHASE, user_id=str(buyer), product_category=category)
        for buyer, basket in enumerate(baskets)
        for category in basket
    ]
    assert_rows_equal(
        mine_category_itemsets(archive(spark, PURCHASE, purchases)),
        [(["hats"], 1, 7, 0.01)],
    )


def test_product_pair_counts_are_exact_when_large_baskets_are_chunked(
    spark, at_any_size
):
    rng = random.Random(16)
    products = [f"p{i:02}" for i in range(40)]
    baskets = [rng.sample(products, size) for size in [40, 30, 30, *[3] * 20, 1]]
    buyers = {
        p: {n for n, basket in enumerate(baskets) if p in basket} for p in products
    }
    expected = []
    for a, b in combinations(products, 2):
        count_both = len(buyers[a] & buyers[b])
        count_a = len(buyers[a])
        count_b = len(buyers[b])
        if count_both >= 2:
            expected.append(
                (
                    a,
                    b,
                    count_both,
                    count_a,
                    count_b,
                    count_both * len(baskets) / (count_a * count_b),
                )
            )
    purchases = [
        event(PURCHASE, user_id=str(n), product_id=p) for p in buyers for n in buyers[p]
    ]
    assert_rows_equal(
        find_product_pairs(archive(spark, PURCHASE, purchases), chunk_products=4),
        expected,
    )


def test_single_huge_basket_avoids_self_join_explosion(spark):
    reseller_df = spark.range(200_000).selectExpr("'reseller' AS user_id", "id")
    other_buyers_df = spark.range(200_000).selectExpr(
        "string(id DIV 2) AS user_id", "id"
    )
    purchases_df = reseller_df.union(other_buyers_df).selectExpr(
        "*", "id AS product_id", "200 AS response_code"
    )
    assert_rows_equal(
        find_product_pairs(purchases_df).groupBy("buyers_both").count(), [(2, 100_000)]
    )
