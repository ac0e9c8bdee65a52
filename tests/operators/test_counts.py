from shoptrail.operators.counts import compute_purchase_shares, aggregate_traffic
from shoptrail.operators.events import enrich_events
from shoptrail.operators.geolocation import Ipv4Locator
from shoptrail.schemas import PLACE_FIELDS, PURCHASE
from tests.shop import (
    NORTH_LOCATION,
    SAMPLE_IP_RANGES,
    UNKNOWN_LOCATION,
    UNMAPPED_IP,
    event,
    table,
)
from tests.support import assert_rows_equal

VIEWS = [(0, "ES", "shoes", 2), (1, "ES", "shoes", 1), (1, None, "coats", 1)]
PURCHASES = [
    (0, "ES", "shoes", 1),
    (1, "ES", "shoes", 2),
    (1, "ES", None, 1),
    (1, "FR", None, 1),
]


def test_enrichment_keeps_only_status_200_and_drops_request_fields(spark):
    non_200_events = [event(PURCHASE, response_code=code) for code in (204, 500, None)]
    rows = [
        event(PURCHASE),
        event(PURCHASE, ip=UNMAPPED_IP, shipping_cost=None),
        *non_200_events,
    ]
    locator = Ipv4Locator(table(spark, "ip_ranges", SAMPLE_IP_RANGES))
    enriched_df = enrich_events(
        table(spark, "purchase_events", rows), PURCHASE, locator
    )
    assert not {"event", "ip", "currency", "response_code"} & set(enriched_df.columns)
    assert_rows_equal(
        enriched_df.select(*PURCHASE.money_fields, "total_price", *PLACE_FIELDS),
        [
            (27.51, 82.52, 6.44, 88.96, *NORTH_LOCATION),
            (27.51, 82.52, None, None, *UNKNOWN_LOCATION),
        ],
    )


def test_traffic_keeps_keys_present_in_only_one_input(spark):
    views_df = table(spark, "stored_view_counts", VIEWS)
    purchases_df = table(spark, "stored_purchase_counts", PURCHASES)
    by_country_df = aggregate_traffic(["country"], views_df, purchases_df)
    assert_rows_equal(by_country_df, [("ES", 3, 4), ("FR", 0, 1), (None, 1, 0)])


def test_computes_purchase_shares_by_country_category_and_overall(spark):
    counts_df = table(
        spark, "stored_purchase_counts", [*PURCHASES, (2, "PT", "hats", 0)]
    )
    assert_rows_equal(
        compute_purchase_shares(counts_df),
        [
            ("ES", "shoes", 3, 75.0, 100.0, 60.0),
            ("ES", None, 1, 25.0, 50.0, 20.0),
            ("FR", None, 1, 100.0, 50.0, 20.0),
            ("PT", "hats", 0, None, None, 0.0),
        ],
    )
