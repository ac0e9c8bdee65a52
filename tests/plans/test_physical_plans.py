"""Tests for the physical plan properties that jobs rely on at scale."""

import re

from shoptrail.operators.counts import count_messages
from shoptrail.plans.ingest.enrichment import enrich_purchases, geolocate_dual_stack
from shoptrail.plans.inputs import read_archived_events, build_country_locator
from shoptrail.plans.models.propensity import build_labelled_views
from shoptrail.plans.sales.geography import top_products_by_country
from shoptrail.plans.visitors.journeys import visitor_sessions
from shoptrail.schemas import VIEW
from shoptrail.sources.tables import read_messages
from tests.support import get_physical_plan


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_enrichment_pushes_down_filter_and_avoids_shuffles_and_python_udfs(
    spark, odd_data
):
    enriched_df = enrich_purchases(spark, odd_data)
    assert "EqualTo(response_code,200)" in get_physical_plan(enriched_df)
    assert not re.search("Python|Pandas|NestedLoop", get_physical_plan(enriched_df))
    assert "Exchange" not in get_plan_operators(enriched_df)


def test_count_messages_parses_once_and_shuffles_only_partial_aggregates(
    spark, odd_data
):
    views_df = read_messages(spark, odd_data, VIEW)
    counts_df = count_messages(views_df, VIEW, build_country_locator(spark, odd_data))
    assert get_physical_plan(counts_df).count("from_json") == 1
    assert "ReadSchema: struct<value:binary>" in get_physical_plan(counts_df)
    operators = [
        name
        for name in get_plan_operators(counts_df)
        if name in ("Exchange", "HashAggregate")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_ip_ranges_above_broadcast_threshold_use_sort_merge_join(
    spark, as_if_huge, odd_data
):
    joins = [
        name
        for name in get_plan_operators(enrich_purchases(spark, odd_data))
        if "Join" in name
    ]
    assert joins == ["SortMergeJoin"]


def test_dual_stack_geolocation_uses_one_scan_and_no_shuffle(spark, odd_data):
    geolocated_df = geolocate_dual_stack(spark, odd_data)
    assert (
        get_physical_plan(geolocated_df).count(
            "ReadSchema: struct<event_id:bigint,ip:string>"
        )
        == 1
    )
    assert not {"Union", "Exchange"} & set(get_plan_operators(geolocated_df))


def test_sessionization_shuffles_once_and_prunes_unused_columns(spark, odd_data):
    sessions_df = visitor_sessions(spark, odd_data)
    assert get_plan_operators(sessions_df).count("Exchange") == 1
    assert "product_name" not in get_physical_plan(sessions_df)


def test_view_labels_and_history_features_share_one_shuffle(spark, odd_data):
    assert (
        get_plan_operators(
            build_labelled_views(read_archived_events(spark, odd_data))
        ).count("Exchange")
        == 1
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, odd_data):
    operators = get_plan_operators(top_products_by_country(spark, odd_data))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"
