"""Test archive appends, report exports and visitor erasure. All IDs are synthetic."""

from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, regexp_extract_all

from shoptrail.plans.counts.report_model import (
    Dimension,
    UnmatchedFactsError,
    export_report_model,
)
from shoptrail.plans.streams.archiving import archive_topics
from shoptrail.plans.visitors.erasure import (
    SOURCES,
    ErasureRequests,
    VisitorStores,
    erase_visitors,
)
from shoptrail.schemas import KINDS, ORDER_FIELDS, PURCHASE, VIEW
from shoptrail.sources.tables import read_events
from tests.shop import (
    SOUTH_IP,
    SAMPLE_IP_RANGES,
    add_parquet_file,
    as_json,
    at,
    event,
    messages,
    to_archive_rows,
    table,
    write_tables,
)
from tests.support import (
    ask,
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    remove_checkpoint_commit,
    normalize_rows,
)

VISITOR_ID = "0a1b2c3d-0000-4000-8000-00000000abcd"
OTHER_VISITOR_ID = VISITOR_ID.replace("abcd", "abce")


def test_messages_are_archived_or_quarantined_exactly_once(spark, data, tmp_path):
    first_run_rows = normalize_rows(archive_topics(spark, data, str(tmp_path)))
    remove_checkpoint_commit(tmp_path / "progress" / "stored" / "view", 0)
    appended_df = archive_topics(spark, data, str(tmp_path))
    assert_rows_equal(appended_df, first_run_rows)

    fields = (
        f"if(kind = 'view', NULL, {f})" if f in ORDER_FIELDS else f
        for f in PURCHASE.fields
    )
    decoded_sql = (
        f"SELECT kind, partition_id, msg_offset, {', '.join(fields)} FROM messages"
    )
    assert_rows_equal(
        appended_df.drop("event_id"), ask(data, f"{decoded_sql} WHERE body IS NOT NULL")
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/set_aside/*").select("value")
    assert_rows_equal(
        quarantined_df, ask(data, "SELECT value FROM messages WHERE body IS NULL")
    )
    for kind in KINDS:
        before_df, after_df = (
            read_events(spark, directory, kind) for directory in (data, str(tmp_path))
        )
        assert before_df.exceptAll(after_df).isEmpty()
        expected_count = (
            before_df.count()
            + appended_df.filter(appended_df["kind"] == kind.name).count()
        )
        assert (
            after_df.select("event_id").dropna().distinct().count()
            == after_df.count()
            == expected_count
        )


def test_report_model_matches_archive_totals_with_unique_keys(spark, data):
    expected_sql = """
        SELECT timestamp::DATE, country, region, city, product_id, terms, section,
               count(*) FILTER (kind = 'view'), count(*) FILTER (kind = 'purchase'),
               coalesce(sum(total_price), 0)::DOUBLE
        FROM counted_events LEFT JOIN products ON sku = product_id GROUP BY ALL
    """
    model_df = export_report_model(spark, data)
    assert_rows_equal(
        model_df.drop("place_key", "product_key"), ask(data, expected_sql)
    )
    rows = normalize_rows(model_df)
    for dim_rows in ({row[1:5] for row in rows}, {row[5:7] for row in rows}):
        assert (
            len(dim_rows)
            == len({dim_row[0] for dim_row in dim_rows})
            == len({dim_row[1:] for dim_row in dim_rows})
        )


def test_reexport_preserves_surrogate_keys_without_double_counting(spark, tmp_path):
    views = to_archive_rows([event(VIEW, ip=SOUTH_IP), event(VIEW, product_id="a")])
    data = write_tables(
        tmp_path / "data", view_events=views[:1], ip_ranges=SAMPLE_IP_RANGES
    )
    export_report_model(spark, data, str(tmp_path / "model"))
    add_parquet_file(data, "view_events", views[1:])
    model_df = export_report_model(spark, data, str(tmp_path / "model"))
    keys_df = model_df.select(
        "country", "place_key", "product_id", "product_key", "total_views"
    )
    assert_rows_equal(keys_df, [("XS", 1, "p1", 1, 1), ("XN", 2, "a", 2, 1)])


def test_export_fails_without_writing_when_dimension_rows_are_missing(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(Dimension, "extend", lambda *_: None)
    with pytest.raises(UnmatchedFactsError):
        export_report_model(spark, odd_data, str(tmp_path))
    assert not list_parquet_files(tmp_path)


@pytest.fixture
def shop(tmp_path):
    user_ids = [
        VISITOR_ID.upper(),
        f"ff{VISITOR_ID}-0",
        OTHER_VISITOR_ID,
        VISITOR_ID[1:],
        None,
    ]
    valid_json = as_json(event(VIEW, user_id=VISITOR_ID))
    payloads = [
        valid_json,
        valid_json[:140],
        b"\xe2" + VISITOR_ID.encode(),
        as_json({"user_id": OTHER_VISITOR_ID}),
        None,
    ]
    hits = [
        event(VIEW, hit_id=n, user_id=user_id) for n, user_id in enumerate(user_ids)
    ]
    hits += [
        event(VIEW, hit_id=9, user_id=VISITOR_ID, response_code=403, timestamp=None)
    ] * 2
    return write_tables(
        tmp_path / "data",
        view_events=to_archive_rows(
            event(VIEW, user_id=user_id) for user_id in user_ids
        ),
        purchase_events=to_archive_rows([event(PURCHASE, user_id=OTHER_VISITOR_ID)]),
        view_messages=messages(VIEW, payloads),
        page_hits=[*hits, event(VIEW, hit_id=10, user_id="0", response_code=403)],
        checkouts=[
            event(PURCHASE, checkout_id=n, hit_id=h)
            for n, h in enumerate([0, 9, 2, None])
        ],
    )


def test_erased_visitor_is_absent_from_all_output_files(spark, shop, tmp_path):
    day = date(2025, 3, 3)
    expected = [("view_events", day, 2, 3), ("purchase_events", day, 0, 1)]
    expected += [("view_messages", day, 3, 2), ("checkouts", day, 2, 2)]
    expected += [("page_hits", day, 2, 4), ("page_hits", None, 2, 0)]
    for _ in range(2):
        counts_df = erase_visitors(spark, shop, str(tmp_path / "copies"))
        assert_rows_equal(counts_df, expected)
    assert_matches_sql(counts_df, erase_visitors, shop)
    for file in list_parquet_files(tmp_path / "copies"):
        assert VISITOR_ID not in str(pq.read_table(file).to_pylist()).lower()


def test_searched_tables_are_not_rescanned_for_input_row_counts(spark, shop):
    files = erase_visitors(spark, shop).inputFiles()
    assert {Path(file).parent.name for file in files if shop in file} == {
        "checkouts.parquet"
    }


def test_erasure_counts_edge_case_rows_once_by_date(spark, at_any_size, tmp_path):
    user_ids = [
        f"{VISITOR_ID} {VISITOR_ID}",
        f"{OTHER_VISITOR_ID}-{VISITOR_ID}",
        OTHER_VISITOR_ID * 2,
        "",
        None,
    ]
    timestamps = [at(), at(days=1), None]
    views = [
        event(VIEW, user_id=user_id, timestamp=ts)
        for user_id in user_ids
        for ts in timestamps
    ]
    # Rows are deleted by key: hits sharing a hit_id are erased together, and a null key never matches.
    hits = [
        event(VIEW, hit_id=1, user_id=VISITOR_ID),
        event(VIEW, hit_id=1, timestamp=None),
    ]
    data = write_tables(
        tmp_path,
        view_events=to_archive_rows(views) * 2,
        view_messages=messages(VIEW, [VISITOR_ID.encode() * 3, b"", None]) * 2,
        page_hits=[*hits, event(VIEW, hit_id=None, user_id=VISITOR_ID)],
    )
    requests_df = table(
        spark, "user_id string", zip([VISITOR_ID, VISITOR_ID[-6:], VISITOR_ID, None])
    )
    day = date(2025, 3, 3)
    expected = [
        ("view_events", event_date, 4, 6)
        for event_date in (day, date(2025, 3, 4), None)
    ]
    expected += [
        ("view_messages", day, 2, 4),
        ("page_hits", day, 1, 1),
        ("page_hits", None, 1, 0),
    ]
    assert_rows_equal(erase_visitors(spark, data, requests=requests_df), expected)


def test_erasure_counts_rows_dated_after_year_9999(spark, tmp_path):
    views = [event(VIEW, user_id=VISITOR_ID, timestamp=4_000_000 * 86_400 * 10**6)]
    data = write_tables(tmp_path, view_events=to_archive_rows(views))
    counts_df = erase_visitors(
        spark, data, requests=table(spark, "user_id string", [(VISITOR_ID,)])
    )
    result_df = counts_df.selectExpr("unix_date(day)", "erased_rows", "kept_rows")
    assert_rows_equal(result_df, [(4_000_000, 1, 0)])


def test_search_pattern_consumes_standalone_ids(spark):
    requests_df = table(spark, "user_id string", zip([VISITOR_ID, OTHER_VISITOR_ID]))
    (pattern,) = ErasureRequests(requests_df)._shapes
    matches = regexp_extract_all(
        lit(f'"{OTHER_VISITOR_ID}" {VISITOR_ID}'), lit(pattern), 0
    )
    assert_rows_equal(
        spark.range(1).select(explode(matches)), zip([OTHER_VISITOR_ID, VISITOR_ID])
    )


def test_search_finds_embedded_and_overlapping_ids(spark):
    user_ids = ["aab", "Bb", "éa"]
    fragments = [b"a", b"B", b"\n", "é".encode(), b"\xe3"]
    payloads = [
        b"".join(parts) for n in range(6) for parts in product(fragments, repeat=n)
    ]
    messages_df = table(spark, "view_messages", messages(VIEW, [*payloads, None]))
    matches, _ = ErasureRequests(
        table(spark, "user_id string", zip(user_ids))
    ).found_in(messages_df, "value", ["value"])
    expected = (
        p
        for p in payloads
        if any(user_id.encode().lower() in p.lower() for user_id in user_ids)
    )
    assert_rows_equal(matches.rows, zip(expected))


def test_erasure_handles_arbitrary_ids_and_reports_inherited_files(
    spark, as_if_huge, shop, tmp_path
):
    VisitorStores(spark, str(tmp_path / "copies")).start_from(spark, shop)
    stores = VisitorStores(spark, str(tmp_path / "copies"))
    inherited_files = stores.erase(
        table(spark, "user_id string", zip(["ABCE", "abce", "é.*", "", None]))
    )
    assert [stores.tables[name].read().count() for name in SOURCES] == [
        4,
        0,
        4,
        0,
        7,
        3,
    ]
    assert len(inherited_files) == 5
