"""Test live tables across batches, restarts and crashes, with out-of-order messages."""

import random

import pytest

from shoptrail.functions.clock import DAY, EPOCH
from shoptrail.plans.inputs import build_dual_stack_locator
from shoptrail.plans.streams import live_tables as jobs
from shoptrail.schemas import KINDS, PURCHASE, VIEW
from shoptrail.settings import BATCH_MAX_BYTES, overridden
from shoptrail.sources.topics import StoredTopics
from shoptrail.streaming.appending import ClosedWindows
from shoptrail.streaming.running import Feed, kept_running
from tests.shop import (
    SOUTH_LOCATION,
    add_parquet_file,
    at,
    event,
    messages,
    generate_edge_case_tables,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    remove_checkpoint_commit,
)

ORDER_INDEPENDENT_JOBS = [
    jobs.stream_buyer_totals,
    jobs.stream_dedupe_purchases,
    jobs.stream_enriched_purchases,
    jobs.stream_error_alerts,
    jobs.stream_hourly_traffic,
    jobs.stream_trending_products,
    jobs.stream_view_purchase_match,
    jobs.stream_visitor_sessions,
]
NUM_DELIVERIES = 3
MINUTES_PER_DAY = 24 * 60


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_batches_with_crash_match_single_run(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=1)
    output_dir = tmp_path / "output"
    topics = {
        f"{kind.name}_messages": tables.pop(f"{kind.name}_messages") for kind in KINDS
    }
    for rows in topics.values():
        random.Random(15).shuffle(rows)
    input_dir = write_tables(tmp_path / "inbox", **tables)
    for batch_id in range(NUM_DELIVERIES):
        for name, rows in topics.items():
            add_parquet_file(input_dir, name, rows[batch_id::NUM_DELIVERIES])
        result_df = job(spark, input_dir, str(output_dir))
        if batch_id == 1:
            remove_checkpoint_commit(output_dir / "progress", batch_id)
    assert_matches_sql(result_df, job, input_dir)


@pytest.fixture
def deliver_views(spark, tmp_path):
    """Return a function that publishes views at the given minute offsets and resumes a job."""
    input_dir = write_tables(tmp_path / "inbox")
    published_views = []

    def publish_and_run(job, *minutes):
        views = [event(VIEW, timestamp=at(minutes=minute)) for minute in minutes]
        add_parquet_file(
            input_dir, "view_messages", messages(VIEW, views, len(published_views))
        )
        published_views.extend(views)
        return job(spark, input_dir, str(tmp_path / "output"))

    return publish_and_run


def test_late_view_merges_two_sessions_across_midnight(deliver_views):
    initial_sessions_df = deliver_views(jobs.stream_visitor_sessions, -20, 25, 55)
    assert initial_sessions_df.count() == 3
    assert_rows_equal(
        deliver_views(jobs.stream_visitor_sessions, 5),
        [
            ("ann", at(minutes=-20), at(minutes=25), 3),
            ("ann", at(minutes=55), at(minutes=55), 1),
        ],
    )


def test_closed_window_is_emitted_once_and_never_updated(deliver_views):
    job = jobs.stream_closed_windows
    first_window = (at(), "coats", 3)
    third_window = (at(hours=2), "coats", 1)
    assert_rows_equal(deliver_views(job, 0, 59, 179), [])
    assert_rows_equal(deliver_views(job, 30, 180), [first_window])
    assert_rows_equal(deliver_views(job, 31, 300), [first_window, third_window])


@pytest.mark.parametrize("every", [None, "0 seconds"])
def test_backlog_with_one_file_per_partition_drops_no_views(spark, tmp_path, every):
    timestamps = [at(minutes=30 * i) for i in range(17)]
    # The first timestamp predates 1970. The second is deliberately invalid and must not close any window.
    views = [
        event(VIEW, timestamp=timestamp)
        for timestamp in ["1969-12-31 22:10:00", "4711", *timestamps]
    ]
    input_dir = write_tables(tmp_path / "inbox")
    rows = messages(VIEW, views)
    for partition in (0, 1):
        add_parquet_file(input_dir, "view_messages", rows[partition::2])
    windows = ClosedWindows(spark, str(tmp_path / "output"))
    with overridden(spark, {BATCH_MAX_BYTES.key: 1}):
        with kept_running(
            [windows.start(Feed(StoredTopics(spark, input_dir), every))]
        ) as process_available:
            process_available()
    expected = [(at(hours=hour), "coats", 2) for hour in range(6)]
    assert_rows_equal(
        windows.read(), [(EPOCH.replace(1969, 12, 31, 22), "coats", 1), *expected]
    )


@pytest.mark.parametrize(
    "job", [jobs.stream_visitor_sessions, jobs.stream_view_purchase_match]
)
def test_late_view_does_not_scan_intermediate_date_partitions(spark, tmp_path, job):
    daily_messages = {
        f"{k.name}_messages": messages(
            k, [event(k, timestamp=at(days=day)) for day in range(60)]
        )
        for k in KINDS
    }
    input_dir = write_tables(tmp_path / "inbox", **daily_messages)
    output_dir = tmp_path / "output"
    job(spark, input_dir, str(output_dir))
    days = [at(days=day) for day in range(3, 57)]
    partition_names = {f"part={day.timestamp() // DAY:.0f}" for day in days}
    partition_names |= {f"event_date={day.date()}" for day in days}
    file_backups = {
        file: file.read_bytes()
        for file in list_parquet_files(output_dir)
        if partition_names & {*file.parts}
    }
    assert len(file_backups) >= len(days)
    # These files are deliberately corrupted, so that any attempt to read them fails.
    for file in file_backups:
        file.write_bytes(b"unreadable")
    late_views = [event(VIEW, timestamp=at(days=day, minutes=-5)) for day in (0, 59)]
    add_parquet_file(input_dir, "view_messages", messages(VIEW, late_views, 60))
    job(spark, input_dir, str(output_dir))
    for file, content in file_backups.items():
        file.write_bytes(content)
    assert_matches_sql(job(spark, input_dir, str(output_dir)), job, input_dir)


def test_late_view_extends_multi_day_session(deliver_views):
    minutes = range(0, 5 * MINUTES_PER_DAY + 1, 20)
    deliver_views(jobs.stream_visitor_sessions, *minutes)
    assert_rows_equal(
        deliver_views(jobs.stream_visitor_sessions, -10),
        [("ann", at(minutes=-10), at(days=5), len(minutes) + 1)],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_enriched_purchases,
        jobs.stream_dedupe_purchases,
        jobs.stream_hourly_traffic,
    ],
)
def test_live_tables_accept_custom_locator_at_any_size(
    spark, at_any_size, tmp_path, job
):
    data_dir = write_tables(
        tmp_path,
        purchase_messages=messages(PURCHASE, [event(PURCHASE, ip="2001:db8::1")]),
        ip6_ranges=[(1, "2001:db8::", "2001:db8::ff", *SOUTH_LOCATION)],
    )
    geolocated_df = job(
        spark, data_dir, locator=build_dual_stack_locator(spark, data_dir)
    )
    assert_rows_equal(geolocated_df.select("country"), [("XS",)])
