"""Tests that jobs which persist tables are idempotent, resumable and support partial backfills."""

from datetime import date
from pathlib import Path

import pytest

from shoptrail.operators import compaction
from shoptrail.operators.counts import compute_purchase_shares
from shoptrail.plans.counts.compaction import compact_count_folders, superseded_folders
from shoptrail.plans.counts.reports import report_traffic_by_country
from shoptrail.plans.counts.totals import backfill_daily_counts, merge_new_counts
from shoptrail.plans.ingest.catalog import ProductTable, upsert_catalog
from shoptrail.plans.ingest.ranges import InvalidRangesError, validate_ip_ranges
from shoptrail.plans.quality.archive import dedupe_view_events, deduplicate_events
from shoptrail.plans.quality.messages import quarantine_rejected_messages
from shoptrail.plans.streams.counting import recover_quarantined_batches
from shoptrail.plans.streams.drills import stream_failed_batch_quarantine
from shoptrail.schemas import KINDS, PURCHASE, VIEW
from shoptrail.sources.tables import read_stored_counts, read_table
from tests.shop import (
    SAMPLE_IP_RANGES,
    add_parquet_file,
    at,
    event,
    messages,
    to_archive_rows,
    write_tables,
)
from tests.support import assert_matches_sql, assert_rows_equal

IDEMPOTENT_JOBS = [
    backfill_daily_counts,
    compact_count_folders,
    merge_new_counts,
    quarantine_rejected_messages,
    upsert_catalog,
]


@pytest.mark.parametrize("job", IDEMPOTENT_JOBS)
def test_rerun_with_same_output_is_idempotent(spark, odd_data, tmp_path, job):
    job(spark, odd_data, str(tmp_path))
    assert_matches_sql(job(spark, odd_data, str(tmp_path)), job, odd_data)


def test_incremental_runs_merge_only_new_messages_regardless_of_split_date(
    spark, tmp_path
):
    views = messages(VIEW, [event(VIEW)] * 200)
    stored_counts = [(0, "XN", "coats", 1_000)]
    data = write_tables(
        tmp_path / "data", stored_view_counts=stored_counts, ip_ranges=SAMPLE_IP_RANGES
    )
    for batch, split_date in (
        (views[:70], date(2025, 3, 9)),
        (views[70:], date(2025, 3, 5)),
    ):
        add_parquet_file(data, "view_messages", batch)
        totals_df = merge_new_counts(spark, data, str(tmp_path / "totals"), split_date)
    assert_rows_equal(totals_df, [("XN", "coats", 1_200, 0)])


def test_next_run_merges_messages_from_lagging_topic_or_partition(spark, tmp_path):
    views, purchases = (messages(kind, [event(kind)] * 6) for kind in KINDS)
    tables = {"view_messages": views[1::2], "purchase_messages": purchases[:1]}
    data = write_tables(tmp_path / "data", ip_ranges=SAMPLE_IP_RANGES, **tables)
    merge_new_counts(spark, data, str(tmp_path / "totals"))
    add_parquet_file(data, "view_messages", views[::2])
    add_parquet_file(data, "purchase_messages", purchases[1:])
    assert_rows_equal(
        merge_new_counts(spark, data, str(tmp_path / "totals")), [("XN", "coats", 6, 6)]
    )


def test_backfill_clears_counts_for_day_without_successful_events(spark, tmp_path):
    views = to_archive_rows(
        event(VIEW, timestamp=time) for time in [at(), at(days=1), None]
    )
    output_path = str(tmp_path / "counts")
    day = date(2025, 3, 3)
    backfill_daily_counts(
        spark, write_tables(tmp_path / "data", view_events=views), output_path
    )
    corrected_data = write_tables(tmp_path / "corrected")
    counts_df = backfill_daily_counts(spark, corrected_data, output_path, day, day)
    assert_rows_equal(counts_df.select("event_date"), [(date(2025, 3, 4),), (None,)])
    assert backfill_daily_counts(spark, corrected_data, output_path).isEmpty()


def test_superseded_folders_lists_versions_from_earlier_runs(spark, odd_data, tmp_path):
    def compact_and_list_folders():
        files = compact_count_folders(spark, odd_data, str(tmp_path)).inputFiles()
        return {Path(file).parent.name for file in files}

    first_folders = compact_and_list_folders()
    second_folders = compact_and_list_folders()
    superseded_rows = superseded_folders(spark, odd_data, str(tmp_path)).collect()
    assert (
        {Path(row.path).name for row in superseded_rows}
        == first_folders
        != second_folders
    )


def test_single_day_backfill_preserves_other_days(spark, tmp_path):
    views = to_archive_rows(
        event(VIEW, timestamp=time) for time in [at(), at(days=1), None] * 2
    )
    data = write_tables(
        tmp_path / "data", view_events=views[:3], ip_ranges=SAMPLE_IP_RANGES
    )
    backfill_daily_counts(spark, data, str(tmp_path / "counts"))
    add_parquet_file(data, "view_events", views[3:])
    day = date(2025, 3, 3)
    counts_df = backfill_daily_counts(spark, data, str(tmp_path / "counts"), day, day)
    expected = [(day, 2), (date(2025, 3, 4), 1), (None, 1)]
    assert_rows_equal(counts_df.select("event_date", "total_views"), expected)


def test_catalog_upsert_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    lines_df = read_table(spark, odd_data, "catalog_lines")
    product_table = ProductTable(spark, str(tmp_path))
    product_table.start_from(read_table(spark, odd_data, "product_catalog"))
    for file_ids in ([3], [0, 4], [2, 1], [0]):
        product_table.merge(lines_df.filter(lines_df["file_id"].isin(file_ids)))
    assert_matches_sql(product_table.read(), upsert_catalog, odd_data)
    rejects_df = spark.read.parquet(product_table.rejects_path)
    assert (
        rejects_df.count()
        == rejects_df.select("file_id", "line_no").distinct().count()
        > 0
    )


def test_consolidation_preserves_purchase_shares_and_is_idempotent(spark, odd_data):
    partial_counts_df = read_stored_counts(spark, odd_data, PURCHASE)
    consolidated_df = compaction.consolidate(partial_counts_df, PURCHASE)
    assert_rows_equal(
        compute_purchase_shares(consolidated_df),
        compute_purchase_shares(partial_counts_df),
    )
    assert_rows_equal(
        compaction.consolidate(consolidated_df, PURCHASE), consolidated_df
    )


def test_compaction_does_not_publish_on_totals_mismatch(
    spark, odd_data, tmp_path, monkeypatch
):
    original_consolidate = compaction.consolidate
    monkeypatch.setattr(
        compaction, "consolidate", lambda *args: original_consolidate(*args).limit(1)
    )
    with pytest.raises(compaction.TotalsMismatchError):
        compact_count_folders(spark, odd_data, str(tmp_path))
    assert not list(tmp_path.rglob("version-*"))


def test_empty_count_folders_produce_empty_report(spark, tmp_path):
    for kind in KINDS:
        (tmp_path / f"stored_{kind.name}_counts.parquet").mkdir()
    assert report_traffic_by_country(spark, str(tmp_path)).collect() == []
    assert report_traffic_by_country(spark, "", counts=str(tmp_path)).collect() == []


def test_missing_count_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        report_traffic_by_country(spark, "", counts=str(tmp_path / "elsewhere"))


def test_stream_report_totals_are_correct_after_recovery_and_compaction(
    spark, odd_data, tmp_path
):
    drill_df = stream_failed_batch_quarantine(
        spark, odd_data, str(tmp_path), date(2025, 3, 4)
    )
    expected = drill_df.groupBy().sum().first()
    recovered_df = recover_quarantined_batches(spark, odd_data, str(tmp_path))
    assert recovered_df.groupBy().sum().first() == (0, expected[1]) != (0, 0)
    compact_count_folders(spark, odd_data, counts=str(tmp_path))
    report_df = report_traffic_by_country(spark, odd_data, counts=str(tmp_path))
    assert report_df.groupBy().sum().first() == (0, sum(expected))


def test_deduplicated_archive_has_all_fields_and_no_duplicates(
    spark, odd_data, tmp_path
):
    dedupe_view_events(spark, odd_data, str(tmp_path / "cleaned"))
    deduplicated_df = spark.read.parquet(str(tmp_path / "cleaned"))
    assert deduplicate_events(deduplicated_df, VIEW).count() == deduplicated_df.count()


def test_strict_validation_raises_only_for_invalid_ip_ranges(spark, odd_data, tmp_path):
    valid_data = write_tables(tmp_path / "sound", ip_ranges=SAMPLE_IP_RANGES)
    assert validate_ip_ranges(spark, valid_data, strict=True).isEmpty()
    with pytest.raises(InvalidRangesError):
        validate_ip_ranges(spark, odd_data, str(tmp_path / "rejects"), strict=True)
    assert not spark.read.parquet(str(tmp_path / "rejects")).isEmpty()
