"""Test that counting streams count each message exactly once across failures and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.operators.geolocation import Ipv4Locator
from shoptrail.schemas import KINDS, PURCHASE, VIEW
from shoptrail.settings import BATCH_MAX_BYTES, overridden
from shoptrail.sources.topics import StoredTopics
from shoptrail.streaming.counting import (
    PREVIEW_ROWS,
    CountOptions,
    CountStream,
    OnError,
)
from shoptrail.streaming.running import (
    Feed,
    MissingCheckpointError,
    StreamCheckpoint,
    supervise,
)
from tests.shop import (
    SOUTH_IP,
    SAMPLE_IP_RANGES,
    add_parquet_file,
    event,
    messages,
    table,
    write_tables,
)
from tests.support import (
    assert_rows_equal,
    list_parquet_files,
    remove_checkpoint_commit,
)


class CountingStreamHarness:
    """Test harness pairing a writable view topic with the stream that counts its messages."""

    def __init__(self, spark, base_dir, locator):
        self.inbox = write_tables(base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.topics = StoredTopics(spark, self.inbox)
        self.stream = CountStream(spark, VIEW, self.output)
        self._locator, self._delivered = locator, 0

    def deliver(self, *values):
        rows = messages(VIEW, values, self._delivered)
        self._delivered += len(values)
        return add_parquet_file(self.inbox, "view_messages", rows)

    def drain(self, **options):
        supervise(
            [
                self.stream.start(
                    Feed(self.topics), self._locator, CountOptions(**options)
                )
            ]
        )
        return self.stream.totals()


@pytest.fixture(scope="module")
def locator(spark):
    return Ipv4Locator(table(spark, "ip_ranges", SAMPLE_IP_RANGES))


@pytest.fixture
def site(spark, tmp_path, locator):
    return CountingStreamHarness(spark, tmp_path, locator)


def crash(batch_id):
    raise OSError(f"no room for batch {batch_id}")


def test_each_run_appends_only_new_messages_with_new_batch_id(site):
    site.deliver(
        event(VIEW), event(VIEW, event="purchase"), event(VIEW, response_code=204)
    )
    site.drain()
    site.deliver(event(VIEW), event(VIEW, ip=None, product_category=None))
    site.drain()
    site.drain()
    assert_rows_equal(
        site.stream.counts.read(),
        [(0, "XN", "coats", 2), (1, "XN", "coats", 1), (1, "Unknown", None, 1)],
    )


def test_backlog_is_processed_in_size_limited_batches(spark, site):
    for _ in range(3):
        site.deliver(event(VIEW))
    with overridden(spark, {BATCH_MAX_BYTES.key: 1}):
        assert_rows_equal(site.drain(), [("XN", "coats", 3)])
    assert site.stream.counts.read().count() == 3


def test_new_file_with_old_modification_time_is_counted(site):
    site.deliver(event(VIEW))
    site.drain()
    os.utime(site.deliver(event(VIEW)), (1e9, 1e9))
    assert_rows_equal(site.drain(), [("XN", "coats", 2)])


def test_batch_without_successful_events_leaves_output_readable(site):
    site.deliver(event(VIEW, response_code=500), b"")
    assert site.drain().collect() == []


def test_batch_that_fails_after_write_is_overwritten_on_restart(site):
    site.deliver(event(VIEW))
    with pytest.raises(StreamingQueryException, match="no room"):
        site.drain(after_write=crash)
    assert_rows_equal(site.stream.totals(), [("XN", "coats", 1)])
    site.deliver(event(VIEW))
    assert_rows_equal(site.drain(), [("XN", "coats", 2)])


def test_missing_checkpoint_with_existing_counts_raises(spark, site, tmp_path):
    site.deliver(event(VIEW))
    site.drain()
    site.stream.progress = StreamCheckpoint(spark, str(tmp_path / "no-progress"))
    with pytest.raises(MissingCheckpointError):
        site.drain()


def test_quarantine_stores_entire_batch_and_recovery_is_idempotent(site, locator):
    site.deliver(event(VIEW, ip=SOUTH_IP), b"")
    assert site.drain(on_error=OnError.QUARANTINE, after_write=crash).collect() == []
    quarantined_df = site.stream.quarantine.read().select("batch_id", "error")
    assert_rows_equal(quarantined_df, [(0, "OSError: no room for batch 0")] * 2)

    site.deliver(event(VIEW))
    assert_rows_equal(site.drain(), [("XN", "coats", 1)])
    for _ in range(2):
        site.stream.recover(locator)
    assert_rows_equal(site.stream.totals(), [("XN", "coats", 1), ("XS", "coats", 1)])


def test_recovery_skips_uncommitted_quarantined_batch(site, locator):
    site.deliver(event(VIEW))
    site.drain(on_error=OnError.QUARANTINE, after_write=crash)
    remove_checkpoint_commit(site.stream.progress.folder.path, 0)
    site.stream.recover(locator)
    assert_rows_equal(site.drain(), [("XN", "coats", 1)])
    assert site.stream.quarantine.read().isEmpty()


def test_compaction_merges_partial_counts_and_skips_uncommitted_batch(site):
    for _ in range(2):
        site.deliver(event(VIEW))
        site.drain()
    site.deliver(event(VIEW))
    with pytest.raises(StreamingQueryException):
        site.drain(after_write=crash)

    assert_rows_equal(site.stream.compact(), [("XN", "coats", 2, 2, 1)])
    assert site.stream.partial_counts().count() == 2
    assert_rows_equal(site.drain(), [("XN", "coats", 3)])
    for _ in range(2):
        site.stream.compact()
        assert_rows_equal(site.stream.partial_counts(), [("XN", "coats", 3, 3, 2)])


def test_compaction_deletes_batch_files_and_replay_does_not_double_count(site):
    for _ in range(2):
        site.deliver(event(VIEW))
        site.drain()
        site.stream.compact()
    assert len(list_parquet_files(site.output)) == 1
    remove_checkpoint_commit(site.stream.progress.folder.path, 1)
    site.stream.compact()
    assert_rows_equal(site.drain(), [("XN", "coats", 2)])


def test_preview_prints_only_first_rows_of_batch(site, capsys):
    site.deliver(
        *(event(VIEW, product_category=f"shelf {n}") for n in range(PREVIEW_ROWS + 5))
    )
    assert site.drain(preview=True).count() == PREVIEW_ROWS + 5
    assert capsys.readouterr().out.count("shelf") == PREVIEW_ROWS


def test_second_stream_failure_propagates_and_stops_first_stream(spark, site, locator):
    feed = Feed(site.topics, every="1 second")
    options = {VIEW: CountOptions(), PURCHASE: CountOptions(after_write=crash)}
    streams = (CountStream(spark, kind, site.output) for kind in KINDS)
    with pytest.raises(StreamingQueryException, match="no room"):
        supervise(
            stream.start(feed, locator, options[stream.kind]) for stream in streams
        )
    assert spark.streams.active == []
