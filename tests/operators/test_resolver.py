from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from shoptrail.operators.resolver import (
    QuotaExceededError,
    ResolverLocator,
    make_resolver_service,
)
from shoptrail.plans.ingest.enrichment import geolocate_with_resolver
from shoptrail.plans.streams.archiving import stream_resolved_events
from shoptrail.plans.streams.counting import run_both_streams
from shoptrail.schemas import KINDS, PURCHASE, VIEW
from tests.shop import (
    NORTH_LOCATION,
    NORTH_IP,
    SAMPLE_IP_RANGES,
    UNKNOWN_LOCATION,
    UNMAPPED_IP,
    at,
    event,
    messages,
    to_archive_rows,
    table,
    write_tables,
)
from tests.support import assert_rows_equal

VALID_IPS = ["1.1.1.1", "2.2.2.2", "3.3.3.3", "::1"]
INVALID_IPS = ["01.1.1.1", "", None]


class FakeLookupService:
    """Fake service that logs requests, times out for one IP and returns malformed data for another."""

    def __init__(self, log_path):
        self._log = log_path
        log_path.touch()

        def resolve(ip):
            with log_path.open("a") as log_file:
                print(ip, file=log_file)
            if ip == "2.2.2.2":
                raise TimeoutError
            return (
                ["too", "short"]
                if ip == "3.3.3.3"
                else [f"city of {ip}", None, "XN", "1,1"]
            )

        @contextmanager
        def open_client():
            session_file = log_path.with_name(
                f"session-{TaskContext.get().taskAttemptId()}"
            )
            session_file.touch(exist_ok=False)
            yield resolve
            session_file.write_text("closed")

        self.client = open_client
        self.resolve = make_resolver_service(resolve)

    def requests(self):
        return sorted(self._log.read_text().split())


@pytest.fixture
def service(tmp_path):
    return FakeLookupService(tmp_path / "requests.log")


def make_ip_events(spark, addresses):
    return table(spark, "ip string", zip(addresses))


def located(ip):
    return (
        (ip, f"city of {ip}", None, "XN", "1,1")
        if ip in ("1.1.1.1", "::1")
        else (ip, *UNKNOWN_LOCATION)
    )


def test_valid_ips_are_requested_once_and_failures_are_isolated(
    spark, at_any_size, service
):
    addresses = (VALID_IPS + INVALID_IPS) * 3
    result_df = ResolverLocator(service.resolve).locate(
        make_ip_events(spark, addresses)
    )
    for _ in range(2):
        assert_rows_equal(result_df, map(located, addresses))
    assert service.requests() == VALID_IPS


def test_call_exceeding_quota_sends_no_requests(spark, service):
    locator = ResolverLocator(service.resolve, quota=4)
    locator.locate(make_ip_events(spark, [VALID_IPS[0], *INVALID_IPS]))
    with pytest.raises(QuotaExceededError):
        locator.locate(make_ip_events(spark, VALID_IPS))
    assert service.requests() == VALID_IPS[:1]


def test_cached_ips_are_not_requested_in_later_runs(spark, service, tmp_path):
    for addresses in (["1.1.1.1"], ["1.1.1.1", "::1"]):
        locator = ResolverLocator(service.resolve, memory=str(tmp_path / "memory"))
        assert_rows_equal(
            locator.locate(make_ip_events(spark, addresses)), map(located, addresses)
        )
    assert service.requests() == ["1.1.1.1", "::1"]


def test_both_streams_share_cache_and_quota(spark, service, tmp_path):
    topics = {
        f"{k.name}_messages": messages(k, [event(k, ip="1.1.1.1")] * 2) for k in KINDS
    }
    data = write_tables(tmp_path / "data", **topics)
    locator = ResolverLocator(service.resolve, quota=2, memory=str(tmp_path / "memory"))
    for _ in range(2):
        assert_rows_equal(
            run_both_streams(spark, data, locator=locator), [("XN", "coats", 2, 2)]
        )
    assert service.requests() == ["1.1.1.1"]


def test_failed_lookups_are_retried_only_when_enabled(spark, service, tmp_path):
    events_df = make_ip_events(spark, VALID_IPS[:2])
    for retry, expected_failures in ((False, 1), (False, 1), (True, 2)):
        locator = ResolverLocator(
            service.resolve, None, str(tmp_path / "memory"), retry
        )
        for _ in range(2):
            assert_rows_equal(locator.locate(events_df), map(located, VALID_IPS[:2]))
        assert service.requests() == ["1.1.1.1", *["2.2.2.2"] * expected_failures]


def test_offline_resolver_enforces_quota_and_caches_results(
    spark, at_any_size, tmp_path
):
    purchases = to_archive_rows(
        event(PURCHASE, ip=ip) for ip in (NORTH_IP, UNMAPPED_IP)
    )
    data = write_tables(
        tmp_path / "data", purchase_events=purchases, ip_ranges=SAMPLE_IP_RANGES
    )
    with pytest.raises(QuotaExceededError):
        geolocate_with_resolver(spark, data, str(tmp_path / "memory"), quota=1)
    for quota in (2, 0):
        result_df = geolocate_with_resolver(
            spark, data, str(tmp_path / "memory"), quota=quota
        )
        assert_rows_equal(result_df, [(1, *NORTH_LOCATION), (2, *UNKNOWN_LOCATION)])


def test_resolved_streams_stop_at_quota_and_resume_without_data_loss(
    spark, service, tmp_path
):
    views = messages(VIEW, [event(VIEW, ip=ip) for ip in ["1.1.1.1", "2.2.2.2", None]])
    late_purchases = messages(
        PURCHASE, [event(PURCHASE, ip=ip) for ip in ["2.2.2.2", "::1"]]
    )
    late_purchases = [
        message | {"received_at": at(days=9)} for message in late_purchases
    ]
    data = write_tables(
        tmp_path / "data", view_messages=views, purchase_messages=late_purchases
    )
    stream_kwargs = {"output": str(tmp_path / "output"), "client": service.client}
    with pytest.raises(StreamingQueryException, match="only 0 are left"):
        stream_resolved_events(spark, data, quota=2, **stream_kwargs)
    result_df = stream_resolved_events(spark, data, quota=1, **stream_kwargs)
    expected = [("XN", 1), ("Unknown", 1), ("Unknown", None), ("Unknown", 1), ("XN", 2)]
    assert_rows_equal(result_df.select("country", "lookup_run"), expected)
    assert service.requests() == ["1.1.1.1", "2.2.2.2", "::1"]
    assert {
        session_file.read_text() for session_file in tmp_path.glob("session-*")
    } == {"closed"}
