"""End-to-end tests for the command-line interface."""

import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.cli import COMPOSITE_PARAMETERS, build_parser, run
from shoptrail.operators.resolver import QuotaExceededError
from shoptrail.plans import discover_jobs
from shoptrail.schemas import PURCHASE, VIEW
from shoptrail.sources.topics import KafkaTopics
from shoptrail.streaming.running import Feed
from tests.shop import (
    SOUTH_LOCATION,
    SAMPLE_IP_RANGES,
    event,
    messages,
    to_archive_rows,
    write_tables,
)
from tests.support import assert_rows_equal, list_parquet_files


@pytest.fixture
def shoptrail(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        page_hits=[event(VIEW, hit_id=1), event(VIEW, hit_id=2, ip=None)],
        checkouts=[event(PURCHASE, checkout_id=1, hit_id=1)],
        view_events=to_archive_rows([event(VIEW)]),
        purchase_events=to_archive_rows([event(PURCHASE, ip="2001:db8::1")]),
        view_messages=messages(VIEW, [event(VIEW, ip="2001:db8::1")]),
        ip_ranges=SAMPLE_IP_RANGES,
        ip6_ranges=[(1, "2001:db8::", "2001:db8::ff", *SOUTH_LOCATION)],
    )
    return lambda command: run(
        spark, build_parser().parse_args([*command.split(), "--data", data_dir])
    )


def test_every_job_is_a_subcommand_with_its_own_help(capsys):
    parser = build_parser()
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_docs_list_every_job():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == sorted(
        discover_jobs()
    )


@pytest.mark.parametrize(
    "line", ["enrich_views --rate -1", "enrich_views --conf x", "no_such_job"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(line.split())


def test_publish_count_and_report_jobs_chain_via_output_folders(
    spark, shoptrail, tmp_path
):
    (tmp_path / "catalog.csv").write_text(
        "sku,name,price,terms,currency,section\np1,,5,hats,,\n"
    )
    topic_flags = f"--topic-folder {tmp_path}/topics --prefix store"
    shoptrail(
        f"publish_shop_events {topic_flags} --catalog-file {tmp_path}/catalog.csv"
    )
    shoptrail(f"run_both_streams {topic_flags} --output {tmp_path}/counts")
    shoptrail(
        f"report_traffic_by_category --counts {tmp_path}/counts --save {tmp_path}/report"
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/report"), [("hats", 2, 1)])


def test_run_applies_rate_and_cleans_up_working_tables(spark, shoptrail, tmp_path):
    files_before = list_parquet_files(spark.conf.get("spark.checkpoint.dir"))
    shoptrail(f"enrich_views --rate 0.5 --save {tmp_path}/views --format csv")
    assert (
        spark.read.csv(f"{tmp_path}/views", header=True).first().product_price
        == "14.95"
    )
    assert list_parquet_files(spark.conf.get("spark.checkpoint.dir")) == files_before


def test_streams_geolocate_ipv6_when_enabled(spark, shoptrail, tmp_path):
    shoptrail(f"stream_view_counts --ipv6 --save {tmp_path}/totals")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/totals"), [("XS", "coats", 1)])


def test_enrichment_geolocates_ipv6_when_enabled(spark, shoptrail, tmp_path):
    shoptrail(f"enrich_purchases --ipv6 --save {tmp_path}/purchases")
    assert spark.read.parquet(f"{tmp_path}/purchases").first().city == SOUTH_LOCATION[0]


def test_full_pipeline_accepts_catalog_file_and_error_policy(
    spark, shoptrail, tmp_path
):
    (tmp_path / "catalog.csv").write_text(
        "sku,name,price,terms,currency,section\np1,,5,hats,,\n"
    )
    flags = f"--catalog-file {tmp_path}/catalog.csv --on-error quarantine"
    shoptrail(f"hits_to_reports {flags} --save {tmp_path}/reports")
    category_report_df = spark.read.parquet(f"{tmp_path}/reports").filter(
        "report = 'category'"
    )
    assert_rows_equal(category_report_df, [("category", None, "hats", 2, 1, None)])


def test_on_error_fail_stops_catalog_pipeline_on_injected_failure(shoptrail):
    with pytest.raises(StreamingQueryException, match="failed by a drill"):
        shoptrail("catalog_files_to_reports --on-error fail")


@pytest.mark.parametrize("job", ["stream_view_counts", "geolocate_with_resolver"])
def test_resolver_quota_is_enforced(shoptrail, job):
    with pytest.raises(
        (QuotaExceededError, StreamingQueryException), match="only 0 are left"
    ):
        shoptrail(f"{job} --resolver builtins:list --quota 0")


def test_kafka_flags_build_continuous_feed(spark):
    # The broker address is a placeholder; no connection is made.
    flags = [
        "--kafka",
        "broker.invalid:9092",
        "--kafka-option",
        "a=b=c",
        "--every",
        "1 minute",
    ]
    feed = COMPOSITE_PARAMETERS["feed"].build(
        spark, build_parser().parse_args(["run_both_streams", *flags])
    )
    assert feed == Feed(
        KafkaTopics(spark, "broker.invalid:9092", options={"a": "b=c"}), "1 minute"
    )
