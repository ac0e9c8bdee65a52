"""The core pipeline: count successful views and purchases by country and category.

A message is counted if it is a JSON object whose ``response_code`` is the integer 200. Its topic
determines its event kind, and duplicate or late messages are counted like any other. The country
comes from the data folder's IPv4 ranges unless another ``locator`` is given.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.operators.counts import compute_purchase_shares, aggregate_traffic
from shoptrail.operators.geolocation import Locator
from shoptrail.plans.ingest.publishing import publish_shop_events
from shoptrail.plans.inputs import (
    build_country_locator,
    open_existing_count_stream,
    create_stored_feed,
)
from shoptrail.schemas import COUNT_KEYS, KINDS, PURCHASE, VIEW, EventKind
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.topics import FolderTopics, Topics
from shoptrail.streaming.counting import (
    DEFAULT_OPTIONS,
    CountOptions,
    CountStream,
    OnError,
)
from shoptrail.streaming.running import Feed, supervise


def _count(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[EventKind],
    output: str | None,
    feed: Feed | None,
    locator: Locator | None = None,
    options: CountOptions = DEFAULT_OPTIONS,
) -> list[CountStream]:
    """Start a count stream for each event kind and wait until all finish or one fails."""
    folder = resolve_job_folder(spark, output, "counts")
    feed = feed or create_stored_feed(spark, data_dir)
    locator = locator or build_country_locator(spark, data_dir)
    streams = [CountStream(spark, kind, folder) for kind in kinds]
    supervise(stream.start(feed, locator, options) for stream in streams)
    return streams


def stream_view_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    locator: Locator | None = None,
    options: CountOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stream counts of successful views by visitor country and category to a folder."""
    (view_stream,) = _count(spark, data_dir, [VIEW], output, feed, locator, options)
    return view_stream.totals()


def stream_purchase_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    locator: Locator | None = None,
    options: CountOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stream counts of successful purchases by buyer country and category to a folder.

    Each purchase counts as one, regardless of quantity, amount or whether it has a matching view.
    """
    (purchase_stream,) = _count(
        spark, data_dir, [PURCHASE], output, feed, locator, options
    )
    return purchase_stream.totals()


def run_both_streams(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    locator: Locator | None = None,
    options: CountOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the view and purchase count streams concurrently and return their totals in one table.

    Each stream has its own output folder and checkpoint. If either fails, the other is stopped and
    the error is raised immediately.
    """
    streams = _count(spark, data_dir, KINDS, output, feed, locator, options)
    return aggregate_traffic(
        COUNT_KEYS, *(stream.partial_counts() for stream in streams)
    )


def recover_quarantined_batches(
    spark: SparkSession, data_dir: str, output: str, locator: Locator | None = None
) -> DataFrame:
    """Reprocess the quarantined batches under ``output`` so that reports include their counts."""
    locator = locator or build_country_locator(spark, data_dir)
    streams = [open_existing_count_stream(spark, kind, output) for kind in KINDS]
    for stream in streams:
        stream.recover(locator)
    return aggregate_traffic(
        COUNT_KEYS, *(stream.recovered.read() for stream in streams)
    )


def combine_reports(
    view_counts: DataFrame, purchase_counts: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Union the three reports, labelled by the ``report`` column. Unused columns are null."""
    counts = view_counts, purchase_counts
    by_country, by_category = (
        aggregate_traffic([key], *counts, also=also).withColumn("report", lit(report))
        for report, key in (("country", "country"), ("category", "product_category"))
    )
    shares = compute_purchase_shares(purchase_counts, also).withColumn(
        "report", lit("share")
    )
    return (
        by_country.unionByName(by_category, allowMissingColumns=True)
        .unionByName(shares, allowMissingColumns=True)
        .select("report", *COUNT_KEYS, "total_views", "total_purchases", "pct", *also)
    )


def hits_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topics: Topics | None = None,
    catalog_file: str | None = None,
    locator: Locator | None = None,
    options: CountOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Run the pipeline end to end: publish the logs, count both topics and build the three reports.

    Every run publishes all logs, so rerunning against the same topics double-counts them.
    Quarantined batches are recovered before the reports are built.
    """
    folder = resolve_job_folder(spark, output, "end-to-end")
    topics = topics or FolderTopics(spark, f"{folder}/topics")
    publish_shop_events(spark, data_dir, topics, catalog_file)
    locator = locator or build_country_locator(spark, data_dir)
    streams = _count(spark, data_dir, KINDS, folder, Feed(topics), locator, options)
    if options.on_error == OnError.QUARANTINE:
        for stream in streams:
            stream.recover(locator, options.rate)
    return combine_reports(*(stream.partial_counts() for stream in streams))
