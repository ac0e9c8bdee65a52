"""Streaming jobs that archive events and store events geolocated by a lookup service.

Both jobs process the messages received before ``split``, then stop and restart, so every run also
shows that a restart causes no data loss or duplicates. Given a ``feed``, they consume only that.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.functions.clock import utc_midnight
from shoptrail.functions.money import EURO_RATE, Rate
from shoptrail.operators.events import union_by_kind
from shoptrail.operators.resolver import (
    ClientFactory,
    Resolver,
    ResolverLocator,
    make_offline_service,
)
from shoptrail.plans.inputs import (
    StagedTopics,
    get_custom_lookup_service,
    build_dual_stack_locator,
    create_stored_feed,
)
from shoptrail.schemas import KINDS, MESSAGE_KEYS, PLACE_FIELDS, PURCHASE
from shoptrail.session import run_concurrently
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import read_events
from shoptrail.streaming.appending import EnrichedEvents
from shoptrail.streaming.archiving import EventArchive
from shoptrail.streaming.running import Feed, supervise

SECOND_RUN_FROM = date(2025, 3, 10)


def archive_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    split: date = SECOND_RUN_FROM,
) -> DataFrame:
    """Append both topics to a copy of the event archive and return the new rows.

    Every JSON object becomes one event with a new ID, including failed requests and duplicates.
    The second run replays the topics from the earliest offset.
    """
    folder = resolve_job_folder(spark, output, "archive")
    archives = {kind: EventArchive(spark, kind, folder) for kind in KINDS}
    existing_events = {kind: read_events(spark, data_dir, kind) for kind in KINDS}
    run_concurrently(
        spark,
        (partial(archives[kind].start_from, existing_events[kind]) for kind in KINDS),
    )
    feeds = {"live": feed}
    if not feed:
        topics = StagedTopics(spark, data_dir, f"{folder}/inbox")
        topics.deliver(col("received_at") < utc_midnight(split))
        feeds = {"early": topics.feed(), "stored": create_stored_feed(spark, data_dir)}
    for consumer, source in feeds.items():
        supervise(archive.start(source, consumer) for archive in archives.values())
    new_events = union_by_kind(
        lambda kind: archives[kind].read().filter("msg_offset IS NOT NULL")
    )
    return new_events.select("kind", *MESSAGE_KEYS, "event_id", *PURCHASE.fields)


def stream_resolved_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    feed: Feed | None = None,
    resolver: Resolver | None = None,
    client: ClientFactory | None = None,
    quota: int | None = None,
    rate: Rate = EURO_RATE,
    split: date = SECOND_RUN_FROM,
) -> DataFrame:
    """Enrich both streams through a lookup service, resolving each IP only once across all runs.

    If no ``resolver`` or ``client`` is given, lookups use the IPv4 and IPv6 range tables. The job
    fails when the ``quota`` is exhausted, and a rerun resumes from the batch that exceeded it.
    ``lookup_run`` records which of the two runs resolved an event's IP.
    """
    folder = resolve_job_folder(spark, output, "resolved-events")
    service = get_custom_lookup_service(resolver, client)
    service = service or make_offline_service(build_dual_stack_locator(spark, data_dir))
    locator = ResolverLocator(
        service, quota, f"{folder}/resolved_addresses", show_run=True
    )
    enrichment_args = locator, rate, ("lookup_run bigint",)
    tables = {
        k: EnrichedEvents(spark, f"{folder}/{k.name}", k, *enrichment_args)
        for k in KINDS
    }

    def run_streams(run_number: int, source: Feed) -> None:
        locator.run = run_number
        supervise(table.start(source) for table in tables.values())

    if feed:
        run_streams(1, feed)
    else:
        topics = StagedTopics(spark, data_dir, f"{folder}/inbox")
        in_second_run = col("received_at") >= utc_midnight(split)
        # Skip the first run when resuming a job that stopped during its second.
        if not topics.holds(in_second_run):
            topics.deliver(~in_second_run)
            run_streams(1, topics.feed())
        topics.deliver(lit(True))
        run_streams(2, topics.feed())
    value_cols = ["product_category", "product_price", "total_price"]
    return union_by_kind(lambda kind: tables[kind].read()).select(
        "kind", *MESSAGE_KEYS, *value_cols, *PLACE_FIELDS, col("lookup_run").cast("int")
    )
