"""Drills: rehearse a crash, a bad batch and a compaction on real traffic before trusting a setup.

Each drill passes its messages, delivery by delivery, through topics in a folder of its own.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from shoptrail.functions.clock import utc_midnight
from shoptrail.functions.money import EURO_RATE, Rate
from shoptrail.operators.catalog import extract_valid_offers
from shoptrail.operators.counts import sum_partial_counts
from shoptrail.operators.shop_logs import (
    enrich_checkouts,
    publish_events,
    join_products_as_of,
)
from shoptrail.plans.inputs import (
    StagedTopics,
    build_country_locator,
    build_dual_stack_locator,
)
from shoptrail.plans.streams.counting import combine_reports
from shoptrail.schemas import COUNT_KEYS, KINDS, PURCHASE, PURCHASE_WITH_REVENUE, VIEW
from shoptrail.sources.scratch import resolve_job_folder, materialize
from shoptrail.sources.tables import read_table, save_table
from shoptrail.sources.topics import FolderTopics
from shoptrail.streaming.counting import CountOptions, CountStream, OnError
from shoptrail.streaming.running import Feed, kept_running, supervise

# The first days of the second and the third delivery in the compaction drill.
LATER_DELIVERY_DATES = (date(2025, 3, 8), date(2025, 3, 13))

_IMMEDIATE_TRIGGER = "0 seconds"


class InjectedFault(RuntimeError):
    """The failure that a drill causes on purpose."""


def _fail(batch_id: int) -> None:
    raise InjectedFault(f"Batch {batch_id} was failed by a drill.")


def _build_delivery_filters(second: date, third: date) -> list[Column]:
    """Whether a message was received before the first of two days, between them, or later."""
    by_second, by_third = (
        col("received_at") < utc_midnight(day) for day in (second, third)
    )
    return [by_second, ~by_second & by_third, ~by_third]


def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: date = date(2025, 3, 10),
) -> DataFrame:
    """Stop, crash and restart the view stream, and show the folder's totals after each stage.

    ``first`` drains the messages received before ``split`` and stops. ``recovered`` resumes on the
    rest, crashes between writing a batch and recording it as done, restarts and drains. ``idle``
    restarts with nothing new. The last two equal an uninterrupted run if all is counted once.
    """
    folder = resolve_job_folder(spark, output, "restart-drill")
    locator = build_country_locator(spark, data_dir)
    inbox = StagedTopics(spark, data_dir, f"{folder}/inbox")
    stream = CountStream(spark, VIEW, folder)
    is_early = col("received_at") < utc_midnight(split)

    def drain_and_add_up(stage: str) -> DataFrame:
        supervise([stream.start(inbox.feed(), locator)])
        totals = stream.totals().select(lit(stage).alias("stage"), "*")
        return save_table(totals, f"{folder}/stages/{stage}")

    inbox.deliver(is_early, [VIEW])
    first = drain_and_add_up("first")

    inbox.deliver(~is_early, [VIEW])
    try:
        supervise(
            [stream.start(inbox.feed(), locator, CountOptions(after_write=_fail))]
        )
    except StreamingQueryException as crash:
        if InjectedFault.__name__ not in str(crash):
            raise
    return first.unionByName(drain_and_add_up("recovered")).unionByName(
        drain_and_add_up("idle")
    )


def stream_failed_batch_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    faulty_day: date = date(2025, 3, 8),
) -> DataFrame:
    """Fail one day's purchase batches, keep the stream alive, and recover them from quarantine.

    ``counted_purchases`` are the stream's own and ``recovered_purchases`` the quarantine's.
    Together they equal a faultless run.
    """
    folder = resolve_job_folder(spark, output, "quarantine-drill")
    locator = build_country_locator(spark, data_dir)
    inbox = StagedTopics(spark, data_dir, f"{folder}/inbox")
    stream = CountStream(spark, PURCHASE, folder)
    before, during, after = _build_delivery_filters(
        faulty_day, faulty_day + timedelta(days=1)
    )
    faulty = Event()

    def fail_while_faulty(batch_id: int) -> None:
        if faulty.is_set():
            _fail(batch_id)

    inbox.deliver(before, [PURCHASE])
    options = CountOptions(on_error=OnError.QUARANTINE, after_write=fail_while_faulty)
    with kept_running(
        [stream.start(inbox.feed(_IMMEDIATE_TRIGGER), locator, options)]
    ) as catch_up:
        catch_up()
        faulty.set()
        inbox.deliver(during, [PURCHASE])
        catch_up()
        faulty.clear()
        inbox.deliver(after, [PURCHASE])
        catch_up()

    stream.recover(locator)
    counted = stream.counts.read().withColumnRenamed(
        "total_purchases", "counted_purchases"
    )
    recovered = stream.recovered.read().withColumnRenamed(
        "total_purchases", "recovered_purchases"
    )
    return sum_partial_counts(
        COUNT_KEYS, ["counted_purchases", "recovered_purchases"], counted, recovered
    )


def compact_stream_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the running streams' counts after each delivery, with the reports before and after.

    Each report covers all that was delivered so far, and a compaction must not change it.
    """
    folder = resolve_job_folder(spark, output, "compaction-drill")
    inbox = StagedTopics(spark, data_dir, f"{folder}/inbox")
    locator = build_country_locator(spark, data_dir)
    streams = [CountStream(spark, kind, folder) for kind in KINDS]

    def reported(delivery: int, phase: str) -> DataFrame:
        reports = combine_reports(*(stream.partial_counts() for stream in streams))
        marked = reports.select(
            lit(delivery).alias("delivery"), lit(phase).alias("phase"), "*"
        )
        return save_table(marked, f"{folder}/reports/{delivery}-{phase}")

    def compacted(delivery: int) -> DataFrame:
        before = reported(delivery, "before")
        for stream in streams:
            stream.compact()
        return before.unionByName(reported(delivery, "after"))

    first, *later = _build_delivery_filters(*LATER_DELIVERY_DATES)
    inbox.deliver(first)
    with kept_running(
        s.start(inbox.feed(_IMMEDIATE_TRIGGER), locator) for s in streams
    ) as catch_up:
        catch_up()
        results = [compacted(1)]
        for number, delivery in enumerate(later, 2):
            inbox.deliver(delivery)
            catch_up()
            results.append(compacted(number))
    return reduce(DataFrame.unionByName, results)


def _fail_first(batch_id: int) -> None:
    if batch_id == 0:
        _fail(batch_id)


def catalog_files_to_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rate: Rate = EURO_RATE,
    on_error: OnError = OnError.QUARANTINE,
) -> DataFrame:
    """Run the whole system from the catalog's CSV deliveries, and survive a failed batch.

    A hit gets the price and category that were in force at its time, and a checkout those of its
    hit. The logs are published in two halves, and the first batch of purchases is made to fail. It
    is set aside and recovered, unless ``on_error`` says to stop. The reports also show ``revenue``,
    the euro value of the goods.
    """
    folder = resolve_job_folder(spark, output, "catalog-drill")
    lines, hits = (
        read_table(spark, data_dir, name) for name in ("catalog_lines", "page_hits")
    )
    offers = extract_valid_offers(lines, f"{folder}/rejected_lines")
    views = materialize(join_products_as_of(hits, offers), "priced-hits")
    purchases = enrich_checkouts(read_table(spark, data_dir, "checkouts"), views)

    topics = FolderTopics(spark, f"{folder}/topics")
    feed = Feed(topics, _IMMEDIATE_TRIGGER)
    locator = build_dual_stack_locator(spark, data_dir, "country")
    streams = viewed, bought = [
        CountStream(spark, k, folder) for k in (VIEW, PURCHASE_WITH_REVENUE)
    ]
    options = {viewed: CountOptions(rate, on_error)}
    options[bought] = replace(options[viewed], after_write=_fail_first)
    with kept_running(s.start(feed, locator, options[s]) for s in streams) as catch_up:
        for half in (xxhash64("hit_id") < 0, xxhash64("hit_id") >= 0):
            publish_events(views.filter(half), purchases.filter(half), topics)
            catch_up()
    for stream in streams:
        stream.recover(locator, rate)
    reports = combine_reports(
        viewed.partial_counts(), bought.partial_counts(), also=["revenue"]
    )
    return reports.withColumn("revenue", col("revenue").cast("double"))
