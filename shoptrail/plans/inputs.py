"""Shared helpers for loading job inputs from a data directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from shoptrail.functions.coordinates import position
from shoptrail.operators.events import union_views_and_purchases
from shoptrail.operators.geolocation import DualStackLocator, Ipv4Locator, Ipv6Locator
from shoptrail.operators.resolver import (
    ClientFactory,
    Resolver,
    LookupService,
    make_client_service,
    make_resolver_service,
)
from shoptrail.schemas import (
    KINDS,
    MESSAGE_KEYS,
    MESSAGE_SCHEMA,
    PLACE_FIELDS,
    PURCHASE,
    VIEW,
    EventKind,
)
from shoptrail.session import run_concurrently
from shoptrail.sources.catalog_file import read_catalog_file
from shoptrail.sources.files import Folder
from shoptrail.sources.tables import (
    append_new_rows,
    read_events,
    read_if_present,
    read_messages,
    read_stored_counts,
    read_table,
)
from shoptrail.sources.topics import StoredTopics
from shoptrail.streaming.counting import CountStream
from shoptrail.streaming.running import Feed


def read_archived_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, VIEW)


def read_archived_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, PURCHASE)


def read_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of archived views and purchases, with an ``is_purchase`` flag."""
    return union_views_and_purchases(
        read_archived_views(spark, data_dir), read_archived_purchases(spark, data_dir)
    )


def product_catalog(
    spark: SparkSession, data_dir: str, csv_file: str | None = None
) -> DataFrame:
    """Read the product catalog from ``csv_file`` if set, otherwise from ``data_dir``."""
    if csv_file:
        return read_catalog_file(spark, csv_file)
    return read_table(spark, data_dir, "product_catalog")


def open_existing_count_stream(
    spark: SparkSession, kind: EventKind, output: str
) -> CountStream:
    """Open the count stream under ``output``.

    Raise if the path does not exist, so that a typo is not mistaken for zero traffic.
    """
    if not Folder(spark, output).exists():
        raise FileNotFoundError(output)
    return CountStream(spark, kind, output)


def partial_counts(
    spark: SparkSession, data_dir: str, kind: EventKind, counts_dir: str | None = None
) -> DataFrame:
    """Read streaming counts from ``counts_dir`` if set, otherwise those stored in ``data_dir``."""
    if counts_dir:
        return open_existing_count_stream(spark, kind, counts_dir).partial_counts()
    return read_stored_counts(spark, data_dir, kind)


def create_stored_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Create a feed that streams the topic copies in ``data_dir`` until they are fully consumed."""
    return Feed(StoredTopics(spark, data_dir))


class StagedTopics:
    """Staging topics under ``path``, loaded incrementally from the messages in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, path: str):
        self._spark = spark
        self._data_dir = data_dir
        self._path = path

    def deliver(self, condition: Column, kinds: Sequence[EventKind] = KINDS) -> None:
        """Append messages matching ``condition``, skipping any staged by an earlier run."""

        def append_to_topic(kind: EventKind) -> None:
            messages = read_messages(self._spark, self._data_dir, kind).filter(
                condition
            )
            append_new_rows(messages, self._topic(kind), MESSAGE_KEYS)

        run_concurrently(
            self._spark, (partial(append_to_topic, kind) for kind in kinds)
        )

    def holds(self, condition: Column) -> bool:
        """Check whether any staged message matches ``condition``."""
        topics = (
            read_if_present(self._spark, self._topic(kind), MESSAGE_SCHEMA)
            for kind in KINDS
        )
        return not DataFrame.union(*topics).filter(condition).isEmpty()

    def feed(self, trigger_interval: str | None = None) -> Feed:
        return Feed(StoredTopics(self._spark, self._path), trigger_interval)

    def _topic(self, kind: EventKind) -> str:
        return f"{self._path}/{kind.name}_messages.parquet"


def place_locator(spark: SparkSession, data_dir: str, *fields: str) -> Ipv4Locator:
    """Build an IPv4 locator that adds the given location fields (all four by default)."""
    return Ipv4Locator(read_table(spark, data_dir, "ip_ranges"), fields or PLACE_FIELDS)


def build_country_locator(spark: SparkSession, data_dir: str) -> Ipv4Locator:
    return place_locator(spark, data_dir, "country")


def build_position_locator(spark: SparkSession, data_dir: str) -> Ipv4Locator:
    """Build a ``position`` locator, parsing coordinates once per range instead of per event."""
    ranges = read_table(spark, data_dir, "ip_ranges")
    return Ipv4Locator(
        ranges.withColumn("position", position(ranges["loc"])), ["position"]
    )


def build_dual_stack_locator(
    spark: SparkSession, data_dir: str, *fields: str
) -> DualStackLocator:
    """Build a locator like ``place_locator`` that also supports IPv6 addresses."""
    build_ipv4 = partial(place_locator, spark, data_dir, *fields)
    build_ipv6 = partial(
        Ipv6Locator, read_table(spark, data_dir, "ip6_ranges"), fields or PLACE_FIELDS
    )
    return DualStackLocator(*run_concurrently(spark, [build_ipv4, build_ipv6]))


def get_custom_lookup_service(
    resolver: Resolver | None, client: ClientFactory | None
) -> LookupService | None:
    """Return an IP lookup service for ``resolver`` or ``client``, or None if neither is given."""
    if resolver and client:
        raise ValueError("Give either a resolver or a client, not both.")
    return (
        make_client_service(client)
        if client
        else resolver and make_resolver_service(resolver)
    )
