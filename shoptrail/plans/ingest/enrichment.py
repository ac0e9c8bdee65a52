"""Enrich archived events with the euro amounts and geolocation that the count jobs derive."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.money import EURO_RATE, Rate
from shoptrail.operators.events import enrich_events, filter_successful
from shoptrail.operators.geolocation import Locator, validate_ip_addresses
from shoptrail.operators.resolver import (
    ClientFactory,
    Resolver,
    ResolverLocator,
    make_offline_service,
)
from shoptrail.plans.inputs import (
    read_archived_purchases,
    read_archived_views,
    get_custom_lookup_service,
    build_dual_stack_locator,
    place_locator,
)
from shoptrail.schemas import PLACE_FIELDS, PURCHASE, VIEW


def screen_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each view has a syntactically valid IPv4 or IPv6 address.

    Private and reserved addresses are valid. Values are not trimmed, so surrounding whitespace or
    a port suffix makes an address invalid.
    """
    validated = validate_ip_addresses(read_archived_views(spark, data_dir))
    return validated.select("event_id", "ip_valid", "ip_version", "ip_number")


def enrich_views(
    spark: SparkSession,
    data_dir: str,
    rate: Rate = EURO_RATE,
    locator: Locator | None = None,
) -> DataFrame:
    """Return successful views enriched with euro prices and visitor location."""
    locator = locator or place_locator(spark, data_dir)
    return enrich_events(read_archived_views(spark, data_dir), VIEW, locator, rate)


def enrich_purchases(
    spark: SparkSession,
    data_dir: str,
    rate: Rate = EURO_RATE,
    locator: Locator | None = None,
) -> DataFrame:
    """Return successful purchases enriched with euro amounts, order total and buyer location.

    Each amount is converted and rounded separately; the order total sums the rounded amounts.
    """
    locator = locator or place_locator(spark, data_dir)
    return enrich_events(
        read_archived_purchases(spark, data_dir), PURCHASE, locator, rate
    )


def geolocate_dual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each view by IPv4 or IPv6 address, so IPv6 visitors are not grouped as Unknown."""
    located = build_dual_stack_locator(spark, data_dir).locate(
        read_archived_views(spark, data_dir)
    )
    return located.select("event_id", *PLACE_FIELDS)


def geolocate_with_resolver(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    resolver: Resolver | None = None,
    quota: int | None = None,
    client: ClientFactory | None = None,
    retry_failures: bool = False,
) -> DataFrame:
    """Geolocate successful purchases using a per-IP lookup service that may fail and has a quota.

    If neither ``resolver`` nor ``client`` is given, an offline service backed by the IPv4 range
    table is used. If ``output`` is set, results and failures are cached there, and later runs only
    look up uncached addresses.
    """
    service = get_custom_lookup_service(resolver, client) or make_offline_service(
        place_locator(spark, data_dir)
    )
    locator = ResolverLocator(service, quota, output, retry_failures)
    located = locator.locate(
        filter_successful(read_archived_purchases(spark, data_dir))
    )
    return located.select("event_id", *PLACE_FIELDS)
