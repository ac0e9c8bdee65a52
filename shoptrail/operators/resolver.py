"""Geolocation through a per-address lookup, for teams that have a service but no range table."""

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, nullcontext

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shoptrail.functions.addresses import ip_version
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.geolocation import RangeLocator, location_or_unknown
from shoptrail.operators.lookups import Lookup
from shoptrail.schemas import PLACE_FIELDS
from shoptrail.sources.scratch import WorkingTable
from shoptrail.sources.tables import create_append_writer, read_if_present

# Resolves one valid IP address to its city, region, country and loc, or raises.
Resolver = Callable[[str], Iterable[str | None]]

# Returns a context manager that connects to a service, yields a resolver and disconnects on exit.
ClientFactory = Callable[[], AbstractContextManager[Resolver]]

# Adds a ``failed`` flag and the location fields to a DataFrame of distinct ``ip`` values.
LookupService = Callable[[DataFrame], DataFrame]

_RESPONSE_SCHEMA = (
    "ip string, failed boolean, city string, region string, country string, loc string"
)

log = logging.getLogger(__name__)


class QuotaExceededError(RuntimeError):
    """Raised when the number of addresses to look up exceeds the remaining quota."""


class ResolverLocator:
    """Geolocate events through a lookup ``service``. Failed lookups get the unknown location.

    Each distinct valid address is looked up once. Responses are materialized, so reusing the result
    or losing an executor later triggers no new requests. A call that would exceed the remaining
    ``quota`` fails before consuming any of it.

    ``memory`` is a cache directory that persists responses and failures across batches and runs.
    Each entry records the ``run`` id that requested it, which defaults to the current time.
    ``show_run`` adds that id to the events as ``lookup_run``. With ``retry_failures``, lookups that
    failed in other runs are retried once.
    """

    def __init__(
        self,
        service: LookupService,
        quota: int | None = None,
        memory: str | None = None,
        retry_failures: bool = False,
        show_run: bool = False,
    ):
        self.quota = quota
        self.run = time.time_ns()
        self._service = service
        self._memory = memory
        self._retry_failures = retry_failures
        self._show_run = show_run
        self._turn = threading.Lock()

    def locate(self, events: DataFrame) -> DataFrame:
        addresses = (
            events.select("ip").distinct().where(ip_version(col("ip")).isNotNull())
        )
        # Hold the lock so that streams sharing this locator don't look up the same addresses.
        with self._turn:
            fetch_responses = (
                self._remembered_answers if self._memory else self._answers
            )
            responses = Lookup(fetch_responses(addresses), "answers")
        located = responses.onto(events, "ip", "left").withColumns(
            location_or_unknown(~col("failed"))
        )
        return (
            located.drop("failed")
            if self._show_run
            else located.drop("failed", "lookup_run")
        )

    def _remembered_answers(self, addresses: DataFrame) -> DataFrame:
        requested = Lookup(addresses, "addresses")

        def read_cache() -> DataFrame:
            schema = f"{_RESPONSE_SCHEMA}, lookup_run bigint"
            cached = read_if_present(addresses.sparkSession, self._memory, schema)
            return requested.onto(cached.fillna({"failed": False}), "ip", "semi")

        is_stale = (
            col("failed") & (col("lookup_run") != self.run) & lit(self._retry_failures)
        )
        cache_misses = requested.rows.join(read_cache().where(~is_stale), "ip", "anti")
        create_append_writer(self._answers(cache_misses)).parquet(self._memory)
        # Deduplicate, since retries and concurrent applications can cache an address repeatedly.
        best = F.min(struct("failed", "lookup_run", *PLACE_FIELDS))
        return read_cache().groupBy("ip").agg(best.alias("best")).select("ip", "best.*")

    def _answers(self, addresses: DataFrame) -> DataFrame:
        if self.quota is not None:
            addresses = self._charged(addresses)
        return self._service(addresses).withColumn(
            "lookup_run", lit(self.run).cast("bigint")
        )

    def _charged(self, addresses: DataFrame) -> DataFrame:
        address_table = WorkingTable(addresses, "addresses", count=count("*"))
        if (num_lookups := address_table.figures["count"]) > self.quota:
            raise QuotaExceededError(
                f"{num_lookups} lookups are needed, but only {self.quota} are left."
            )
        self.quota -= num_lookups
        return address_table.rows


def make_resolver_service(
    resolver: Resolver, parallelism: int | None = None
) -> LookupService:
    """Create a lookup service from a plain function that runs on the executors."""
    return make_client_service(lambda: nullcontext(resolver), parallelism)


def make_client_service(
    client_factory: ClientFactory, parallelism: int | None = None
) -> LookupService:
    """Create a lookup service that runs ``parallelism`` tasks, each opening at most one client."""

    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failures: Counter[str] = Counter()
        with ExitStack() as stack:
            resolver = None
            for batch in batches:
                if resolver is None:
                    resolver = stack.enter_context(client_factory())
                responses = []
                for ip in batch["ip"]:
                    try:
                        location = (
                            value if value is None else str(value)
                            for value in resolver(ip)
                        )
                        city, region, country, loc = location
                    except Exception as error:
                        # Any error in the user-supplied resolver fails only this address.
                        failures[type(error).__name__] += 1
                        responses.append((ip, True, None, None, None, None))
                    else:
                        responses.append((ip, False, city, region, country, loc))
                yield pd.DataFrame(responses, columns=["ip", "failed", *PLACE_FIELDS])
        if failures:
            log.warning("Lookups that failed in this task: %s", dict(failures))

    def service(addresses: DataFrame) -> DataFrame:
        num_partitions = (
            parallelism or addresses.sparkSession.sparkContext.defaultParallelism
        )
        return addresses.repartition(num_partitions).mapInPandas(
            resolve_partition, _RESPONSE_SCHEMA
        )

    return service


def make_offline_service(locator: RangeLocator) -> LookupService:
    """Create a lookup service backed by range tables that needs no network access or API token.

    Like a hosted service, it reports a failure for unknown addresses and incomplete locations.
    """

    def service(addresses: DataFrame) -> DataFrame:
        failed = (~all_not_null(*PLACE_FIELDS)).alias("failed")
        return locator.match(addresses).select("ip", failed, *PLACE_FIELDS)

    return service
