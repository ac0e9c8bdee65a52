"""IP geolocation using joins against IP range tables."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    left,
    lit,
    rpad,
    rtrim,
    sequence,
    struct,
    substring,
    when,
)

from shoptrail.functions.addresses import (
    IPV6_HEX_DIGITS,
    ip_version,
    ipv4_to_long,
    ipv6_to_hex,
)
from shoptrail.functions.structs import expand_struct_once
from shoptrail.operators.ip_ranges import ip_block_id, build_disjoint_segments
from shoptrail.operators.lookups import Lookup
from shoptrail.schemas import PLACE_FIELDS

# Default location for addresses that are missing, invalid or unmatched.
UNKNOWN_LOCATION = {
    "city": "Unknown",
    "region": "Unknown",
    "country": "Unknown",
    "loc": "0,0",
}


class Locator(Protocol):
    """A geolocation source that is built once and reused across DataFrames or micro-batches."""

    def locate(self, events: DataFrame) -> DataFrame:
        """Add the location of each row's ``ip``, defaulting to unknown. Preserves the row count."""


def validate_ip_addresses(events: DataFrame) -> DataFrame:
    """Add ``ip_valid``, ``ip_version`` and, for IPv4, ``ip_number``. No rows are dropped."""
    ip = col("ip")
    parsed = events.withColumns(
        {"ip_version": ip_version(ip), "ip_number": ipv4_to_long(ip)}
    )
    return parsed.withColumn("ip_valid", col("ip_version").isNotNull())


def location_or_unknown(
    matched: Column, fields: Sequence[str] = PLACE_FIELDS
) -> dict[str, Column]:
    """Return location columns with defaults for unmatched left-join rows. Matches keep nulls."""
    return {
        name: when(matched, col(name)).otherwise(UNKNOWN_LOCATION[name])
        for name in fields
    }


class RangeLocator(ABC):
    """Base class for locators backed by an IP range table.

    ``fields`` lists the range table columns to add. Fewer fields make the lookup table smaller.
    """

    def __init__(self, fields: Sequence[str]):
        self.fields = tuple(fields)

    def locate(self, events: DataFrame) -> DataFrame:
        location_cols = location_or_unknown(col("found"), self.fields)
        return self.match(events).withColumns(location_cols).drop("found")

    @abstractmethod
    def match(self, events: DataFrame) -> DataFrame:
        """Add a ``found`` flag and the fields of the range containing ``ip`` (null if none)."""


class Ipv4Locator(RangeLocator):
    """Geolocates IPv4 addresses with a single range join, using the block ID as the join key."""

    def __init__(self, ranges: DataFrame, fields: Sequence[str] = PLACE_FIELDS):
        super().__init__(fields)
        segments = build_disjoint_segments(ranges, fields).drop("zone")
        self._pieces = Lookup(
            segments.toDF("_block", "_first", "_last", *fields), "ipv4-lookup"
        )

    def match(self, events: DataFrame) -> DataFrame:
        # A non-nullable join key avoids a null check that would make Spark parse the IP twice.
        parsed = events.withColumn(
            "_number", coalesce(ipv4_to_long(col("ip")), lit(-1))
        )
        keyed = parsed.withColumn("_block", ip_block_id("_number"))
        in_range = col("_number").between(col("_first"), col("_last"))
        return (
            self._pieces.onto(keyed, "_block", "left", where=in_range)
            .withColumn("found", col("_first").isNotNull())
            .drop("_number", "_block", "_first", "_last")
        )


class Ipv6Locator(RangeLocator):
    """Geolocates IPv6 addresses using a table of ``first_ip`` to ``last_ip`` ranges.

    Where ranges overlap, the lowest ``range_id`` takes precedence. IPv6 ranges vary too much in
    size for a fixed block length, so they are decomposed into hex prefixes. Each distinct address
    is looked up at every prefix length in use and matches at most one row per length.
    """

    def __init__(self, ranges: DataFrame, fields: Sequence[str] = PLACE_FIELDS):
        super().__init__(fields)
        length_mask = bit_or(expr("shiftleft(1L, length(prefix))"))
        self._tiles = Lookup(
            _ipv6_ranges_to_prefixes(ranges, fields), "ipv6-lookup", lengths=length_mask
        )

    def match(self, events: DataFrame) -> DataFrame:
        return (
            self.places(events)
            .onto(events, "ip", "left")
            .withColumns({name: col("_place")[name] for name in self.fields})
            .withColumn("found", col("_place").isNotNull())
            .drop("_place")
        )

    def places(self, events: DataFrame) -> Lookup:
        """Build a lookup from each distinct matched ``ip`` to its ``_place``. Reads only ``ip``."""
        length_mask = self._tiles.figures["lengths"] or 0
        lengths = [
            length for length in range(IPV6_HEX_DIGITS + 1) if length_mask >> length & 1
        ]
        prefixes = array(*(substring("digits", 1, length) for length in lengths))
        candidates = (
            events.select("ip")
            .distinct()
            .withColumn("digits", ipv6_to_hex(col("ip")))
            .select("ip", explode(prefixes).alias("prefix"))
        )
        locations = (
            self._tiles.onto(candidates, "prefix")
            .groupBy("ip")
            .agg(F.min("place").alias("_place"))
        )
        return Lookup(locations, "ipv6-places")


def _ipv6_ranges_to_prefixes(ranges: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decompose ranges into hex prefixes, keeping the lowest range ID's ``place`` per ``prefix``.

    A prefix is emitted if the range fully contains it but not its parent (one digit shorter).
    Such a parent always contains one of the two bounds. Inverted and invalid ranges yield no rows.
    """
    first = col("first")
    last = col("last")
    depth = col("depth")

    def is_within_range(prefix_col: str) -> Column:
        lowest, highest = (rpad(prefix_col, IPV6_HEX_DIGITS, digit) for digit in "0f")
        return (first <= lowest) & (highest <= last)

    # A prefix is no shorter than the bounds' common prefix and no longer than their significant
    # digits (excluding trailing 0s in the lower bound and trailing fs in the upper bound).
    significant_lengths = F.length(rtrim(first, lit("0"))), F.length(
        rtrim(last, lit("f"))
    )
    max_depth = greatest(*significant_lengths, lit(1)) - 1
    bounds_diverge = left(first, depth + 2) != left(last, depth + 2)
    parents = array_distinct(array(left(first, depth), left(last, depth)))
    parsed = struct(
        ipv6_to_hex(col("first_ip")).alias("first"),
        ipv6_to_hex(col("last_ip")).alias("last"),
        struct("range_id", *fields).alias("place"),
    )
    return (
        ranges.repartition(
            ranges.sparkSession.sparkContext.defaultParallelism, "range_id"
        )
        .select(expand_struct_once(parsed))
        .withColumn("depth", explode(sequence(lit(0), max_depth)))
        .filter(bounds_diverge | (depth == max_depth))
        .withColumn("parent", explode(parents))
        .filter((depth == 0) | ~is_within_range("parent"))
        .withColumn("digit", explode(lit(list("0123456789abcdef"))))
        .withColumn("prefix", concat("parent", "digit"))
        .filter(is_within_range("prefix"))
        .groupBy("prefix")
        .agg(F.min("place").alias("place"))
    )


class DualStackLocator(RangeLocator):
    """Geolocates both IPv4 and IPv6 addresses, joining in a single pass over the events.

    If there are too many distinct IPv6 addresses to broadcast, the IPv6 rows are scanned and
    joined separately to keep the IPv4 rows out of that shuffle.
    """

    def __init__(self, ipv4: RangeLocator, ipv6: Ipv6Locator):
        super().__init__(ipv4.fields)
        self._ipv4, self._ipv6 = ipv4, ipv6

    def match(self, events: DataFrame) -> DataFrame:
        has_colon = col("ip").contains(":").eqNullSafe(True)
        location = col("_place")
        ipv6_lookup = self._ipv6.places(events.filter(has_colon))
        if ipv6_lookup.is_small:
            joined = ipv6_lookup.onto(self._ipv4.match(events), "ip", "left")
        else:
            ipv4_events = self._ipv4.match(events.filter(~has_colon))
            ipv6_events = ipv6_lookup.onto(events.filter(has_colon), "ip", "left")
            joined = ipv4_events.unionByName(ipv6_events, allowMissingColumns=True)
        return (
            joined.withColumns(
                {name: coalesce(name, location[name]) for name in self.fields}
            )
            .withColumn("found", col("found").eqNullSafe(True) | location.isNotNull())
            .drop("_place")
        )
