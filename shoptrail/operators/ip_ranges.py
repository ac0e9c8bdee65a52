"""Resolve overlaps and merge adjacent ranges in IPv4 range tables.

Ranges have inclusive bounds ``ip_start`` and ``ip_end``. Where they overlap, the lowest
``range_id`` takes precedence. Overlapping pairs are never enumerated, so the cost stays near
linear even if a third of the ranges cover the same address.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.functions.addresses import MAX_IPV4

# The address space is partitioned into 1,024 zones, which are distributed across tasks.
ZONE_BITS = 22
# A block is 4,096 aligned addresses, which gives few ranges per block and only ~1 million blocks.
BLOCK_BITS = 12


def ip_block_id(address: Column | str) -> Column:
    return shiftright(address, BLOCK_BITS)


def build_disjoint_segments(ranges: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split ranges into disjoint segments, each with the highest-priority range's ``fields``.

    Segments never cross a ``zone`` or ``block`` boundary, so an address can be looked up with an
    equi-join on the block. The ranges are shuffled once, by zone.
    """
    valid_ranges = ranges.select(
        "range_id",
        greatest("ip_start", lit(0)).alias("ip_start"),
        least("ip_end", lit(MAX_IPV4)).alias("ip_end"),
        struct(*fields).alias("place"),
    ).filter(col("ip_start") <= col("ip_end"))
    num_partitions = min(
        ranges.sparkSession.sparkContext.defaultParallelism, 2 ** (32 - ZONE_BITS)
    )
    zone_ranges = _split_by_subnet(valid_ranges, "zone", ZONE_BITS).repartition(
        num_partitions, "zone"
    )

    # Limiting the overlap depth bounds each collected list by the block size, not the table size.
    range_struct = struct(
        "range_id", "ip_start", (col("ip_end") + 1).alias("beyond"), "place"
    )
    blocks = (
        _split_by_subnet(_limit_overlap_depth(zone_ranges), "block", BLOCK_BITS)
        .groupBy("zone", "block")
        .agg(sort_array(collect_list(range_struct)).alias("claims"))
    )
    return _resolve_block_overlaps(blocks).select(
        "zone", "block", "ip_start", "ip_end", "place.*"
    )


def _bounds_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("ip_start"), end.alias("ip_end"))


def _split_by_subnet(ranges: DataFrame, subnet_col: str, bits: int) -> DataFrame:
    """Split ranges into aligned subnets of ``2**bits`` addresses, with IDs in ``subnet_col``."""
    subnet_ids = sequence(shiftright("ip_start", bits), shiftright("ip_end", bits))
    return ranges.withColumn(subnet_col, explode(subnet_ids)).withColumns(
        {
            "ip_start": greatest("ip_start", shiftleft(subnet_col, bits)),
            "ip_end": least("ip_end", shiftleft(col(subnet_col) + 1, bits) - 1),
        }
    )


def _limit_overlap_depth(ranges: DataFrame) -> DataFrame:
    """Trim ranges so that no address is covered by more than ``ZONE_BITS`` of them.

    Ranges whose bounds have the same common bit prefix all cross the midpoint of that prefix's
    subnet. Those with lower IDs therefore cover one contiguous interval, and each range keeps only
    its parts before and after that interval. This leaves at most one range per address and prefix.
    """
    start, end = col("ip_start"), col("ip_end")
    host_bits = length(F.bin(start.bitwiseXOR(end)))
    higher_priority_window = (
        Window.partitionBy("zone", "host_bits", "prefix")
        .orderBy("range_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left_part = _bounds_struct(start, least(end, col("covered_from") - 1))
    right_part = _bounds_struct(greatest(start, coalesce("covered_to", end) + 1), end)
    return (
        ranges.withColumn("host_bits", host_bits)
        .withColumn("prefix", expr("shiftright(ip_start, host_bits)"))
        .withColumn("covered_from", F.min(start).over(higher_priority_window))
        .withColumn("covered_to", F.max(end).over(higher_priority_window))
        .select("zone", "range_id", "place", inline(array(left_part, right_part)))
        .filter(start <= end)
    )


def _resolve_block_overlaps(blocks: DataFrame) -> DataFrame:
    """Split each block wherever the highest-priority location changes, and drop uncovered gaps."""
    ranges = col("claims")
    split_points = col("cuts")
    changes = col("changes")

    def resolve_location(address: Column) -> Column:
        matches = F.filter(
            ranges, lambda r: (r["ip_start"] <= address) & (address < r["beyond"])
        )
        return struct(
            address.alias("ip_start"), get(matches, 0)["place"].alias("place")
        )

    def is_location_change(point: Column, index: Column) -> Column:
        return ~point["place"].eqNullSafe(get(split_points, index - 1)["place"])

    def add_segment_end(change: Column, index: Column) -> Column:
        return change.withField("ip_end", get(changes, index + 1)["ip_start"] - 1)

    boundaries = sort_array(array_union(ranges["ip_start"], ranges["beyond"]))
    return (
        blocks.withColumn("cuts", transform(boundaries, resolve_location))
        .withColumn("changes", F.filter(split_points, is_location_change))
        .select("zone", "block", inline(transform(changes, add_segment_end)))
        .filter(col("place").isNotNull())
    )


def merge_country_ranges(ranges: DataFrame) -> DataFrame:
    """Merge ranges into a minimal disjoint table of ``ip_start``, ``ip_end`` and ``country``.

    Adjacent ranges are first merged within each zone. Only those that touch a zone boundary (at
    most two per zone) are then moved to a single partition and merged across zones.
    """
    merged = _merge_within_zones(build_disjoint_segments(ranges, ["country"]))
    zone_before = shiftright(col("ip_start") - 1, ZONE_BITS)
    zone_after = shiftright(col("ip_end") + 1, ZONE_BITS)
    regrouped = merged.withColumn("zone", when(zone_before == zone_after, col("zone")))
    return _merge_within_zones(regrouped).select("ip_start", "ip_end", "country")


def _merge_within_zones(segments: DataFrame) -> DataFrame:
    """Merge adjacent segments of the same country within each zone (gaps and islands).

    Segments are contiguous if and only if the same number of addresses outside their zone and
    country precedes each of them.
    """
    start, end = col("ip_start"), col("ip_end")
    running_size = F.sum(end - start + 1).over(
        Window.partitionBy("zone", "country").orderBy(start)
    )
    return (
        segments.withColumn("foreign", end - running_size)
        .groupBy("zone", "country", "foreign")
        .agg(F.min(start).alias("ip_start"), F.max(end).alias("ip_end"))
    )
