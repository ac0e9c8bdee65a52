"""Detect invalid rows in an IPv4 range table without enumerating overlapping pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    stack,
    when,
)

from shoptrail.functions.addresses import MAX_IPV4
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ordering import order_within_keys, sum_of
from shoptrail.sources.scratch import WorkingTable


def find_invalid_ranges(ranges: DataFrame) -> DataFrame:
    """Return the out-of-bounds, inverted and overlapping ranges, each with its ``problem``.

    Overlapping ranges also report how many well-formed ranges they intersect, the lowest id among
    those, and whether any of them has a different country.
    """
    start, end = col("ip_start"), col("ip_end")
    in_bounds = start.between(0, MAX_IPV4) & end.between(0, MAX_IPV4)
    bounds_error = when(~in_bounds, "out_of_bounds").when(start > end, "inverted")
    overlaps = _summarize_overlaps(ranges.filter(bounds_error.isNull()))
    return (
        ranges.join(overlaps, "range_id", "left")
        .withColumn(
            "problem", bounds_error.when(col("first_other_id").isNotNull(), "overlap")
        )
        .filter(col("problem").isNotNull())
        .fillna({"overlapping_ranges": 0, "country_conflict": False})
    )


def _rank_overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Return the ranges that overlap another, with their ``rank`` by start among all ranges.

    A range overlaps the later ranges ranked below its ``reach``, and the earlier ranges whose
    ``reach`` exceeds its rank.
    """
    bounds = stack(lit(2), "ip_start", lit(False), "ip_end", lit(True))
    endpoints = ranges.select("range_id", "country", bounds.alias("address", "is_end"))
    is_end = col("is_end").cast("int")
    running_counts = order_within_keys(
        endpoints, [], ["address", "is_end", "range_id"]
    ).look_back(started=sum_of(1 - is_end), ended=sum_of(is_end))
    rank, reach = col("rank"), col("reach")
    return (
        running_counts.rows()
        .groupBy("range_id", "country")
        .agg(
            F.min("started").alias("rank"),
            F.max("started").alias("reach"),
            F.min("ended").alias("ended_before"),
        )
        .filter((reach > rank + 1) | (rank > col("ended_before")))
    )


def _assign_dyadic_intervals(ranked: DataFrame, top_level: int) -> DataFrame:
    """Assign each range to dyadic rank intervals (``run``), which span 2^n ranks at ``level`` n.

    At each level, a range is a member of the interval containing its rank. It is also assigned,
    with ``is_tile`` set, to the intervals that cover the later ranks it overlaps (at most two per
    level).
    """
    rank_index = expr("shiftright(rank, level)")
    end_index = expr("shiftright(reach, level)")
    start_index = rank_index + 1
    left_cover = when(
        (start_index < end_index) & (start_index.bitwiseAND(1) == 1), start_index
    )
    right_cover = when(
        (start_index < end_index) & (end_index.bitwiseAND(1) == 1), end_index - 1
    )
    intervals = stack(
        lit(3), rank_index, lit(False), left_cover, lit(True), right_cover, lit(True)
    )
    return (
        ranked.withColumn("level", explode(sequence(lit(0), lit(top_level))))
        .select("range_id", "country", "level", intervals.alias("run", "is_tile"))
        .filter(col("run").isNotNull())
    )


def _summarize_overlaps(ranges: DataFrame) -> DataFrame:
    """For each range, aggregate all other ranges that overlap it.

    Two ranges overlap if and only if one is a member of a covering interval of the other. Within
    an interval, members and covering ranges therefore only need an aggregate of the opposite side.
    """
    later_overlap_count = col("reach") - col("rank") - 1
    ranked = WorkingTable(
        _rank_overlapping_ranges(ranges),
        "ranked-ranges",
        longest=F.max(later_overlap_count),
    )
    assignments = _assign_dyadic_intervals(
        ranked.rows, top_level=(ranked.figures["longest"] or 0).bit_length()
    )
    opposite_side_stats = assignments.groupBy(
        "level", "run", (~col("is_tile")).alias("is_tile")
    ).agg(
        count("*").alias("others"),
        F.min("range_id").alias("lowest_id"),
        F.min("country").alias("lowest_country"),
        F.max("country").alias("highest_country"),
    )
    country = col("country")
    has_conflict = (country != col("lowest_country")) | (
        country != col("highest_country")
    )
    return (
        Lookup(opposite_side_stats, "run-summaries")
        .onto(assignments, ["level", "run", "is_tile"])
        .groupBy("range_id")
        .agg(
            F.sum("others").alias("overlapping_ranges"),
            F.min("lowest_id").alias("first_other_id"),
            bool_or(has_conflict).alias("country_conflict"),
        )
    )
