"""As-of and time window joins by key that avoid pairwise row comparisons.

Both sides are unioned into one ordered timeline per key, and each left row reads its result from
a running aggregate over the right rows. A million views and purchases of one product by one user
therefore cost a sort, whereas a range join would compare every pair. Window bounds are inclusive,
and rows with a null key or ``timestamp`` never match.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, struct, unix_micros, when

from shoptrail.functions.clock import seconds_between
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.ordering import (
    MergeableAggregate,
    order_within_keys,
    last_of,
    sum_of,
)

# Timestamp ties sort as window entries, left rows, then window exits, making both bounds inclusive.
_ENTERS, _PROBES, _LEAVES = 0, 1, 2


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta = timedelta.max,
    carry: Sequence[str] = (),
    ahead: bool = False,
) -> DataFrame:
    """Add ``nearest``: the latest right row up to ``tolerance`` before each left row, or null.

    It is a struct of the right row's ``timestamp`` and ``carry`` columns. With ``ahead``, it is the
    earliest right row up to ``tolerance`` after. Ties are broken by the highest ``event_id``.
    """
    sort_time = unix_micros("timestamp") * (-1 if ahead else 1)
    columns = dict.fromkeys([*keys, "timestamp", "event_id", *carry])
    entries = right.filter(all_not_null(*keys, "timestamp")).select(
        *columns, sort_time.alias("_at"), lit(_ENTERS).alias("_turn")
    )
    right_row = when(col("_turn") == _ENTERS, struct("timestamp", *carry))
    matched = _aggregate_as_of(
        left, entries, keys, sort_time, ["event_id"], nearest=last_of(right_row)
    )
    within_tolerance = (
        F.abs(seconds_between("nearest.timestamp", "timestamp"))
        <= tolerance.total_seconds()
    )
    return matched.withColumn("nearest", when(within_tolerance, col("nearest")))


def count_in_lookback_window(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    lookback: timedelta,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``matches``, the total ``weight`` of right rows up to ``lookback`` before each left row.

    ``last_match`` is the latest matching timestamp, or null. The ``tiebreak`` columns, from either
    or both sides, distinguish rows with the same key and timestamp so that a large burst can be
    split across partitions.
    """
    sort_time = unix_micros("timestamp")
    weight = col("weight")
    window_entry = sort_time, lit(_ENTERS), weight
    window_exit = (
        sort_time + lookback // timedelta(microseconds=1),
        lit(_LEAVES),
        -weight,
    )
    deltas = right.filter(all_not_null(*keys, "timestamp")).select(
        *keys,
        *(name for name in tiebreak if name in right.columns),
        "timestamp",
        stack(lit(2), *window_entry, *window_exit).alias("_at", "_turn", "_step"),
    )
    entry_time = when(col("_turn") == _ENTERS, col("timestamp"))
    matched = _aggregate_as_of(
        left,
        deltas,
        keys,
        sort_time,
        tiebreak,
        matches=sum_of("_step"),
        last_match=last_of(entry_time),
    )
    return matched.withColumn("last_match", when(col("matches") > 0, col("last_match")))


def _aggregate_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sort_time: Column,
    tiebreak: Sequence[str],
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Return each left row with ``aggs`` computed over the right rows as of its ``sort_time``."""
    tagged_left = left.withColumns({"_at": sort_time, "_turn": lit(_PROBES)})
    timeline = tagged_left.unionByName(right, allowMissingColumns=True)
    aggregated = (
        order_within_keys(timeline, keys, ["_at", "_turn", *tiebreak])
        .look_back(**aggs)
        .rows()
    )
    return aggregated.filter(col("_turn") == _PROBES).select(*left.columns, *aggs)
