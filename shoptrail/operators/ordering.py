"""Ordered per-key window calculations that stay parallel when the keys are skewed.

A plain window sends all rows of a key to one task, which a crawler or a best seller can overload.

    order_within_keys(views, keys=["user_id"], order=["timestamp", "event_id"])
        .look_back(previous_time=last_of("timestamp"))
        .rows()

returns the same result as that window, but distributes hot keys across the cluster. The number of
tasks scales with the row count, so memory per task does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.skew import estimate_key_row_counts
from shoptrail.settings import ROWS_PER_TASK
from shoptrail.sources.scratch import WorkingTable, materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed per slice (range partition) of a key and then merged."""

    value: Column
    over_window: Callable[[Column, WindowSpec], Column]
    over_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def last_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the last non-null value, or null if there is none."""
    return MergeableAggregate(
        _column(value),
        over_window=lambda v, window: last(v, ignorenulls=True).over(window),
        over_slice=lambda v, order: max_by(v, when(v.isNotNull(), order)),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


def min_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the minimum value, or null if there is none."""
    return MergeableAggregate(
        _column(value),
        over_window=lambda v, window: F.min(v).over(window),
        over_slice=lambda v, _: F.min(v),
        combine=least,
    )


def max_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the maximum value, or null if there is none."""
    return MergeableAggregate(
        _column(value),
        over_window=lambda v, window: F.max(v).over(window),
        over_slice=lambda v, _: F.max(v),
        combine=greatest,
    )


def sum_of(value: Column | str) -> MergeableAggregate:
    """Build an aggregate for the sum of the values, or 0 if there are none."""
    return MergeableAggregate(
        _column(value),
        over_window=lambda v, window: coalesce(F.sum(v).over(window), lit(0)),
        over_slice=lambda v, _: sum_or_zero(v),
        combine=lambda earlier, later: coalesce(earlier + later, later),
    )


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> OrderedRows:
    """Order ``rows`` within ``keys``, or as one sequence if there are none.

    The ``order`` columns ascend and must tell all rows of a key apart. The input is scanned more
    than once, so materialize one that is expensive to compute. One sequence is not cut into slices
    if its ``row_count``, which may be an estimate, says that one task can hold it.
    """
    keys, order = tuple(keys), tuple(order)
    if not keys:
        if row_count is not None and not _estimate_num_partitions(
            df.sparkSession, row_count
        ):
            return OrderedRows(keys, order, df, None)
        return OrderedRows(keys, order, None, _range_partition(df, keys, order))
    ordinary_row_count, hot_key_counts = estimate_key_row_counts(df, keys, order)
    num_partitions = _estimate_num_partitions(df.sparkSession, ordinary_row_count)
    if not hot_key_counts:
        return OrderedRows(
            keys, order, _repartition_by_keys(df, keys, num_partitions), None
        )
    is_hot = xxhash64(*keys).isin(list(hot_key_counts))
    # Range partitioning reads its input twice, so materialize it to avoid two more full scans.
    hot_table = WorkingTable(df.filter(is_hot), "hot-rows")
    hot_tasks = _estimate_num_partitions(df.sparkSession, sum(hot_key_counts.values()))
    sliced = _range_partition(hot_table.rows, keys, order, hot_tasks)
    hot_table.release()
    return OrderedRows(
        keys,
        order,
        _repartition_by_keys(df.filter(~is_hot), keys, num_partitions),
        sliced,
        hot_tasks,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Create instances with ``order_within_keys``.

    Ordinary keys use a plain window, with one shuffle regardless of how many steps follow. Hot
    keys are range partitioned into consecutive slices. Each slice is windowed separately, and the
    result is merged with a one-row aggregate of the preceding slices.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame | None
    sliced: DataFrame | None
    hot_tasks: int | None = None

    def look_back(self, **aggs: MergeableAggregate) -> OrderedRows:
        """Add a column per aggregate over the key's preceding rows, excluding the current row."""
        return self._changed(
            lambda ordinary: _aggregate_preceding(
                ordinary, self.keys, self.order, aggs
            ),
            lambda sliced: _aggregate_preceding_across_slices(
                sliced, self.keys, self.order, aggs
            ),
        )

    def number_runs(self, name: str, is_run_start: Column) -> OrderedRows:
        """Number each key's runs of rows from 1. ``is_run_start`` is true on a run's first row."""
        start_flag = is_run_start.cast("int")
        with_counts = self.look_back(**{name: sum_of(start_flag)})
        return with_counts.apply(lambda df: df.withColumn(name, col(name) + start_flag))

    def within(self, extra_keys: Sequence[str], order: Sequence[str]) -> OrderedRows:
        """Append ``extra_keys`` to the keys and reorder. Ordinary keys need no extra shuffle."""
        keys = (*self.keys, *extra_keys)
        return replace(self, keys=keys, order=tuple(order))._changed(
            lambda ordinary: ordinary,
            lambda sliced: _range_partition(sliced, keys, order, self.hot_tasks),
        )

    def group(
        self, extra_keys: Sequence[str], **aggs: MergeableAggregate
    ) -> OrderedRows:
        """Aggregate by the current keys and ``extra_keys``. Only ``apply`` and ``rows`` can follow.

        Use this when a key can have nearly as many groups as rows. Hot keys are pre-aggregated per
        slice, then their groups are shuffled to the same number of partitions as the slices.
        """
        keys = (*self.keys, *extra_keys)

        def aggregate_slices(sliced: DataFrame) -> DataFrame:
            partials = _folded(sliced, (*keys, _SLICE_COLUMN), self.order, aggs)
            return _folded(
                _repartition_by_keys(partials, keys, self.hot_tasks),
                keys,
                [_SLICE_COLUMN],
                _build_merge_aggregates(aggs),
            )

        return self._changed(
            lambda df: _folded(df, keys, self.order, aggs), aggregate_slices
        )

    def apply(self, step: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        """Apply a per-key transformation. For ordinary keys it reuses the window's shuffle."""
        return self._changed(step, step)

    def rows(self) -> DataFrame:
        parts = (
            part.drop(_SLICE_COLUMN)
            for part in (self.ordinary, self.sliced)
            if part is not None
        )
        return reduce(DataFrame.unionByName, parts)

    def _changed(
        self,
        transform_ordinary: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame],
    ) -> OrderedRows:
        return replace(
            self,
            ordinary=(
                None if self.ordinary is None else transform_ordinary(self.ordinary)
            ),
            sliced=None if self.sliced is None else transform_sliced(self.sliced),
        )


def _estimate_num_partitions(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that fits the rows and uses all cores, or None if one suffices."""
    num_partitions = math.ceil(row_count / ROWS_PER_TASK.of(spark))
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, replacing the window's shuffle.

    Spark would size that shuffle by compressed bytes, a fraction of the memory that the sort and
    downstream aggregations need, and would cap it at the session's shuffle partition count.
    """
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _range_partition(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Range partition into slices, materialized so all readers see the same sampled bounds."""
    if num_partitions:
        partitioned = df.repartitionByRange(num_partitions, *keys, *order)
    else:
        partitioned = df.repartitionByRange(*keys, *order)
    materialized = materialize(
        partitioned.withColumn(_SLICE_COLUMN, spark_partition_id()), "slices"
    )
    # Hash partitioning would assign several slices to some tasks and none to others.
    return (
        materialized.repartitionById(num_partitions, _SLICE_COLUMN)
        if num_partitions
        else materialized
    )


def _folded(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, MergeableAggregate],
) -> DataFrame:
    agg_exprs = [
        agg.over_slice(agg.value, struct(*order)).alias(n) for n, agg in aggs.items()
    ]
    return (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )


def _build_merge_aggregates(
    aggs: dict[str, MergeableAggregate],
) -> dict[str, MergeableAggregate]:
    """Return the same aggregates with their per-slice partial results as input."""
    return {name: replace(agg, value=col(name)) for name, agg in aggs.items()}


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, MergeableAggregate],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {n: agg.over_window(agg.value, window) for n, agg in aggs.items()}
    )


def _aggregate_preceding_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: dict[str, MergeableAggregate],
) -> DataFrame:
    slice_keys = (*keys, _SLICE_COLUMN)
    partials = _folded(sliced, slice_keys, order, aggs)
    # Only slices after a key's first need a prefix aggregate. Each of those starts a range
    # partition, so the broadcast always has fewer rows than there are partitions.
    prefixes = (
        _aggregate_preceding(
            partials,
            keys,
            [_SLICE_COLUMN],
            {**_build_merge_aggregates(aggs), "_follows": last_of(_SLICE_COLUMN)},
        )
        .filter(col("_follows").isNotNull())
        .select(struct(*slice_keys).alias("_of"), struct(*aggs).alias("_earlier"))
    )
    merged_columns = {
        name: agg.combine(col("_earlier")[name], col(name))
        for name, agg in aggs.items()
    }
    return (
        _aggregate_preceding(sliced, slice_keys, order, aggs)
        .join(broadcast(prefixes), struct(*slice_keys) == col("_of"), "left")
        .withColumns(merged_columns)
        .drop("_of", "_earlier")
    )
