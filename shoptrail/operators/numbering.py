"""Assign consecutive sequence numbers to new rows in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number

from shoptrail.operators.ordering import order_within_keys, sum_of


def get_next_sequence_number(
    df: DataFrame, seq_col: str, known_max: int | None = None
) -> int:
    """Return the maximum of ``seq_col`` plus one, or 1 if the column has no values.

    Pass an already assigned number as ``known_max`` to skip Parquet files with no larger value.
    """
    candidates = df if known_max is None else df.filter(col(seq_col) > known_max)
    (max_value,) = candidates.agg(coalesce(F.max(seq_col), lit(known_max))).first()
    return (max_value or 0) + 1


def add_sequence_numbers(
    df: DataFrame,
    seq_col: str,
    start: int,
    order_by: Sequence[str],
    block: Column | None = None,
    block_count: int | None = None,
) -> DataFrame:
    """Add ``seq_col``, numbering rows from ``start``. ``order_by`` must uniquely identify each row.

    For wide rows, pass ``block``: a non-null partition key that is non-decreasing in ``order_by``
    and has a bounded number of rows per value. Only the block sizes (about ``block_count`` of them)
    are then sorted globally, and the rows themselves are shuffled once and not materialized.
    """
    if block is None:
        numbered = (
            order_within_keys(df, [], order_by)
            .look_back(**{seq_col: sum_of(lit(1))})
            .rows()
        )
        return numbered.withColumn(seq_col, col(seq_col) + start)
    df = df.withColumn("_block", block)
    block_sizes = order_within_keys(
        df.groupBy("_block").count(), [], ["_block"], block_count
    )
    block_offsets = block_sizes.look_back(_before=sum_of("count")).rows().drop("count")
    return (
        df.withColumn(
            seq_col,
            row_number().over(Window.partitionBy("_block").orderBy(*order_by)) - 1,
        )
        .join(block_offsets, "_block")
        .withColumn(seq_col, col(seq_col) + col("_before") + start)
        .drop("_block", "_before")
    )
