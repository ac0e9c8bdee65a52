"""Hot key detection and key salting for skewed joins."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shoptrail.functions.sampling import lot
from shoptrail.settings import HOT_KEY_MIN_ROWS, ROWS_PER_TASK, SHUFFLE_PARTITIONS

# Expected number of sampled rows for the smallest key that can qualify as hot.
_MIN_SAMPLE_ROWS = 200

log = logging.getLogger(__name__)


def _estimate_largest_keys(
    df: DataFrame, keys: Sequence[str], max_keys: int, id_columns: Sequence[str] = ()
) -> tuple[float, dict[int, float]]:
    """Estimate the total row count and, by key hash, those of up to ``max_keys`` hot candidates.

    ``id_columns`` optionally names columns that uniquely identify the rows of a key.
    """
    min_rows = HOT_KEY_MIN_ROWS.of(df.sparkSession)
    fraction = min(1.0, _MIN_SAMPLE_ROWS / min_rows)
    if id_columns:
        # Unlike sample(), a hash filter is pushed below joins and projections.
        sampled = df.filter(lot(*keys, *id_columns) <= fraction)
    else:
        sampled = df.select(*keys).sample(fraction, seed=0)
    sample_counts = sampled.select(xxhash64(*keys).alias("key")).rollup("key").count()
    candidates = sample_counts.filter(
        col("key").isNull() | (col("count") >= min_rows * fraction)
    )
    top_keys = candidates.orderBy(desc("count")).limit(max_keys + 1)
    counts = {key: n / fraction for key, n in top_keys.collect()}
    return counts.pop(None, 0), counts


def _filter_hot_keys(
    counts: dict[int, float], total: float, max_keys: int, keys: Sequence[str]
) -> dict[int, float]:
    hot_key_counts = {key: n for key, n in counts.items() if n * max_keys >= total}
    if hot_key_counts:
        log.info(
            "Spreading %d hot keys of %s over tasks",
            len(hot_key_counts),
            ", ".join(keys),
        )
    return hot_key_counts


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload one task to the number of tasks it needs.

    A key is hot if it has more rows than half an average shuffle partition, so there are at most
    twice as many hot keys as partitions. The estimate comes from a sample and only affects the
    execution plan, never the result.
    """
    max_keys = 2 * SHUFFLE_PARTITIONS.of(df.sparkSession)
    total, counts = _estimate_largest_keys(df, keys, max_keys)
    hot_key_counts = _filter_hot_keys(counts, total, max_keys, keys)
    return {
        key: math.ceil(2 * max_keys * n / total) for key, n in hot_key_counts.items()
    }


def estimate_key_row_counts(
    df: DataFrame, keys: Sequence[str], id_columns: Sequence[str]
) -> tuple[float, dict[int, float]]:
    """Estimate the combined row count of ordinary keys and the row count of each hot key by hash.

    Uses the same threshold as ``find_hot_keys``, but with enough partitions to stay within
    ``ROWS_PER_TASK``. A key too large for one task is thus hot regardless of its share of the table.
    """
    spark = df.sparkSession
    initial_max_keys = 2 * SHUFFLE_PARTITIONS.of(spark)
    total, counts = _estimate_largest_keys(df, keys, initial_max_keys, id_columns)
    max_keys = max(initial_max_keys, 2 * math.ceil(total / ROWS_PER_TASK.of(spark)))
    if len(counts) == initial_max_keys < max_keys:
        total, counts = _estimate_largest_keys(df, keys, max_keys, id_columns)
    hot_key_counts = _filter_hot_keys(counts, total, max_keys, keys)
    return total - sum(hot_key_counts.values()), hot_key_counts


def salt_join_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add the join key ``salt_col`` to both sides to distribute hot keys across tasks.

    Lookup rows for a hot key are replicated once per salt value. A row's salt derives from its
    input partition id, so exact duplicates are distributed too, and a retried task assigns the
    same salts as the original attempt.
    """
    if hot_keys := find_hot_keys(df, keys):
        key_hash = xxhash64(*keys)
        tasks_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        num_salts = when(
            key_hash.isin(list(hot_keys)), tasks_by_key[key_hash]
        ).otherwise(1)
    else:
        num_salts = lit(1)
    return (
        df.withColumn(salt_col, pmod(spark_partition_id(), num_salts)),
        lookup.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )
