"""Lookup tables that choose between a broadcast and a sort-merge join by estimated size."""

import copy
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shoptrail.functions.structs import unique_column_name
from shoptrail.operators.skew import salt_join_keys
from shoptrail.settings import BROADCAST_MAX_BYTES
from shoptrail.sources.scratch import WorkingTable

# Estimated per-value overhead in a Spark row: fixed-width slot, padding and null flag.
_BYTES_PER_VALUE = 16

# Building a broadcast takes several times its size in memory, and a job may hold several of them.
_MAX_HEAP_FRACTION = 1 / 16

log = logging.getLogger(__name__)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, MapType):
        raise TypeError(f"A lookup table cannot hold {data_type.simpleString()}.")
    if isinstance(data_type, StringType | BinaryType):
        data_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_bytes(element, data_type.elementType)
        )
        data_bytes = aggregate(
            sizes, lit(0).cast("bigint"), lambda total, size: total + size
        )
    else:
        return lit(_BYTES_PER_VALUE)
    return coalesce(data_bytes, lit(0)) + _BYTES_PER_VALUE


def _get_broadcast_limit(spark: SparkSession) -> float:
    max_heap_bytes = spark.sparkContext._jvm.Runtime.getRuntime().maxMemory()
    return min(BROADCAST_MAX_BYTES.of(spark), _MAX_HEAP_FRACTION * max_heap_bytes)


class Lookup(WorkingTable):
    """A working table with an uncompressed size estimate, for joining to a much larger table."""

    def __init__(self, df: DataFrame, label: str, **metrics: Column):
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType) for field in df.schema
        )
        super().__init__(df, label, bytes=F.sum(row_bytes), **metrics)
        size_bytes = self.figures["bytes"] or 0
        self.is_small = size_bytes <= _get_broadcast_limit(df.sparkSession)
        if not self.is_small:
            log.info(
                "Lookup %s has %d bytes, so its joins will shuffle", label, size_bytes
            )

    def named(self, *columns: str) -> "Lookup":
        """Return a copy with renamed columns that shares the same materialized data."""
        renamed = copy.copy(self)
        renamed.rows = self.rows.toDF(*columns)
        return renamed

    def onto(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join ``df`` to this lookup using the join keys ``on`` and optional condition ``where``.

        ``how`` is inner, left, semi or anti. A small lookup is broadcast, so ``df`` is not
        shuffled. Otherwise both sides are shuffled and the hot keys of ``df`` are salted to reduce
        skew. Detecting hot keys requires an extra scan of the key columns.
        """
        keys = [on] if isinstance(on, str) else list(on)
        salt_col = unique_column_name(df, "salt")
        lookup_df = self.rows
        if not self.is_small:
            df, lookup_df = salt_join_keys(df, lookup_df, keys, salt_col)
            keys.append(salt_col)
        key_aliases = {
            key: unique_column_name(df, f"key{index}") for index, key in enumerate(keys)
        }
        lookup_df = lookup_df.withColumnsRenamed(key_aliases).hint(
            "broadcast" if self.is_small else "merge"
        )
        conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
        joined = df.join(
            lookup_df, conditions if where is None else [*conditions, where], how
        )
        return joined.drop(salt_col, *key_aliases.values())

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint. Use only if the other side has no hot keys."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")
