"""Tuning parameters, read from the Spark session so that they can be set with ``--conf``."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast a lookup table only if its measured, uncompressed size is within this limit.
BROADCAST_MAX_BYTES = Setting("spark.shoptrail.broadcastMaxBytes", 256 * 1024**2)

# Keys with fewer rows are never split across tasks, regardless of their share of the table.
HOT_KEY_MIN_ROWS = Setting("spark.shoptrail.hotKeyMinRows", 50_000)

# Average number of rows sorted per task. Larger tables get more tasks rather than larger ones.
ROWS_PER_TASK = Setting("spark.shoptrail.rowsPerTask", 250_000)

# Maximum total size of the message files that one micro-batch reads from a backlog.
BATCH_MAX_BYTES = Setting("spark.shoptrail.batchMaxBytes", 64 * 1024**3)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
