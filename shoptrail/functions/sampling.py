"""Deterministic hash-based sampling, so that task retries produce the same results."""

from pyspark.sql import Column
from pyspark.sql.functions import xxhash64


def lot(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5
