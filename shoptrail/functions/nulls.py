"""Null-handling helpers for filters and aggregations."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def all_not_null(*col_names: str) -> Column:
    """Check that all of the named columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in col_names), lit(True))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))
