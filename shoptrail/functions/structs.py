"""Helpers for adding temporary columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns, evaluating it once. A null struct yields all nulls.

    Spark inlines a regular column's expression into every downstream filter on it, which
    re-evaluates the expression. Generator output is not inlined.
    """
    return inline(array(struct))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name
