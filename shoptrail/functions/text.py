"""Parsers for numbers and CSV fields in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

# Digits with an optional sign and decimal point: no exponent, grouping, symbol or whitespace.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for any other input."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted, untrimmed fields. Empty fields become null.

    Unlike ``from_csv`` this needs no schema, so files with different field counts can share one
    column.
    """

    def unquote(field: Column) -> Column:
        content = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.like('"%"'), content)
            .otherwise(field)
        )

    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return transform(raw_fields, unquote)
