"""Serialize and deserialize events in the JSON wire format."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from shoptrail.functions.structs import expand_struct_once
from shoptrail.schemas import KINDS, EventKind
from shoptrail.sources.topics import topic_name

# Timestamps are serialized in UTC with second precision and no time zone suffix.
WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_WIRE_TIME_PATTERN = rf"\A{re.sub('[A-Za-z]', '[0-9]', WIRE_TIME_FORMAT)}\z"

_READ_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false"}
_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": WIRE_TIME_FORMAT,
    "ignoreNullFields": "false",
}


def _parse_json_strict(text: Column, data_type: DataType, **options: str) -> Column:
    """Parse ``text`` as a single JSON value; return null if it is invalid or has trailing content.

    Spark's parser ignores trailing content. Wrapping the text in an array with a sentinel second
    element forces the parser to check what follows the value.
    """
    wrapped = concat(lit("["), text, lit(",null]"))
    parsed = from_json(wrapped, ArrayType(data_type), {**_READ_OPTIONS, **options})
    return transform(array(parsed), lambda items: when(size(items) == 2, items[0]))[0]


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map; return null for any other input."""
    return _parse_json_strict(text, MapType(StringType(), StringType()))


def parse_wire_time(text: Column) -> Column:
    """Parse a UTC timestamp; return null unless it matches ``WIRE_TIME_FORMAT`` exactly."""
    return when(
        text.rlike(_WIRE_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def _null_if_quoted(name: str, text: Column) -> Column:
    """Return a double field, or null if it was sent as a quoted "NaN" or "Infinity".

    The parser accepts those strings as numbers. Replacing the tokens with 0 and parsing again
    distinguishes quoted from unquoted values. Only the rare messages with such values are reparsed.
    """
    zeroed = regexp_replace(text, "NaN|[+-]?(?:INF|Infinity)", "0")
    reparsed = _parse_json_strict(
        zeroed, StructType().add(name, DoubleType()), allowNonNumericNumbers="false"
    )
    is_null_or_finite = isnull(name) | (F.abs(name) < float("inf"))
    return when(is_null_or_finite | reparsed[name].isNotNull(), col(name))


def decode(
    messages: DataFrame,
    kind: EventKind,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    time_as_text: bool = False,
) -> DataFrame:
    """Deserialize each message into a typed row, with the message's ``keep`` columns first.

    If the value is not a JSON object, all fields are null. A type mismatch nulls only that field.
    Pass ``fields`` to parse only a subset of the declared schema.
    """
    schema = kind.schema_of(fields or kind.fields)
    text = col("value").cast("string")
    validated_cols = {
        f.name: _null_if_quoted(f.name, text)
        for f in schema
        if f.dataType == DoubleType()
    }
    if "timestamp" in schema.names:
        schema["timestamp"].dataType = StringType()
        if not time_as_text:
            validated_cols["timestamp"] = parse_wire_time(col("timestamp"))
    parsed = messages.select(
        *dict.fromkeys([*keep, "value"]),
        expand_struct_once(_parse_json_strict(text, schema)),
    )
    return parsed.withColumns(validated_cols).select(*keep, *schema.names)


def encode(events: DataFrame, kind: EventKind, prefix: str) -> DataFrame:
    """Serialize each event into an unkeyed message with a ``topic`` and a UTF-8 JSON ``value``.

    The topic is derived from the ``event`` field and is null for unknown event kinds.
    """
    double_cols = [
        field.name for field in kind.schema if field.dataType == DoubleType()
    ]
    text = to_json(struct(*kind.fields), _WRITE_OPTIONS)
    # Spark quotes NaN and infinite values, which consumers would treat as type mismatches.
    has_non_finite = reduce(or_, (F.abs(name) >= float("inf") for name in double_cols))
    unquoted = regexp_replace(
        text, f'("(?:{"|".join(double_cols)})":)"([^"]*)"', "$1$2"
    )
    topics = (when(col("event") == k.name, topic_name(prefix, k)) for k in KINDS)
    return events.select(
        coalesce(*topics).alias("topic"),
        when(has_non_finite, unquoted).otherwise(text).cast("binary").alias("value"),
    )
