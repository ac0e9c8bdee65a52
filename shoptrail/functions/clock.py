"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket_index(timestamp, HOUR) * HOUR)


def utc_week(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in seconds, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` as elapsed time, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + duration // timedelta(microseconds=1)
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on ``day``.

    A timestamp bound is pushed down to the file scan, unlike a filter on a derived date.
    """
    return datetime(day.year, day.month, day.day, tzinfo=UTC)
