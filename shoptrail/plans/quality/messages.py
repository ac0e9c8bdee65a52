"""Quality checks on raw topic messages: rejections, schema drift and arrival delays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    map_entries,
    regexp_replace,
    shiftright,
    struct,
    when,
)

from shoptrail.functions.clock import HOUR, MINUTE, seconds_between, utc_date, utc_hour
from shoptrail.operators.events import union_by_kind, is_success, filter_successful
from shoptrail.operators.messages import decode, parse_json_object
from shoptrail.schemas import MESSAGE_KEYS, EventKind
from shoptrail.sources.scratch import resolve_job_folder, materialize
from shoptrail.sources.tables import append_new_rows, read_messages

LATE_AFTER_SECONDS = 10 * MINUTE

WATERMARK_DELAYS_MINUTES = (0, 1, 10, 60, 120, 360, 1_440, 5_760)

# Each topic partition is sorted in buckets of 32,768 offsets.
OFFSET_BUCKET_BITS = 15

# Keeping only the capture groups reduces a message to its shape: string values are emptied and
# numbers truncated. Every string is fully consumed, so no match starts inside one.
_JSON_SHAPE_PATTERN = r"""(?x)
    ( " (?: [^"\\]++ | \\. )*+ " )
    (?: ( \s*+ : \s*+ )
        (?: (") (?: [^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u\p{XDigit}{4} )*+ (")
          | ( -?[1-9] ) \d*+ (?: ( \.\d ) \d*+ )?
    ) )?
"""


def rejected_messages(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Return messages excluded from the counts, with the rejection ``reason`` and raw ``value``."""
    value = col("value")
    response_code = col("response_code")
    reason = (
        when(value.isNull() | (length(value) == 0), "empty")
        .when(parse_json_object(value.cast("string")).isNull(), "malformed")
        .when(response_code.isNull(), "no_code")
        .otherwise("failed_request")
    )
    return (
        decode(messages, kind, ["response_code"], keep=[*MESSAGE_KEYS, "value"])
        .filter(~is_success())
        .select(*MESSAGE_KEYS, reason.alias("reason"), response_code, value)
        .withColumn(
            "response_code", when(col("reason") == "failed_request", response_code)
        )
    )


def quarantine_rejected_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine messages that the streaming counts silently drop, with the rejection reason.

    The stored table also includes the raw payload. Reruns append only new messages.
    """
    rejected = union_by_kind(
        lambda kind: rejected_messages(read_messages(spark, data_dir, kind), kind)
    )
    path = resolve_job_folder(spark, output, "rejected-messages")
    return append_new_rows(rejected, path, ["kind", *MESSAGE_KEYS]).drop("value")


def _json_type(text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(text == "", "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("number")
    )


def _deduplicate_json_keys(entries: Column) -> Column:
    """Keep the last entry for each key. Duplicates are rare, so skip the scan if there are none."""
    keys, size = entries["key"], F.size(entries)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size), entry["key"])

    has_unique_keys = F.size(array_distinct(keys)) == size
    return when(has_unique_keys, entries).otherwise(
        F.filter(entries, is_last_occurrence)
    )


def profile_json_fields(messages: DataFrame, kind: EventKind) -> DataFrame:
    """Count well-formed messages by top-level ``field`` and ``json_type``.

    There are few distinct shapes, so messages are grouped by shape and only the shapes are parsed.
    """
    shape = regexp_replace(
        col("value").cast("string"), _JSON_SHAPE_PATTERN, "$1$2$3$4$5$6"
    )
    return (
        messages.groupBy(shape.alias("shape"))
        .count()
        .withColumn("members", map_entries(parse_json_object(col("shape"))))
        # inline_outer stops Spark from inferring a null filter that would parse every message.
        .select("count", inline_outer(_deduplicate_json_keys(col("members"))))
        .filter(col("key").isNotNull())
        .groupBy(col("key").alias("field"), _json_type(col("value")).alias("json_type"))
        .agg(F.sum("count").alias("messages"))
        .withColumn("declared", col("field").isin(*kind.fields))
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types seen on each topic, and whether each field is in the schema."""
    return union_by_kind(
        lambda kind: profile_json_fields(read_messages(spark, data_dir, kind), kind)
    )


def _max_preceding_timestamp(partition_keys: list[str], order_col: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("timestamp").over(preceding_window)


def compute_delay_profile(message_times: DataFrame) -> DataFrame:
    """Count null-timestamp, late, early and out-of-order messages per ``kind`` and received date.

    A message is out of order if a lower offset in its partition has a later timestamp. Topics have
    few partitions, so each is split into offset buckets for parallelism. A bucket needs only the
    maximum timestamp of the preceding buckets.
    """
    partition_keys = ["kind", "partition_id"]
    bucket_keys = ["kind", "partition_id", "stretch"]
    delay = seconds_between("timestamp", "received_at")
    timestamp = col("timestamp")
    message_times = message_times.withColumn(
        "stretch", shiftright("msg_offset", OFFSET_BUCKET_BITS)
    )
    preceding_bucket_max = (
        message_times.groupBy(*bucket_keys)
        .agg(F.max(timestamp).alias("timestamp"))
        .select(
            *bucket_keys,
            _max_preceding_timestamp(partition_keys, "stretch").alias("inherited"),
        )
    )
    return (
        message_times.join(preceding_bucket_max, bucket_keys)
        .withColumn(
            "newest",
            greatest("inherited", _max_preceding_timestamp(bucket_keys, "msg_offset")),
        )
        .groupBy("kind", utc_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("messages"),
            count_if(timestamp.isNull()).alias("untimed"),
            count_if(delay > LATE_AFTER_SECONDS).alias("late"),
            count_if(delay < 0).alias("early"),
            count_if(timestamp < col("newest")).alias("out_of_order"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def message_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily statistics on late and out-of-order message arrivals at the broker."""
    metadata_cols = [*MESSAGE_KEYS, "received_at"]
    message_times = union_by_kind(
        lambda kind: decode(
            read_messages(spark, data_dir, kind), kind, ["timestamp"], metadata_cols
        )
    )
    return compute_delay_profile(materialize(message_times, "message-times"))


def count_late_events_by_delay(
    messages: DataFrame,
    kind: EventKind,
    delays_minutes: Sequence[int] = WATERMARK_DELAYS_MINUTES,
) -> DataFrame:
    """For each delay, count successful events received over that long after their hour ends."""
    events = decode(
        messages, kind, ["timestamp", "response_code"], keep=["received_at"]
    )
    lateness = seconds_between(utc_hour("timestamp"), "received_at") - HOUR
    late_counts = (
        struct(lit(delay), count_if(lateness > delay * MINUTE))
        for delay in delays_minutes
    )
    return (
        filter_successful(events, "timestamp")
        .agg(count("*").alias("messages"), array(*late_counts).alias("outcomes"))
        .filter(col("messages") > 0)
        .select(inline("outcomes").alias("wait_minutes", "missed"), "messages")
        .withColumn("missed_pct", 100 * col("missed") / col("messages"))
    )


def waiting_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events hourly counts would miss at each watermark delay, to help tune it."""
    return union_by_kind(
        lambda kind: count_late_events_by_delay(
            read_messages(spark, data_dir, kind), kind
        )
    )
