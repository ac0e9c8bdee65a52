"""Detect traffic that distorts the reports: crawlers, proxies, spikes and drops."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    map_from_entries,
    median,
    pmod,
    struct,
    timestamp_seconds,
    try_element_at,
)

from shoptrail.functions.clock import HOUR, MINUTE, time_bucket_index, seconds_between
from shoptrail.functions.coordinates import haversine_km
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.events import is_success, filter_successful
from shoptrail.operators.geolocation import Ipv4Locator, Locator
from shoptrail.operators.lookups import Lookup
from shoptrail.operators.ordering import order_within_keys, last_of
from shoptrail.operators.time_joins import count_in_lookback_window
from shoptrail.plans.inputs import (
    read_archived_views,
    build_country_locator,
    build_position_locator,
)
from shoptrail.sources.scratch import materialize

CRAWLER_REQUESTS_PER_MINUTE = 30
MIN_JUMP_KM = 500
MAX_TRAVEL_KM_PER_HOUR = 1_000
ANOMALY_MAD_THRESHOLD = 5

_JUST_UNDER_A_MINUTE = timedelta(minutes=1, microseconds=-1)
_HOURS_PER_WEEK = 7 * 24


def find_high_rate_ips(
    views: DataFrame, min_requests: int = CRAWLER_REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return IPs with at least ``min_requests`` requests, including failures, in any 60 seconds.

    A 60-second window overlaps at most two minute buckets, so one of them holds at least half its
    requests. This cheap prefilter leaves few candidate IPs, and only their requests are sorted.
    """
    requests = views.filter(all_not_null("ip", "timestamp"))
    minute_counts = requests.groupBy(
        "ip", time_bucket_index("timestamp", MINUTE)
    ).count()
    candidate_ips = (
        minute_counts.filter(2 * col("count") >= min_requests).select("ip").distinct()
    )
    request_counts = materialize(
        Lookup(candidate_ips, "suspects")
        .onto(requests, "ip", "semi")
        .groupBy("ip", "timestamp", "user_id")
        .agg(count("*").alias("weight"), count_if(is_success()).alias("counted_views")),
        "request-instants",
    )
    return (
        count_in_lookback_window(
            request_counts,
            request_counts,
            ["ip"],
            _JUST_UNDER_A_MINUTE,
            tiebreak=["user_id"],
        )
        .groupBy("ip")
        .agg(
            F.max("matches").alias("peak_requests"),
            F.sum("weight").alias("requests"),
            F.sum("counted_views").alias("counted_views"),
            count_distinct("user_id").alias("visitors"),
        )
        .filter(col("peak_requests") >= min_requests)
    )


def crawler_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely crawler IPs by request rate and count the views they contribute."""
    return find_high_rate_ips(read_archived_views(spark, data_dir))


def detect_impossible_travel(views: DataFrame, locator: Ipv4Locator) -> DataFrame:
    """Return views too far from the visitor's previous geolocated view for the elapsed time."""
    located_views = (
        locator.match(filter_successful(views, "user_id", "timestamp"))
        .filter(col("position").isNotNull())
        .select("user_id", "timestamp", "event_id", "position")
    )
    distance = col("distance_km")
    seconds = col("seconds")
    return (
        order_within_keys(located_views, ["user_id"], ["timestamp", "event_id"])
        .look_back(previous=last_of(struct("event_id", "timestamp", "position")))
        .rows()
        # Most visitors do not move, so skip the haversine calculation for unchanged positions.
        .filter(col("previous.position") != col("position"))
        .select(
            "event_id",
            col("previous.event_id").alias("previous_event_id"),
            "user_id",
            haversine_km(col("previous.position"), col("position")).alias(
                "distance_km"
            ),
            seconds_between("previous.timestamp", "timestamp").alias("seconds"),
        )
        .filter(
            (distance > MIN_JUMP_KM)
            & (distance * HOUR > MAX_TRAVEL_KM_PER_HOUR * seconds)
        )
    )


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visitors whose location changes impossibly fast, which suggests proxy use."""
    return detect_impossible_travel(
        read_archived_views(spark, data_dir), build_position_locator(spark, data_dir)
    )


def _fill_missing_hours(hourly_counts: DataFrame) -> DataFrame:
    """Zero-fill each country's counts for hours in which only other countries had views.

    A ``slot`` (hour of the week) in which a country never has views is skipped, since all-zero
    counts cannot contain an outlier. A slot has one hour per week in the archive, which bounds the
    size of the collected arrays.
    """
    active_hours = hourly_counts.groupBy("slot").agg(collect_set("hour").alias("hours"))
    views_by_hour = map_from_entries(collect_list(struct("hour", "views")))
    views = coalesce(try_element_at("views_at", col("hour")), lit(0))
    return (
        hourly_counts.groupBy("country", "slot")
        .agg(views_by_hour.alias("views_at"))
        .join(active_hours, "slot")
        .withColumn("hour", explode("hours"))
        .select("country", "slot", "hour", views.alias("views"))
    )


def detect_hourly_anomalies(views: DataFrame, locator: Locator) -> DataFrame:
    """Return hours in which a country's view count is an outlier for that hour of the week.

    Distance from the median is measured in median absolute deviations (MAD), which the outliers
    themselves do not inflate.
    """
    hourly_counts = (
        locator.locate(filter_successful(views, "timestamp"))
        .groupBy("country", time_bucket_index("timestamp", HOUR).alias("hour"))
        .agg(count("*").alias("views"))
        .withColumn("slot", pmod("hour", lit(_HOURS_PER_WEEK)))
    )
    slot_window = Window.partitionBy("slot", "country")
    deviation = F.abs(col("views") - col("expected"))
    hour_start = timestamp_seconds(col("hour") * HOUR)
    return (
        _fill_missing_hours(materialize(hourly_counts, "hourly-views"))
        .withColumn("expected", median("views").over(slot_window))
        .withColumn("spread", median(deviation).over(slot_window))
        .filter(deviation > ANOMALY_MAD_THRESHOLD * greatest("spread", lit(1)))
        .select(
            "country", hour_start.alias("hour_start"), "views", "expected", "spread"
        )
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a country's views spiked or dropped."""
    return detect_hourly_anomalies(
        read_archived_views(spark, data_dir), build_country_locator(spark, data_dir)
    )
