"""Load geolocation data: validate IP ranges and flatten them into a lookup table."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.ip_ranges import merge_country_ranges
from shoptrail.operators.range_faults import find_invalid_ranges
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import read_table, save_table


class InvalidRangesError(ValueError):
    """Raised when a strict load finds invalid or overlapping IP ranges."""


def validate_ip_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write invalid or overlapping IP ranges to a reject table.

    If ``strict`` is set, raise ``InvalidRangesError`` when any range is rejected.
    """
    path = resolve_job_folder(spark, output, "rejected-ranges")
    rejects = save_table(
        find_invalid_ranges(read_table(spark, data_dir, "ip_ranges")), path
    )
    if strict and not rejects.isEmpty():
        raise InvalidRangesError(
            f"{rejects.count()} ranges are faulty; they are listed in {path}."
        )
    diagnostic_cols = [
        "problem",
        "overlapping_ranges",
        "first_other_id",
        "country_conflict",
    ]
    return rejects.select("range_id", *diagnostic_cols)


def flatten_ip_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the minimal set of non-overlapping ranges that preserves the IP-to-country mapping."""
    merged_ranges = merge_country_ranges(read_table(spark, data_dir, "ip_ranges"))
    return save_table(
        merged_ranges, resolve_job_folder(spark, output, "country-lookup")
    )
