"""Detect spelling variants that split one category across multiple report rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collate, first, regexp_replace, trim

from shoptrail.plans.counts.reports import report_traffic_by_category


def find_spelling_variants(traffic: DataFrame) -> DataFrame:
    """Find categories differing from a more common one only in case, whitespace or Unicode form."""
    name = col("product_category")
    normalized = collate(trim(regexp_replace(name, r"[\s\p{Z}]+", " ")), "UNICODE_CI")
    event_count = col("total_views") + col("total_purchases")
    canonical = first(name).over(
        Window.partitionBy(normalized).orderBy(event_count.desc(), name)
    )
    spellings = traffic.select(
        name, canonical.alias("usual_spelling"), "total_views", "total_purchases"
    )
    return spellings.filter(name != col("usual_spelling"))


def category_spellings(
    spark: SparkSession, data_dir: str, counts: str | None = None
) -> DataFrame:
    """List category name variants with their canonical spelling and misattributed counts."""
    return find_spelling_variants(report_traffic_by_category(spark, data_dir, counts))
