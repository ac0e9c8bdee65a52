"""The three traffic reports, aggregated from partial counts.

Reports read the streaming counts under ``counts`` if set, otherwise the counts stored in
``data_dir``. Grouping keys are matched exactly; ``Unknown`` and null are treated as regular groups.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.counts import compute_purchase_shares, aggregate_traffic
from shoptrail.plans.inputs import partial_counts
from shoptrail.schemas import KINDS, PURCHASE


def report_traffic_by_country(
    spark: SparkSession, data_dir: str, counts: str | None = None
) -> DataFrame:
    """Report views and purchases by country, including countries that have only one of the two."""
    partials = (partial_counts(spark, data_dir, kind, counts) for kind in KINDS)
    return aggregate_traffic(["country"], *partials)


def report_purchase_share(
    spark: SparkSession, data_dir: str, counts: str | None = None
) -> DataFrame:
    """Report purchases by country and category as a percentage of each subtotal and the total."""
    return compute_purchase_shares(partial_counts(spark, data_dir, PURCHASE, counts))


def report_traffic_by_category(
    spark: SparkSession, data_dir: str, counts: str | None = None
) -> DataFrame:
    """Report views and purchases by product category."""
    partials = (partial_counts(spark, data_dir, kind, counts) for kind in KINDS)
    return aggregate_traffic(["product_category"], *partials)
