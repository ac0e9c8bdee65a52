"""Event archive checks: duplicates, geolocation gaps, invalid amounts and catalog mismatches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, substring_index, when

from shoptrail.functions.addresses import is_ipv4
from shoptrail.functions.money import (
    EURO_RATE,
    Rate,
    to_decimal,
    convert_to_euros,
    round_to_cents,
)
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.functions.structs import expand_struct_once
from shoptrail.operators.catalog import deduplicate_by_sku
from shoptrail.operators.counts import counts_by_kind
from shoptrail.operators.events import filter_successful
from shoptrail.operators.geolocation import Ipv4Locator
from shoptrail.plans.inputs import (
    read_archived_events,
    read_archived_purchases,
    read_archived_views,
    build_country_locator,
    product_catalog,
)
from shoptrail.schemas import PURCHASE, VIEW, EventKind
from shoptrail.sources.scratch import resolve_job_folder
from shoptrail.sources.tables import save_table


def deduplicate_events(events: DataFrame, kind: EventKind) -> DataFrame:
    """Deduplicate events, keeping the lowest ``event_id`` and the row count as ``copies``.

    Rows are duplicates if all ``kind.fields`` match. Nulls compare equal, as do NaNs.
    """
    return (
        events.groupBy(*kind.fields)
        .agg(F.min("event_id").alias("event_id"), count("*").alias("copies"))
        .select("event_id", *kind.fields, "copies")
    )


def dedupe_view_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated view archive and return each event's delivery count."""
    deduplicated = deduplicate_events(read_archived_views(spark, data_dir), VIEW)
    saved = save_table(deduplicated, resolve_job_folder(spark, output, "cleaned-views"))
    return saved.select("event_id", "copies")


def count_lookup_outcomes(views: DataFrame, locator: Ipv4Locator) -> DataFrame:
    """Count successful views by IP lookup outcome, breaking down unmapped IPs by /16 network."""
    ip = col("ip")
    successful_views = filter_successful(views)
    outcome = (
        when(ip.isNull() | (ip == ""), "missing")
        .when(col("found"), "located")
        .when(is_ipv4(ip), "unmapped")
        .otherwise("not_ipv4")
    )
    network = concat(substring_index(ip, ".", 2), lit(".0.0/16"))
    return (
        locator.match(successful_views.groupBy("ip").count())
        .withColumn("outcome", outcome)
        .groupBy(
            "outcome", when(col("outcome") == "unmapped", network).alias("network")
        )
        .agg(F.sum("count").alias("views"), count(ip).alias("addresses"))
        .withColumn(
            "pct", 100 * col("views") / successful_views.agg(count("*")).scalar()
        )
    )


def geolocation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why views resolve to the Unknown country: unusable IPs or unmapped networks."""
    return count_lookup_outcomes(
        read_archived_views(spark, data_dir), build_country_locator(spark, data_dir)
    )


def _issue_struct(issue: str, difference: Column | None = None) -> Column:
    amount = lit(difference).cast("double")
    return struct(lit(issue).alias("issue"), amount.alias("difference"))


def find_amount_issues(purchases: DataFrame, rate: Rate = EURO_RATE) -> DataFrame:
    """Return successful purchases with an amount ``issue``, and the ``difference`` if applicable.

    A mismatch means the total is not price times quantity. A rounding gap means the two differ
    only after the total and the price are converted to euros and rounded separately.
    """
    quantity = col("quantity")
    is_incomplete = quantity.isNull()
    for field in PURCHASE.money_fields:
        is_incomplete |= to_decimal(field).isNull()
    mismatch = round_to_cents(to_decimal("total_amount")) - round_to_cents(
        to_decimal("product_price") * quantity
    )
    rounding_gap = (
        convert_to_euros("total_amount", rate)
        - convert_to_euros("product_price", rate) * quantity
    )
    first_issue = (
        when(is_incomplete, _issue_struct("incomplete"))
        .when(
            (col("product_price") <= 0) | (quantity <= 0), _issue_struct("not_positive")
        )
        .when(mismatch != 0, _issue_struct("amount_mismatch", mismatch))
        .when(rounding_gap != 0, _issue_struct("rounding_gap", rounding_gap))
    )
    audited = filter_successful(purchases).select(
        "event_id", expand_struct_once(first_issue)
    )
    return audited.filter(col("issue").isNotNull())


def order_amount_audit(
    spark: SparkSession, data_dir: str, rate: Rate = EURO_RATE
) -> DataFrame:
    """List purchases with invalid or inconsistent amounts, or currency conversion rounding gaps."""
    return find_amount_issues(read_archived_purchases(spark, data_dir), rate)


def reconcile_with_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's traffic, ``status`` and count of views with a mismatched category."""
    traffic = (
        filter_successful(events, "product_id")
        .groupBy("product_id", "product_category")
        .agg(*counts_by_kind())
    )
    listings = deduplicate_by_sku(catalog).select(
        col("sku").alias("product_id"), "terms", lit(True).alias("listed")
    )
    mismatched_views = when(
        ~col("product_category").eqNullSafe(col("terms")), col("total_views")
    )
    products = (
        traffic.join(listings, "product_id", "full")
        .groupBy("product_id", "listed")
        .agg(
            sum_or_zero("total_views").alias("views"),
            sum_or_zero("total_purchases").alias("purchases"),
            sum_or_zero(mismatched_views).alias("misfiled"),
        )
    )
    status = (
        when(col("listed").isNull(), "not_in_catalog")
        .when(col("purchases") > 0, "sold")
        .when(col("views") > 0, "viewed_only")
        .otherwise("no_traffic")
    )
    mismatches = when(col("listed"), col("misfiled")).alias("category_mismatches")
    return products.select(
        "product_id", status.alias("status"), "views", "purchases", mismatches
    )


def catalog_reconciliation(
    spark: SparkSession, data_dir: str, catalog_file: str | None = None
) -> DataFrame:
    """Report unlisted, unviewed and unsold products, and category mismatches with the catalog."""
    catalog = product_catalog(spark, data_dir, catalog_file)
    return reconcile_with_catalog(read_archived_events(spark, data_dir), catalog)
