"""Filter, enrich and combine decoded events in batch or streaming DataFrames."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from shoptrail.functions.clock import utc_midnight
from shoptrail.functions.money import EURO_RATE, Rate, convert_to_euros, order_total
from shoptrail.functions.nulls import all_not_null
from shoptrail.operators.geolocation import Locator
from shoptrail.schemas import KINDS, PURCHASE, EventKind

# The only response code that counts as success; other 2xx codes do not.
SUCCESS_CODE = 200


def is_success() -> Column:
    """Return whether the request succeeded. A null response code yields false, not null."""
    return col("response_code").eqNullSafe(SUCCESS_CODE)


def is_server_error() -> Column:
    return col("response_code").between(500, 599)


def filter_successful(events: DataFrame, *required: str) -> DataFrame:
    """Return the successful events whose ``required`` fields are all non-null."""
    return events.filter(
        (col("response_code") == SUCCESS_CODE) & all_not_null(*required)
    )


def filter_date_range(
    events: DataFrame, start_date: date | None, end_date: date | None = None
) -> DataFrame:
    """Filter events to an inclusive UTC date range. Pass ``None`` to leave a bound open."""
    if start_date:
        events = events.filter(col("timestamp") >= utc_midnight(start_date))
    if end_date:
        events = events.filter(
            col("timestamp") < utc_midnight(end_date + timedelta(days=1))
        )
    return events


def enrich_events(
    events: DataFrame, kind: EventKind, locator: Locator, rate: Rate = EURO_RATE
) -> DataFrame:
    """Return successful events with euro amounts and visitor location, without request fields.

    Purchases also get ``total_price``: converted goods plus converted shipping.
    """
    amounts = {name: convert_to_euros(name, rate) for name in kind.money_fields}
    if kind == PURCHASE:
        amounts["total_price"] = order_total(rate)
    return (
        locator.locate(filter_successful(events))
        .withColumns({name: amount.cast("double") for name, amount in amounts.items()})
        .drop(*kind.request_fields)
    )


def union_views_and_purchases(views: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union views and purchases, adding an ``is_purchase`` flag.

    Columns missing from either input are filled with nulls.
    """
    return views.withColumn("is_purchase", lit(False)).unionByName(
        purchases.withColumn("is_purchase", lit(True)), allowMissingColumns=True
    )


def union_by_kind(build: Callable[[EventKind], DataFrame]) -> DataFrame:
    """Call ``build`` for views and purchases and union the results, adding a ``kind`` column."""
    views, purchases = (
        build(kind).select(lit(kind.name).alias("kind"), "*") for kind in KINDS
    )
    return views.unionByName(purchases, allowMissingColumns=True)
