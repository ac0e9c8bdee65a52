"""Event counts by country and category, and the reports derived from them.

Counts are partial: a key appears once per batch that contains it, so each report sums them first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

from shoptrail.functions.money import EURO_RATE, Rate, to_decimal
from shoptrail.functions.nulls import sum_or_zero
from shoptrail.operators.events import enrich_events
from shoptrail.operators.geolocation import Locator
from shoptrail.operators.messages import decode
from shoptrail.schemas import COUNT_KEYS, PURCHASE, VIEW, EventKind


def count_messages(
    messages: DataFrame, kind: EventKind, locator: Locator, rate: Rate = EURO_RATE
) -> DataFrame:
    """Decode and enrich raw messages, and count the successful ones by country and category.

    Values are decoded against the kind's declared schema. The parser skips fields that are not
    needed for enrichment or aggregation.
    """
    required_fields = ["product_category", *kind.money_fields, *kind.request_fields]
    enriched = enrich_events(
        decode(messages, kind, required_fields), kind, locator, rate
    )
    measures = {
        kind.count_column: count("*"),
        "revenue": sum_or_zero(to_decimal("total_amount")),
    }
    agg_exprs = (measures[m.name].cast(m.dataType).alias(m.name) for m in kind.measures)
    return enriched.groupBy(*COUNT_KEYS).agg(*agg_exprs)


def counts_by_kind() -> list[Column]:
    """Return the ``total_views`` and ``total_purchases`` aggregates, based on ``is_purchase``."""
    is_purchase = col("is_purchase")
    return [
        count_if(~is_purchase).alias(VIEW.count_column),
        count_if(is_purchase).alias(PURCHASE.count_column),
    ]


def sum_partial_counts(
    keys: Sequence[str], measures: Sequence[str], *partials: DataFrame
) -> DataFrame:
    """Sum each measure by key across all inputs, using 0 where a key has no value for it.

    Using a union instead of a join groups null keys together and needs only one shuffle.
    """
    combined = partials[0]
    for partial_df in partials[1:]:
        combined = combined.unionByName(partial_df, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in measures)
    )


def aggregate_traffic(
    keys: Sequence[str], *partials: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Sum ``total_views``, ``total_purchases`` and the measures in ``also`` over partial counts."""
    return sum_partial_counts(
        keys, [VIEW.count_column, PURCHASE.count_column, *also], *partials
    )


def compute_purchase_shares(
    purchase_counts: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Compute each country-category pair's percentage of country, category and total purchases."""
    purchases = col(PURCHASE.count_column)
    totals = sum_partial_counts(
        COUNT_KEYS, [PURCHASE.count_column, *also], purchase_counts
    )
    denominators = {
        "pct": F.sum(purchases).over(Window.partitionBy("country")),
        "pct_of_category": F.sum(purchases).over(
            Window.partitionBy("product_category")
        ),
        "pct_of_all": totals.agg(F.sum(purchases)).scalar(),
    }
    return totals.withColumns(
        {
            name: try_divide(100.0 * purchases, total)
            for name, total in denominators.items()
        }
    )
