"""Monetary arithmetic. Input amounts are doubles; calculations use exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

# Euros per US dollar: the shop's fixed reporting rate, applied regardless of an event's currency.
EURO_RATE = Decimal("0.92")

Rate = Decimal | float | str


def to_decimal(col_name: str) -> Column:
    """Cast an amount to decimal, returning null if it is null, NaN or infinite.

    A finite amount with more than 27 integer digits fails the job, so that it is never silently
    excluded from a sum.
    """
    value = col(col_name)
    overflow_error = raise_error(
        concat(lit(f"{col_name} is too large to calculate with: "), value)
    )
    is_finite = F.abs(value.cast("double")) < float("inf")
    return when(is_finite, coalesce(value.try_cast("decimal(35,8)"), overflow_error))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal amount to two places, with ties rounded away from zero."""
    return F.round(amount, 2)


def convert_to_euros(col_name: str, rate: Rate = EURO_RATE) -> Column:
    """Convert an amount to euros at ``rate``, rounded to the cent."""
    return round_to_cents(to_decimal(col_name) * lit(Decimal(str(rate))))


def order_total(rate: Rate = EURO_RATE) -> Column:
    """Sum goods and shipping, each converted to euros first; null unless both are finite."""
    return convert_to_euros("total_amount", rate) + convert_to_euros(
        "shipping_cost", rate
    )


def line_amount() -> Column:
    """Return price times quantity as an unrounded double in the source currency."""
    return col("product_price") * col("quantity")


def is_finite_positive(col_name: str) -> Column:
    """Check that a double is finite and positive. NaN fails, as Spark orders it above infinity."""
    return (col(col_name) > 0) & (col(col_name) < float("inf"))
