import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from shoptrail.functions.money import convert_to_euros, line_amount, order_total
from tests.shop import table
from tests.support import assert_rows_equal


@pytest.mark.parametrize("rate", ["0.92", "0.85", "1.234567"])
def test_conversion_matches_decimal_half_up_rounding(spark, rate):
    rng = random.Random(2)
    amounts = [Decimal(thousandths) / 1_000 for thousandths in range(-3_000, 3_000)]
    amounts += [
        Decimal(rng.randrange(10 ** rng.randint(3, 15))) / 100 for _ in range(3_000)
    ]
    df = table(spark, "amount double", [(float(amount),) for amount in amounts])
    expected = [
        (
            float(amount),
            float((amount * Decimal(rate)).quantize(Decimal("0.01"), ROUND_HALF_UP)),
        )
        for amount in amounts
    ]
    converted_df = df.select("amount", convert_to_euros("amount", rate).cast("double"))
    assert sorted(map(tuple, converted_df.collect())) == sorted(expected)


def test_null_and_non_finite_amounts_convert_to_null(spark):
    df = table(spark, "amount double", zip([None, math.nan, math.inf, -math.inf]))
    assert_rows_equal(df.select(convert_to_euros("amount")), [(None,)] * 4)


def test_conversion_handles_large_amounts_and_raises_on_overflow(spark):
    df = table(spark, "amount double", zip([1e18, -5e26]))
    assert_rows_equal(
        df.select(convert_to_euros("amount").cast("double")), [(9.2e17,), (-4.6e26,)]
    )
    with pytest.raises(SparkRuntimeException, match="amount is too large"):
        table(spark, "amount double", [(1e300,)]).select(
            convert_to_euros("amount")
        ).collect()


def test_order_total_multiplies_then_converts_then_sums(spark):
    orders = table(
        spark,
        "product_price double, quantity int, shipping_cost int",
        [(29.9, 3, 7), (19.99, 5, 0), (19.99, 1, None)],
    )
    totals = orders.withColumn("total_amount", line_amount()).select(
        order_total().cast("double")
    )
    assert_rows_equal(totals, [(88.96,), (91.95,), (None,)], tolerance=0)
