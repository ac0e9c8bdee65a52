import csv
import io
import random

from pyspark.sql.functions import col

from shoptrail.functions.text import split_csv_line, parse_number
from tests.shop import table
from tests.support import assert_rows_equal


def test_split_csv_line_round_trips_csv_writer_output(spark):
    rng = random.Random(3)
    records = [
        [
            "".join(rng.choices('a ,"\\é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(1_000)
    ]
    records.append(['long "field", ' * 50_000, "end"])
    csv.writer(buffer := io.StringIO()).writerows(records)
    df = table(spark, "line string", zip(buffer.getvalue().splitlines()))
    expected = [([field or None for field in record],) for record in records]
    assert_rows_equal(df.select(split_csv_line(col("line"))), expected)


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"19.95": 19.95, "20": 20.0, "-0.5": -0.5}
    invalid = dict.fromkeys(
        ["n/a", "12,95", "$9.9", " 1", "1\n", "1e3", "NaN", "1d", "", None]
    )
    df = table(spark, "text string", zip(valid | invalid))
    assert_rows_equal(
        df.select("text", parse_number(col("text"))), (valid | invalid).items()
    )
