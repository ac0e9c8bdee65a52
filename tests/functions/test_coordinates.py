import math

from pyspark.sql.functions import col

from shoptrail.functions.coordinates import EARTH_RADIUS_KM, haversine_km, position
from tests.shop import table
from tests.support import assert_rows_equal


def test_position_parses_only_in_range_decimal_pairs(spark):
    valid = {"-0.5,180": (-0.5, 180.0), "90,0": (90.0, 0.0)}
    invalid = dict.fromkeys(
        ["90.1,0", "0,-181", "1, 2", "1", "1,2,3", "1e1,2", "n/a", "", None]
    )
    df = table(spark, "loc string", zip(valid | invalid))
    assert_rows_equal(df.select("loc", position(col("loc"))), (valid | invalid).items())


def test_haversine_handles_antimeridian_and_antipodes(spark):
    pairs = [("0,179.5", "0,-179.5"), ("10.1,20", "-10.1,-160"), ("5,5", "5,5")]
    km = haversine_km(position(col("here")), position(col("there")))
    expected = [(math.radians(degrees) * EARTH_RADIUS_KM,) for degrees in (1, 180, 0)]
    assert_rows_equal(
        table(spark, "here string, there string", pairs).select(km), expected, 1e-7
    )
