"""Geographic coordinates parsed from ``latitude,longitude`` strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    radians,
    sin,
    sqrt,
    struct,
    substring_index,
    when,
)

from shoptrail.functions.text import DECIMAL_PATTERN

EARTH_RADIUS_KM = 6371.0


def position(loc: Column) -> Column:
    """Parse into a ``lat``/``lon`` struct; null unless both are plain decimals within range."""
    lat = substring_index(loc, ",", 1).try_cast("double")
    lon = substring_index(loc, ",", -1).try_cast("double")
    is_well_formed = loc.rlike(rf"\A{DECIMAL_PATTERN},{DECIMAL_PATTERN}\z")
    is_in_range = (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return when(
        is_well_formed & is_in_range, struct(lat.alias("lat"), lon.alias("lon"))
    )


def haversine_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions, in kilometres."""
    lat_term = sin(radians(end["lat"] - start["lat"]) / 2) ** 2
    lon_term = sin(radians(end["lon"] - start["lon"]) / 2) ** 2
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
