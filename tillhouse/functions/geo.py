"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.sql import quoted

EARTH_RADIUS_KM = 6371


def valid_point(latitude: str, longitude: str) -> Column:
    """Return a struct of `lat` and `long` in degrees, or null if either is null or out of range."""
    lat, long = quoted(latitude), quoted(longitude)
    return F.expr(f"""CASE WHEN abs({lat}) <= 90 AND abs({long}) <= 180
        THEN struct({lat} AS lat, {long} AS long) END""")


def distance_km(start: str, end: str) -> Column:
    """Return the great-circle distance between two points, using the haversine formula."""
    a, b = quoted(start), quoted(end)
    haversine = f"""pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
        * pow(sin(radians({b}.long - {a}.long) / 2), 2)"""
    return F.expr(f"""CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL
        THEN {2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1))) END""")
