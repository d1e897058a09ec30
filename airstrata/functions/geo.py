"""Geospatial helpers that use 3D Cartesian coordinates to avoid edge cases at the poles and antimeridian."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, radians, sin

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are in range; null and NaN do not pass."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def to_cartesian(lat: Column, lon: Column) -> list[Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` columns in kilometres."""
    lat, lon = radians(lat), radians(lon)
    return [
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat)).alias("z"),
    ]


def chord_km(great_circle_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(great_circle_km / (2 * EARTH_RADIUS_KM))
