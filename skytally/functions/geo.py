"""Spherical Earth geometry. A position is a struct of latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    isnotnull,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0


def position() -> Column:
    """Build a position struct from the `latitude` and `longitude` columns."""
    return struct("latitude", "longitude")


def is_valid_position(point: Column) -> Column:
    """Return a predicate for latitude in [-90, 90] and longitude in [-180, 180].

    Null and NaN coordinates do not match; (0, 0) is valid.
    """
    return point["latitude"].between(-90, 90) & point["longitude"].between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions, or null if either is null."""
    start_latitude = radians(start["latitude"])
    end_latitude = radians(end["latitude"])
    latitude_term = F.pow(sin((end_latitude - start_latitude) / 2), 2)
    longitude_term = F.pow(sin(radians(end["longitude"] - start["longitude"]) / 2), 2)
    haversine = latitude_term + cos(start_latitude) * cos(end_latitude) * longitude_term
    # Clamp the term: floating-point error can push it just above 1 for antipodal points.
    angle = 2 * asin(sqrt(least(haversine, lit(1.0))))
    return when(isnotnull(start) & isnotnull(end), angle * EARTH_RADIUS_KM)


def cartesian_km(point: Column) -> tuple[Column, Column, Column]:
    """Return Earth-centred coordinates, which are continuous at the antimeridian and the poles."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    axis_distance = cos(latitude) * EARTH_RADIUS_KM
    return (
        axis_distance * cos(longitude),
        axis_distance * sin(longitude),
        sin(latitude) * EARTH_RADIUS_KM,
    )
