"""Airport lookups by code and by position.

These joins use no broadcast hints. Spark broadcasts the airport table if its measured size is
below the threshold and uses a shuffle join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, struct, when

from skytally.functions.geo import (
    cartesian_km,
    great_circle_km,
    is_valid_position,
    position,
)
from skytally.operators.joins import lookup
from skytally.schemas import DESTINATION, ORIGIN

_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")


def get_airport_positions(airports: DataFrame) -> DataFrame:
    """Return the `iata` code and `position` of airports with valid coordinates."""
    return airports.filter(is_valid_position(position())).select(
        "iata", position().alias("position")
    )


def with_positions(
    df: DataFrame,
    airports: DataFrame,
    start_col: str = ORIGIN,
    end_col: str = DESTINATION,
) -> DataFrame:
    """Add `start_position` and `end_position` for two airport code columns; null if unknown."""
    positions = get_airport_positions(airports)
    df = lookup(df, positions.toDF(start_col, "start_position"), [start_col])
    return lookup(df, positions.toDF(end_col, "end_position"), [end_col])


def with_distance(
    df: DataFrame,
    airports: DataFrame,
    output_col: str,
    start_col: str = ORIGIN,
    end_col: str = DESTINATION,
) -> DataFrame:
    """Add the great-circle distance in km between two airport code columns as `output_col`.

    The distance is null unless both airports have valid coordinates.
    """
    return (
        with_positions(df, airports, start_col, end_col)
        .withColumn(
            output_col, great_circle_km(col("start_position"), col("end_position"))
        )
        .drop("start_position", "end_position")
    )


def with_nearest_airport(
    points: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    """Return the distinct `points` with the `iata` and `distance_km` of the nearest airport.

    Both are null if no airport is within `radius_km`; ties are broken by the smallest code. The
    spatial join uses a 3D grid with a cell size of twice the radius. Each airport is replicated to
    the cells its radius overlaps (at most eight), so a point is only compared with the airports in
    its own cell.
    """

    def to_cell_index(coordinate: Column) -> Column:
        return floor(coordinate / (2 * radius_km))

    sites = (
        get_airport_positions(airports)
        .groupBy("position")
        .agg(F.min("iata").alias("iata"))
    )
    for cell_col, coord in zip(_CELL_COLUMNS, cartesian_km(col("position"))):
        cell_range = sequence(
            to_cell_index(coord - radius_km), to_cell_index(coord + radius_km)
        )
        sites = sites.withColumn(cell_col, explode(cell_range))

    candidate = when(col("distance_km") <= radius_km, struct("distance_km", "iata"))
    return (
        points.withColumns(
            dict(zip(_CELL_COLUMNS, map(to_cell_index, cartesian_km(position()))))
        )
        .join(sites, list(_CELL_COLUMNS), "left")
        .withColumn("distance_km", great_circle_km(position(), col("position")))
        .groupBy(*points.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*points.columns, "nearest.iata", "nearest.distance_km")
    )
