"""Clean and filter DataFrames that use the flight schema."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, greatest, isnotnull, least, lit

from skytally.functions.clock import utc_text
from skytally.functions.text import (
    SENTINEL,
    MISSING_TEXT_VALUES,
    decimal_text,
    is_present,
    parse_plain_decimal,
    normalise_text,
)
from skytally.schemas import (
    AIRLINE,
    DESTINATION,
    DESTINATION_CONTINENT,
    DISTANCE,
    FLIGHT_COLUMNS,
    ORIGIN,
    ORIGIN_CONTINENT,
)


def _get_string_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the given string columns is null, empty or the sentinel."""
    for name in columns:
        df = df.filter(is_present(name))
    return df


def missing_to_null(
    df: DataFrame, columns: Sequence[str] = FLIGHT_COLUMNS
) -> DataFrame:
    """Replace empty strings and exact sentinel matches with null in the given string columns."""
    existing_cols = [name for name in df.columns if name in columns]
    return df.replace(list(MISSING_TEXT_VALUES), None, existing_cols)


def has_sentinel(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return whether any of the given string columns equals the sentinel. Never null."""
    checks = [
        equal_null(name, lit(SENTINEL))
        for name in _get_string_columns(df)
        if name in columns
    ]
    return reduce(or_, checks, lit(False))


def trim_text(df: DataFrame) -> DataFrame:
    """Normalise every string column to the format used by the flight store."""
    return df.withColumns(
        {name: normalise_text(name) for name in _get_string_columns(df)}
    )


def cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to strings, with numbers as plain decimals and timestamps in UTC."""
    formatters = {"double": decimal_text, "timestamp": utc_text}
    return df.withColumns(
        {
            name: (
                formatters[dtype](col(name))
                if dtype in formatters
                else col(name).cast("string")
            )
            for name, dtype in df.dtypes
            if name in columns and dtype != "string"
        }
    )


def clean_flights(flights: DataFrame, *required_cols: str) -> DataFrame:
    """Replace missing values in stored flights with null and parse the distance as a number.

    Rows missing a value in any of `required_cols` are dropped. The input distance may be a string,
    as in the flight store, or numeric, as in the compacted history.
    """
    flights = drop_missing(
        flights, *(name for name in required_cols if name != DISTANCE)
    )
    flights = missing_to_null(flights)
    if DISTANCE in _get_string_columns(flights):
        flights = flights.withColumn(DISTANCE, parse_plain_decimal(DISTANCE))
    return flights.filter(isnotnull(DISTANCE)) if DISTANCE in required_cols else flights


def filter_with_airline(flights: DataFrame) -> DataFrame:
    """Return cleaned flights that have both an airline code and an airline name."""
    return clean_flights(flights, AIRLINE, "airline_name")


def is_regional() -> Column:
    """Return whether a cleaned flight stays within one continent; null if either is unknown."""
    return col(ORIGIN_CONTINENT) == col(DESTINATION_CONTINENT)


def regional(cleaned_flights: DataFrame) -> DataFrame:
    """Filter cleaned flights to those within one continent and add it as `continent`."""
    return cleaned_flights.filter(is_regional()).withColumn(
        "continent", col(ORIGIN_CONTINENT)
    )


def get_flight_legs(flights: DataFrame, *required_cols: str) -> DataFrame:
    """Return cleaned flights that have an id and connect two different airports.

    `airport_a` and `airport_b` hold the two codes in ascending order, regardless of direction.
    """
    return (
        clean_flights(flights, "id", ORIGIN, DESTINATION, *required_cols)
        .filter(col(ORIGIN) != col(DESTINATION))
        .withColumn("airport_a", least(ORIGIN, DESTINATION))
        .withColumn("airport_b", greatest(ORIGIN, DESTINATION))
    )
