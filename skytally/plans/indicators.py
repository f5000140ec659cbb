"""The five flight indicators.

Each is computed per snapshot from cleaned flights, so the same code serves the latest snapshot,
backfills and incremental refreshes. A flight is active if it appears in a snapshot. Unknown
airlines and manufacturers form their own group. Ties are broken in ascending string order, nulls
last, so results are deterministic regardless of row order.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, nullif, stack, when
from pyspark.sql.types import StructType

from skytally.functions.aggregates import flights_number, mean_to_two_decimals
from skytally.functions.text import extract_manufacturer
from skytally.operators.cleaning import (
    clean_flights,
    is_regional,
    regional,
    filter_with_airline,
)
from skytally.operators.ranking import build_descending_order, top_row_per_group
from skytally.schemas import (
    AIRLINE,
    DISTANCE,
    DOUBLE,
    LONG,
    ORIGIN_CONTINENT,
    SNAPSHOT_COLUMNS,
    STRING,
    build_snapshot_schema,
    string_columns,
)
from skytally.sources.landed import read_newest_flights
from skytally.sources.scratch import materialize
from skytally.sources.tables import SnapshotTable
from skytally.sources.versioned import current_folder

# Columns that describe the longest flight, in tie-breaking order.
_FLIGHT_DESCRIPTION_COLUMNS = (
    "id",
    "aircraft_model",
    "airline_name",
    "origin_airport_name",
    "destination_airport_name",
)


def _top_by_flight_count(
    flights: DataFrame, partition_keys: Sequence[str], candidate_keys: Sequence[str]
) -> DataFrame:
    counts = flights.groupBy(*partition_keys, *candidate_keys).agg(flights_number())
    return top_row_per_group(
        counts,
        partition_keys,
        build_descending_order("flights_number", *candidate_keys),
    )


def busiest_airline(flights: DataFrame) -> DataFrame:
    """Return the airline (code and name pair) with the most flights per snapshot."""
    return _top_by_flight_count(flights, SNAPSHOT_COLUMNS, [AIRLINE, "airline_name"])


def busiest_regional_airlines(flights: DataFrame) -> DataFrame:
    """Return the airline with the most intracontinental flights per snapshot and continent."""
    return _top_by_flight_count(
        regional(flights), [*SNAPSHOT_COLUMNS, "continent"], [AIRLINE, "airline_name"]
    )


def farthest_flight(flights: DataFrame) -> DataFrame:
    """Return the flight with the greatest airport-to-airport distance per snapshot."""
    candidates = flights.select(
        *SNAPSHOT_COLUMNS, *_FLIGHT_DESCRIPTION_COLUMNS, DISTANCE
    )
    return top_row_per_group(
        candidates,
        SNAPSHOT_COLUMNS,
        build_descending_order(DISTANCE, *_FLIGHT_DESCRIPTION_COLUMNS),
    )


def mean_regional_distances(flights: DataFrame) -> DataFrame:
    """Return the mean distance over all intracontinental rows per snapshot and continent."""
    mean = mean_to_two_decimals(DISTANCE).alias("average_flight_length_km")
    return regional(flights).groupBy(*SNAPSHOT_COLUMNS, "continent").agg(mean)


def busiest_manufacturer(flights: DataFrame) -> DataFrame:
    """Return the aircraft manufacturer with the most flights per snapshot."""
    with_manufacturer = flights.withColumn(
        "aircraft_manufacturer", extract_manufacturer("aircraft_model")
    )
    return _top_by_flight_count(
        with_manufacturer, SNAPSHOT_COLUMNS, ["aircraft_manufacturer"]
    )


@dataclass(frozen=True)
class Indicator:
    """Defines how an indicator is computed and stored.

    `reading` maps the common readings columns (`continent`, `label`, `airline_name` and `value`)
    to the indicator's own columns, so that all indicators can be unioned into one table.
    """

    compute: Callable[[DataFrame], DataFrame]
    schema: StructType
    reading: Mapping[str, str]


_AIRLINE_COLUMNS = {AIRLINE: STRING, "airline_name": STRING, "flights_number": LONG}
_AIRLINE_READING = {
    "label": AIRLINE,
    "airline_name": "airline_name",
    "value": "flights_number",
}

# The keys are also used as the indicators' folder and SQL view names.
INDICATORS = {
    "airline_with_most_flights": Indicator(
        busiest_airline,
        build_snapshot_schema(**_AIRLINE_COLUMNS),
        _AIRLINE_READING,
    ),
    "airline_with_most_active_regional_flights_by_continent": Indicator(
        busiest_regional_airlines,
        build_snapshot_schema(continent=STRING, **_AIRLINE_COLUMNS),
        {"continent": "continent", **_AIRLINE_READING},
    ),
    "longest_flight": Indicator(
        farthest_flight,
        build_snapshot_schema(
            **string_columns(_FLIGHT_DESCRIPTION_COLUMNS), **{DISTANCE: DOUBLE}
        ),
        {"label": "id", "value": DISTANCE},
    ),
    "average_flight_length_by_continent": Indicator(
        mean_regional_distances,
        build_snapshot_schema(continent=STRING, average_flight_length_km=DOUBLE),
        {"continent": "continent", "value": "average_flight_length_km"},
    ),
    "aircraft_manufacturer_with_most_active_flights": Indicator(
        busiest_manufacturer,
        build_snapshot_schema(aircraft_manufacturer=STRING, flights_number=LONG),
        {"label": "aircraft_manufacturer", "value": "flights_number"},
    ),
}
# The indicators that count flights. The others reduce their rows before the shuffle.
COUNT_INDICATORS = [
    name for name in INDICATORS if "flights_number" in INDICATORS[name].schema.names
]


def get_indicator_table(spark: SparkSession, folder: str, name: str) -> SnapshotTable:
    """Return the named indicator's current CSV table under `folder`, reflecting the latest purge."""
    path = current_folder(spark, f"{folder}/{name}")
    return SnapshotTable(
        spark, path, INDICATORS[name].schema, "csv", one_file_per_partition=True
    )


def compute_indicators(
    flights: DataFrame, skip: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Compute the indicators for every snapshot in the stored `flights`, keyed by name."""
    cleaned = clean_flights(flights)
    return {
        name: indicator.compute(cleaned).select(*indicator.schema.names)
        for name, indicator in INDICATORS.items()
        if name not in skip
    }


def _compute_count_leaders(
    cleaned: DataFrame, indicator_columns: Sequence[Sequence[str]]
) -> DataFrame:
    """Find each indicator's top rows by flight count, grouping by the dimensions in its columns.

    Every shuffled row carries `indicator`, so it is an index rather than a name to keep rows small.
    """
    dimensions = {
        "continent": when(is_regional(), col(ORIGIN_CONTINENT)),
        AIRLINE: col(AIRLINE),
        "airline_name": col("airline_name"),
        "aircraft_manufacturer": extract_manufacturer("aircraft_model"),
    }
    stack_args = []
    for index, columns in enumerate(indicator_columns):
        is_eligible = is_regional() if "continent" in columns else lit(True)
        stack_args.append(when(is_eligible, index))
        stack_args += [
            when(lit(dimension in columns), value)
            for dimension, value in dimensions.items()
        ]
    stacked = stack(lit(len(indicator_columns)), *stack_args).alias(
        "indicator", *dimensions
    )
    candidates = cleaned.select(*SNAPSHOT_COLUMNS, "id", stacked).filter(
        isnotnull("indicator")
    )
    continent, *candidate_keys = dimensions
    return _top_by_flight_count(
        candidates, [*SNAPSHOT_COLUMNS, "indicator", continent], candidate_keys
    )


def compute_counts(flights: DataFrame) -> dict[str, DataFrame]:
    """Eagerly compute the `COUNT_INDICATORS` with one shared scan and aggregation."""
    indicator_columns = [INDICATORS[name].schema.names for name in COUNT_INDICATORS]
    leaders = materialize(
        _compute_count_leaders(clean_flights(flights), indicator_columns)
    )
    return {
        name: leaders.filter(col("indicator") == index).select(
            *indicator_columns[index]
        )
        for index, name in enumerate(COUNT_INDICATORS)
    }


def compute_indicators_batched(flights: DataFrame) -> dict[str, DataFrame]:
    """Like `compute_indicators`, but with fewer scans, for callers that need all five indicators."""
    return compute_indicators(flights, skip=COUNT_INDICATORS) | compute_counts(flights)


def _to_readings(name: str, df: DataFrame) -> DataFrame:
    mapped_columns = {
        target: col(source) for target, source in INDICATORS[name].reading.items()
    }
    null_string = lit(None).cast("string")
    return df.select(
        *SNAPSHOT_COLUMNS,
        lit(name),
        mapped_columns.get("continent", null_string),
        nullif(mapped_columns.get("label", null_string), lit("")),
        mapped_columns.get("airline_name", null_string),
        mapped_columns["value"].cast("double"),
    ).toDF(
        *SNAPSHOT_COLUMNS, "indicator", "continent", "label", "airline_name", "value"
    )


def union_as_readings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union indicator tables into one labelled value per snapshot, indicator and continent."""
    if not tables:
        raise ValueError("There is no indicator to show")
    return reduce(
        DataFrame.union, (_to_readings(name, df) for name, df in tables.items())
    )


def _compute_on_latest_snapshot(
    spark: SparkSession, data_dir: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return compute(clean_flights(read_newest_flights(spark, data_dir))).drop(
        *SNAPSHOT_COLUMNS
    )


def airline_with_most_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most flights in the latest snapshot."""
    return _compute_on_latest_snapshot(spark, data_dir, busiest_airline)


def airline_with_most_active_regional_flights_by_continent(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the airline with the most regional flights per continent in the latest snapshot."""
    return _compute_on_latest_snapshot(spark, data_dir, busiest_regional_airlines)


def longest_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight with the greatest airport-to-airport distance in the latest snapshot."""
    return _compute_on_latest_snapshot(spark, data_dir, farthest_flight)


def average_flight_length_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean distance of regional flights per continent in the latest snapshot."""
    return _compute_on_latest_snapshot(spark, data_dir, mean_regional_distances)


def aircraft_manufacturer_with_most_active_flights(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the aircraft manufacturer with the most flights in the latest snapshot."""
    return _compute_on_latest_snapshot(spark, data_dir, busiest_manufacturer)


def airline_present_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot, cleaned and filtered to flights that have an airline."""
    return filter_with_airline(read_newest_flights(spark, data_dir))
