"""Data quality checks for the stored flight history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    median,
    pmod,
    sequence,
    stack,
    when,
)

from skytally.functions.aggregates import flights_number
from skytally.functions.clock import date_and_hour, snapshot_tick
from skytally.functions.text import SENTINEL, extract_continent, null_if_missing
from skytally.operators.airports import with_distance
from skytally.operators.cleaning import clean_flights, drop_missing, missing_to_null
from skytally.operators.joins import lookup
from skytally.operators.ranking import build_descending_order, top_row_per_group
from skytally.schemas import (
    AIRLINE,
    DESTINATION,
    DESTINATION_CONTINENT,
    DISTANCE,
    FLIGHT_COLUMNS,
    ORIGIN,
    ORIGIN_CONTINENT,
    SNAPSHOT_COLUMNS,
)
from skytally.sources.landed import read_flights, read_table
from skytally.sources.scratch import materialize


def _count_rows_where(condition: Column) -> Column:
    """Sum the pre-aggregated `count` column to count the source rows that meet `condition`."""
    return F.sum(when(condition, col("count")).otherwise(0))


def profile_columns(
    flights: DataFrame, columns: tuple[str, ...] = FLIGHT_COLUMNS
) -> DataFrame:
    """Profile string columns per date: missing counts by type, distinct count and max length."""
    value = col("value")
    return (
        flights.unpivot("date", list(columns), "column_name", "value")
        .groupBy("date", "column_name", "value")
        .count()
        .groupBy("date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(value == SENTINEL).alias("na_count"),
            _count_rows_where(value == "").alias("empty_count"),
            count(null_if_missing("value")).alias("distinct_count"),
            F.max(length(null_if_missing("value"))).alias("max_length"),
        )
    )


def check_schedule(flights: DataFrame, interval_hours: int = 2) -> DataFrame:
    """Classify each scheduled or existing snapshot as `missing`, `off_schedule`, `thin` or `ok`.

    A snapshot is `thin` if its row count is less than half the median across snapshots.
    """
    # These unpartitioned windows run over one row per snapshot, not over individual flights.
    time_window = Window.orderBy("present")
    global_window = Window.partitionBy()
    end_tick = coalesce(lead("present").over(time_window) - 1, col("present"))
    hourly_spine = (
        flights.groupBy(snapshot_tick().alias("present"))
        .count()
        .withColumns({"until": end_tick, "median": median("count").over(global_window)})
        .withColumn("tick", explode(sequence("present", "until")))
    )
    is_present = col("tick") == col("present")
    is_scheduled = pmod("tick", interval_hours) == 0
    status = (
        when(~is_present, "missing")
        .when(~is_scheduled, "off_schedule")
        .when(col("count") < col("median") / 2, "thin")
        .otherwise("ok")
    )
    row_count = when(is_present, col("count")).otherwise(0)
    return (
        hourly_spine.filter(is_present | is_scheduled)
        .withColumns(date_and_hour(col("tick")))
        .select(*SNAPSHOT_COLUMNS, row_count.alias("row_count"), status.alias("status"))
    )


def find_duplicate_flights(flights: DataFrame) -> DataFrame:
    """Find duplicate flight ids within each snapshot and the columns in which their rows differ.

    Duplicates are rare, so they are detected from the key columns and only their rows are compared.
    """
    key_cols = [*SNAPSHOT_COLUMNS, "id"]
    attribute_cols = [name for name in FLIGHT_COLUMNS if name != "id"]

    def get_name_if_differs(name: str) -> Column:
        # Aggregates skip nulls, so use "" as a placeholder. Cleaning leaves no empty strings.
        value = coalesce(name, lit(""))
        return when(F.min(value) != F.max(value), name)

    flights_with_id = drop_missing(flights, "id")
    duplicate_keys = (
        flights_with_id.groupBy(*key_cols)
        .count()
        .filter(col("count") > 1)
        .select(*key_cols)
    )
    return (
        missing_to_null(
            lookup(flights_with_id, materialize(duplicate_keys), key_cols, "left_semi")
        )
        .groupBy(*key_cols, *attribute_cols)
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("variants"),
            concat_ws(",", *map(get_name_if_differs, attribute_cols)).alias(
                "differing_columns"
            ),
        )
    )


def check_distances(
    flights: DataFrame, airports: DataFrame, tolerance_km: float = 10
) -> DataFrame:
    """Count unparseable and mismatched stored distances for each route with known coordinates."""
    distance_counts = clean_flights(
        flights.groupBy(ORIGIN, DESTINATION, DISTANCE).count()
    )
    error_km = F.abs(col(DISTANCE) - col("expected_km"))
    return (
        with_distance(distance_counts, airports, "expected_km")
        .filter(isnotnull("expected_km"))
        .groupBy(ORIGIN, DESTINATION, "expected_km")
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(isnull(DISTANCE)).alias("unreadable"),
            _count_rows_where(error_km > tolerance_km).alias("mismatched"),
        )
    )


def check_continents(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count flights with a continent mismatch, per airport and stored continent.

    The expected continent is derived from the airport's time zone, and is null if that is unknown.
    """
    stacked_endpoints = stack(
        lit(2), ORIGIN, ORIGIN_CONTINENT, DESTINATION, DESTINATION_CONTINENT
    )
    expected_df = airports.select(
        "iata", extract_continent("timezone_name").alias("expected_continent")
    )
    return (
        clean_flights(flights, "id")
        .select("id", stacked_endpoints.alias("iata", "stored_continent"))
        .join(expected_df, "iata")
        .dropna(subset="stored_continent")
        .filter(~equal_null("stored_continent", "expected_continent"))
        .groupBy("iata", "stored_continent", "expected_continent")
        .agg(flights_number())
    )


def find_airline_name_variants(flights: DataFrame) -> DataFrame:
    """List each airline code's name variants alongside its most common name by flight count."""
    named_flights = clean_flights(flights, AIRLINE, "airline_name")
    variants = materialize(
        named_flights.groupBy(AIRLINE, "airline_name").agg(flights_number())
    )
    canonical_names = (
        top_row_per_group(
            variants,
            [AIRLINE],
            build_descending_order("flights_number", "airline_name"),
        )
        .select(AIRLINE, col("airline_name").alias("usual_name"))
        .join(
            named_flights.groupBy(AIRLINE).agg(
                count_distinct("id").alias("code_flights")
            ),
            AIRLINE,
        )
    )
    return lookup(variants, canonical_names, [AIRLINE])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored column per day to detect when the source stops populating one."""
    return profile_columns(read_flights(spark, data_dir))


def snapshot_schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, off-schedule and low-volume snapshots against the two-hour schedule."""
    return check_schedule(read_flights(spark, data_dir))


def repeated_flight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate flights within each snapshot, since they skew the averages."""
    return find_duplicate_flights(read_flights(spark, data_dir))


def stored_distance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each route's stored distances against the current airport coordinates."""
    return check_distances(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def stored_continent_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports stored with the wrong continent, which distorts the regional indicators."""
    return check_continents(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def airline_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map airline name variants to a canonical name, since variants split the indicator counts."""
    return find_airline_name_variants(read_flights(spark, data_dir))
