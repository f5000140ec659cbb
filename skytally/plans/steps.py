"""Individual ETL steps run over full tables, for tracing how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, regexp_extract

from skytally.functions.aggregates import flights_number, mean_to_two_decimals
from skytally.functions.text import extract_continent, extract_manufacturer
from skytally.operators.airports import with_distance, with_positions
from skytally.operators.cleaning import (
    cast_to_string,
    clean_flights,
    has_sentinel,
    regional,
    missing_to_null,
)
from skytally.operators.joins import find_hot_keys, skew_aware_lookup
from skytally.operators.ranking import build_descending_order, top_row_per_group
from skytally.operators.snapshots import with_snapshot_columns
from skytally.plans.enrich import accepted, enrich_listings, newest_answers
from skytally.plans.extract import snapshot_csv_round_trip
from skytally.schemas import (
    AIRLINE,
    ATTRIBUTE_COLUMNS,
    DESTINATION,
    DISTANCE,
    FLIGHT_COLUMNS,
    ORIGIN,
    ORIGIN_CONTINENT,
    SNAPSHOT_COLUMNS,
)
from skytally.sources.landed import (
    read_flights,
    read_newest_flights,
    read_polls,
    read_table,
)


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed flight feed as the extract does."""
    return read_table(spark, data_dir, "flight_feed")


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the snapshot date and hour of each listing."""
    return with_snapshot_columns(
        feed_scan(spark, data_dir).select("feed_seq", "observed_at"), "observed_at"
    )


def flight_details_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join each listing to the latest details response for its flight."""
    listings = feed_scan(spark, data_dir).select("feed_seq", "id")
    latest_responses = newest_answers(read_table(spark, data_dir, "flight_details"))
    return skew_aware_lookup(
        listings, latest_responses, "id", find_hot_keys(listings, "id"), "inner"
    )


def complete_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with no missing-value sentinel in any stored attribute."""
    details = read_table(spark, data_dir, "flight_details")
    return details.filter(~has_sentinel(details, ATTRIBUTE_COLUMNS))


def airport_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add origin and destination coordinates to each response, dropping rows that lack either."""
    details = read_table(spark, data_dir, "flight_details")
    airports = read_table(spark, data_dir, "airports")
    coordinates = [
        col(f"{endpoint}_position.{axis}").alias(f"{prefix}_{axis}")
        for endpoint, prefix in [("start", "origin"), ("end", "destination")]
        for axis in ["latitude", "longitude"]
    ]
    matched_df = with_positions(details, airports).dropna(
        subset=["start_position", "end_position"]
    )
    return matched_df.select("response_id", "id", ORIGIN, DESTINATION, *coordinates)


def airport_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the great-circle distance from origin to destination for each response."""
    details = read_table(spark, data_dir, "flight_details")
    airports = read_table(spark, data_dir, "airports")
    routes = details.select("response_id", ORIGIN, DESTINATION)
    return with_distance(routes, airports, "distance_km")


def continent_from_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the continent from the time zone of each airport lookup."""
    return read_table(spark, data_dir, "airport_lookups").select(
        "lookup_id",
        "iata",
        "timezone_name",
        extract_continent("timezone_name").alias("continent"),
    )


def accepted_row_cap(
    spark: SparkSession, data_dir: str, limit: int | None = 100
) -> DataFrame:
    """Return the accepted listings after applying the extract's row limit."""
    accepted_df = accepted(enrich_listings(read_polls(spark, data_dir)), limit)
    return accepted_df.select("feed_seq", "id", *SNAPSHOT_COLUMNS)


def configured_projection(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = FLIGHT_COLUMNS
) -> DataFrame:
    """Select the configured columns from the accepted listings, preserving their data types."""
    return accepted(enrich_listings(read_polls(spark, data_dir), columns)).select(
        *columns
    )


def raw_string_table(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...] = FLIGHT_COLUMNS
) -> DataFrame:
    """Select the configured columns from the accepted listings and cast them to strings."""
    return cast_to_string(configured_projection(spark, data_dir, columns), columns)


def partitioned_csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flight history as CSV and return the row count per partition directory."""
    partition_dir = regexp_extract(
        "_metadata.file_path", r"(date=[^/]+/hour=[^/]+)/[^/]+$", 1
    )
    stored_df = snapshot_csv_round_trip(spark, data_dir, output)
    return stored_df.groupBy(partition_dir.alias("folder")).agg(
        count("*").alias("row_count")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot exactly as stored."""
    return read_newest_flights(spark, data_dir)


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight history with missing values normalized to null."""
    return missing_to_null(read_flights(spark, data_dir))


def regional_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned flights whose origin and destination are on the same continent."""
    return regional(clean_flights(read_flights(spark, data_dir)))


def output_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional flights with only the columns used by the per-continent indicators."""
    columns = ["continent", AIRLINE, "airline_name", "id", DISTANCE, *SNAPSHOT_COLUMNS]
    return regional_filter(spark, data_dir).select(*columns)


def aircraft_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct stored aircraft model to its manufacturer."""
    models = sentinel_to_null(spark, data_dir).select("aircraft_model").distinct()
    return models.withColumn(
        "aircraft_manufacturer", extract_manufacturer("aircraft_model")
    )


def distinct_flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct flights per snapshot and airline."""
    flights = sentinel_to_null(spark, data_dir)
    return flights.groupBy(*SNAPSHOT_COLUMNS, AIRLINE, "airline_name").agg(
        flights_number()
    )


def grouped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance per origin continent over all stored rows."""
    flights = clean_flights(read_flights(spark, data_dir))
    return flights.groupBy(ORIGIN_CONTINENT).agg(avg(DISTANCE).alias("average_km"))


def round_two_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's mean distance, both unrounded and as published (two decimals)."""
    flights = clean_flights(read_flights(spark, data_dir))
    return flights.groupBy(*SNAPSHOT_COLUMNS).agg(
        avg(DISTANCE).alias("average_km"),
        mean_to_two_decimals(DISTANCE).alias("published_km"),
    )


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most regional flights per continent over the full history."""
    airlines = regional_filter(spark, data_dir).groupBy(
        "continent", AIRLINE, "airline_name"
    )
    order = build_descending_order("flights_number", AIRLINE, "airline_name")
    return top_row_per_group(airlines.agg(flights_number()), ["continent"], order)


def global_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest flight in the full history."""
    flights = clean_flights(read_flights(spark, data_dir))
    routes = flights.select("id", ORIGIN, DESTINATION, DISTANCE)
    return top_row_per_group(
        routes, [], build_descending_order(DISTANCE, "id", ORIGIN, DESTINATION)
    )
