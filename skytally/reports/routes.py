"""Route-level reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from skytally.functions.aggregates import flights_number
from skytally.functions.text import extract_continent
from skytally.operators.airports import with_distance
from skytally.operators.cleaning import is_regional, get_flight_legs, regional
from skytally.operators.ranking import build_descending_order, top_n_per_group
from skytally.operators.snapshots import last_date
from skytally.schemas import (
    AIRLINE,
    DESTINATION,
    DESTINATION_CONTINENT,
    ORIGIN,
    ORIGIN_CONTINENT,
)
from skytally.sources.landed import read_flights, read_table

_AIRPORT_PAIR_KEYS = ("airport_a", "airport_b")


def build_route_table(details: DataFrame, airports: DataFrame) -> DataFrame:
    """Return distinct origin-destination pairs of known airports, with continents and distance."""
    continents = airports.select("iata", extract_continent("timezone_name"))
    routes = (
        details.select(ORIGIN, DESTINATION)
        .distinct()
        .join(continents.toDF(ORIGIN, ORIGIN_CONTINENT), ORIGIN)
        .join(continents.toDF(DESTINATION, DESTINATION_CONTINENT), DESTINATION)
    )
    return with_distance(routes, airports, "distance_km").select(
        ORIGIN,
        DESTINATION,
        ORIGIN_CONTINENT,
        DESTINATION_CONTINENT,
        coalesce(is_regional(), lit(False)).alias("regional"),
        F.round("distance_km", 2).alias("distance_km"),
    )


def rank_airport_pairs(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` busiest airport pairs within each continent, counting both directions."""
    counts = (
        regional(get_flight_legs(flights))
        .groupBy("continent", *_AIRPORT_PAIR_KEYS)
        .agg(flights_number(), count_distinct(AIRLINE).alias("airlines"))
    )
    top_pairs = top_n_per_group(
        counts,
        ["continent"],
        build_descending_order("flights_number", *_AIRPORT_PAIR_KEYS),
        top_n,
    )
    return top_pairs.select(
        "continent", "place", *_AIRPORT_PAIR_KEYS, "flights_number", "airlines"
    )


def compute_market_concentration(flights: DataFrame) -> DataFrame:
    """Compute the airline count, market leader and Herfindahl-Hirschman index per airport pair."""
    airline_flights = col("flights_number")
    total_flights = F.sum("flights_number")
    return (
        get_flight_legs(flights, AIRLINE)
        .groupBy(*_AIRPORT_PAIR_KEYS, AIRLINE)
        .agg(flights_number())
        .groupBy(*_AIRPORT_PAIR_KEYS)
        .agg(
            count("*").alias("airlines"),
            min_by(AIRLINE, struct(-airline_flights, AIRLINE)).alias("leader_icao"),
            (F.max(airline_flights) / total_flights).alias("leader_share"),
            (F.sum(F.pow(airline_flights, 2)) / F.pow(total_flights, 2)).alias(
                "concentration"
            ),
        )
    )


def find_opened_and_dropped_routes(flights: DataFrame, days: int = 3) -> DataFrame:
    """Find airline routes flown only in the last `days` days (opened) or only before (dropped)."""
    cutoff_date = date_sub(last_date(flights), days - 1)
    status = when(F.min("date") >= cutoff_date, "opened").when(
        F.max("date") < cutoff_date, "dropped"
    )
    return (
        get_flight_legs(flights, AIRLINE)
        .groupBy(AIRLINE, ORIGIN, DESTINATION)
        .agg(
            status.alias("status"),
            flights_number(),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(isnotnull("status"))
    )


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observed routes with their distance and continents."""
    details = read_table(spark, data_dir, "flight_details")
    return build_route_table(details, read_table(spark, data_dir, "airports"))


def busiest_regional_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airport pairs within each continent."""
    return rank_airport_pairs(read_flights(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market concentration and leading airline for each route."""
    return compute_market_concentration(read_flights(spark, data_dir))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that airlines opened or stopped flying in the last three days."""
    return find_opened_and_dropped_routes(read_flights(spark, data_dir))
