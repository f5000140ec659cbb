"""Airline network analysis: connected components, route overlap and related airline codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from skytally.operators.cleaning import clean_flights, get_flight_legs
from skytally.operators.graph import connected_components
from skytally.operators.joins import lookup
from skytally.schemas import AIRLINE
from skytally.sources.landed import read_flights
from skytally.sources.scratch import materialize

_ROUTE_COLUMNS = ("airport_a", "airport_b")
_AIRLINES_PER_SLICE = 64


def network_components(flights: DataFrame) -> DataFrame:
    """Label each airline's airports with their connected component's smallest code and size."""
    edges = (
        get_flight_legs(flights, AIRLINE)
        .select(AIRLINE, *_ROUTE_COLUMNS)
        .toDF(AIRLINE, "source", "target")
    )
    airports = connected_components(edges, [AIRLINE]).toDF(
        AIRLINE, "iata", "component_iata"
    )
    sizes = airports.groupBy(AIRLINE, "component_iata").agg(
        count("*").alias("component_size")
    )
    return lookup(airports, sizes, [AIRLINE, "component_iata"])


def _count_shared_routes(routes: DataFrame) -> DataFrame:
    """Count the shared routes for each pair of airlines with at least one in common.

    The self-join is on distinct shared routes, so its cost does not grow with traffic and it never
    pairs airlines with no route in common. Routes served by many airlines are salted to limit
    join skew.
    """
    shared_routes = (
        routes.groupBy(*_ROUTE_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .select(
            *_ROUTE_COLUMNS, ceil(col("count") / _AIRLINES_PER_SLICE).alias("slices")
        )
    )
    carriers = lookup(routes, shared_routes, _ROUTE_COLUMNS, "inner")
    salt = pmod(xxhash64(AIRLINE), "slices")
    all_salts = explode(sequence(lit(0), col("slices") - 1))
    left = carriers.select(*_ROUTE_COLUMNS, salt, AIRLINE).toDF(
        *_ROUTE_COLUMNS, "slice", "airline_a"
    )
    right = carriers.select(*_ROUTE_COLUMNS, all_salts, AIRLINE).toDF(
        *_ROUTE_COLUMNS, "slice", "airline_b"
    )
    return (
        left.join(right, [*_ROUTE_COLUMNS, "slice"])
        .filter(col("airline_a") < col("airline_b"))
        .groupBy("airline_a", "airline_b")
        .agg(count("*").alias("shared_routes"))
    )


def network_overlap(flights: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of route sets for each pair of airlines that share a route."""
    routes = materialize(
        get_flight_legs(flights, AIRLINE).select(*_ROUTE_COLUMNS, AIRLINE).distinct()
    )
    sizes = routes.groupBy(AIRLINE).count()
    pairs = lookup(
        _count_shared_routes(routes), sizes.toDF("airline_a", "routes_a"), ["airline_a"]
    )
    pairs = lookup(pairs, sizes.toDF("airline_b", "routes_b"), ["airline_b"])
    union_size = col("routes_a") + col("routes_b") - col("shared_routes")
    overlap = (col("shared_routes") / union_size).alias("overlap")
    return pairs.select(
        "airline_a", "airline_b", "routes_a", "routes_b", "shared_routes", overlap
    )


def airline_families(flights: DataFrame) -> DataFrame:
    """Group airline codes linked by shared names and add each group's code and flight counts."""
    valid_flights = clean_flights(flights, AIRLINE)
    names = materialize(valid_flights.select(AIRLINE, "airline_name").distinct())
    # Linking to the smallest code per name gives the same components as linking all pairs.
    min_codes = names.groupBy("airline_name").agg(F.min(AIRLINE).alias("target"))
    edges = lookup(
        names.withColumnRenamed(AIRLINE, "source"), min_codes, ["airline_name"], "inner"
    )
    groups = (
        names.select(AIRLINE)
        .distinct()
        .join(connected_components(edges).toDF(AIRLINE, "component"), AIRLINE, "left")
        .select(AIRLINE, coalesce("component", AIRLINE).alias("group_icao"))
    )
    groups = materialize(groups)
    code_counts = groups.groupBy("group_icao").agg(count("*").alias("group_codes"))
    flight_counts = (
        valid_flights.join(groups, AIRLINE)
        .groupBy("group_icao")
        .agg(count_distinct("id").alias("group_flights"))
    )
    return lookup(groups, code_counts.join(flight_counts, "group_icao"), ["group_icao"])


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return network_components(read_flights(spark, data_dir))


def airline_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of airlines that share routes, with the similarity of their networks."""
    return network_overlap(read_flights(spark, data_dir))


def airline_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airline codes that share names, so traffic can be counted per group."""
    return airline_families(read_flights(spark, data_dir))
