"""Airport network analysis: hub ranking, community detection and shortest paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, min_by, struct

from skytally.functions.aggregates import flights_number
from skytally.operators.airports import get_airport_positions, with_distance
from skytally.operators.cleaning import get_flight_legs
from skytally.operators.communities import modularity_communities
from skytally.operators.graph import page_rank, shortest_paths
from skytally.operators.joins import lookup
from skytally.operators.ranking import build_descending_order, top_row_per_group
from skytally.schemas import DESTINATION, ORIGIN
from skytally.sources.landed import read_flights, read_table


def _weighted_edges(flights: DataFrame, source_col: str, target_col: str) -> DataFrame:
    counts = (
        get_flight_legs(flights).groupBy(source_col, target_col).agg(flights_number())
    )
    return counts.toDF("source", "target", "weight")


def compute_hub_scores(flights: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each airport's PageRank over routes weighted by flight count. Scores sum to 1."""
    edges = _weighted_edges(flights, ORIGIN, DESTINATION)
    return page_rank(edges, iterations).toDF("iata", "hub_score")


def itineraries_from_busiest(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the minimum legs and kilometres from the airport with the most departures.

    Only flights between airports with valid coordinates are considered.
    """
    codes = get_airport_positions(airports).select("iata")
    valid_legs = (
        get_flight_legs(flights)
        .join(codes.toDF(ORIGIN), ORIGIN, "left_semi")
        .join(codes.toDF(DESTINATION), DESTINATION, "left_semi")
    )
    departures = valid_legs.groupBy(col(ORIGIN).alias("start")).agg(flights_number())
    hub = top_row_per_group(
        departures, [], build_descending_order("flights_number", "start")
    )
    routes = with_distance(
        valid_legs.select(ORIGIN, DESTINATION).distinct(), airports, "length"
    )
    return (
        shortest_paths(routes.toDF("source", "target", "length"), hub)
        .select("node", "start", "hops", "distance")
        .toDF("iata", "hub_iata", "fewest_legs", "shortest_km")
    )


def detect_traffic_communities(flights: DataFrame) -> DataFrame:
    """Return each airport's flight count and community, labelled by its busiest member."""
    members = modularity_communities(_weighted_edges(flights, "airport_a", "airport_b"))
    communities = members.groupBy("community").agg(
        min_by("node", struct(-col("strength"), "node")).alias("community_iata"),
        count("*").alias("community_size"),
    )
    return lookup(members, communities, ["community"]).select(
        col("node").alias("iata"),
        "community_iata",
        "community_size",
        col("strength").cast("long").alias("flights_number"),
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank centrality in the flight network."""
    return compute_hub_scores(read_flights(spark, data_dir))


def shortest_itineraries_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum legs and kilometres from the busiest airport to each reachable one."""
    airports = read_table(spark, data_dir, "airports")
    return itineraries_from_busiest(read_flights(spark, data_dir), airports)


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports whose traffic mostly stays within the community."""
    return detect_traffic_communities(read_flights(spark, data_dir))
