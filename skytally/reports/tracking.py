"""Flight-level reports built from the feed and the flight details responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    get,
    isnotnull,
    lit,
    make_dt_interval,
    max_by,
    min_by,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from skytally.functions.geo import great_circle_km, is_valid_position, position
from skytally.functions.json import json_number
from skytally.ingest.details_json import parse_responses
from skytally.operators.airports import with_distance, with_nearest_airport
from skytally.operators.cleaning import drop_missing
from skytally.operators.joins import as_of, find_hot_keys, lookup
from skytally.operators.ranking import latest_per_key
from skytally.operators.runs import collapse_consecutive_runs
from skytally.schemas import AIRLINE, DESTINATION, LISTING_FIELDS, ORIGIN
from skytally.sources.landed import read_table
from skytally.sources.scratch import materialize

_RESPONSE_ORDER = ("fetched_at", "response_id")


def join_details_as_of_poll(
    feed: DataFrame, details: DataFrame, grace_minutes: int = 15
) -> DataFrame:
    """Join each distinct listing to its latest response as of poll time plus `grace_minutes`."""
    response_cols = [
        "response_id",
        "fetched_at",
        "aircraft_model",
        AIRLINE,
        ORIGIN,
        DESTINATION,
    ]
    listings = feed.select(*LISTING_FIELDS).distinct()
    cutoff = col("observed_at") + make_dt_interval(mins=lit(grace_minutes))
    hot_keys = find_hot_keys(feed.select("id").union(details.select("id")), "id")
    joined = as_of(
        listings,
        details.select("id", *response_cols),
        "id",
        cutoff,
        _RESPONSE_ORDER,
        hot_keys,
    )
    return joined.select(*listings.columns, *response_cols)


def find_destination_changes(details: DataFrame, airports: DataFrame) -> DataFrame:
    """Find flights whose destination changed between responses, ignoring missing destinations."""
    responses = drop_missing(details, "id", DESTINATION)
    diverted_ids = (
        responses.groupBy("id")
        .agg((F.min(DESTINATION) != F.max(DESTINATION)).alias("diverted"))
        .filter("diverted")
        .select("id")
    )
    diverted_responses = lookup(
        responses, materialize(diverted_ids), ["id"], "left_semi"
    )
    changes = (
        collapse_consecutive_runs(
            diverted_responses, "id", _RESPONSE_ORDER, [DESTINATION]
        )
        .groupBy("id")
        .agg(
            min_by(DESTINATION, "version").alias("planned_iata"),
            max_by(DESTINATION, "version").alias("final_iata"),
            (F.max("version") - 1).alias("changes"),
            F.min(when(col("version") > 1, col("valid_from"))).alias("changed_at"),
        )
    )
    return with_distance(changes, airports, "shift_km", "planned_iata", "final_iata")


def _sort_valid_trail_points(trail: Column) -> Column:
    """Return the trail points that have a timestamp and a valid position, oldest first."""
    points = transform(
        trail,
        lambda point: struct(
            json_number(point, "ts").alias("time"),
            json_number(point, "lat").alias("latitude"),
            json_number(point, "lon").alias("longitude"),
        ),
    )
    valid_points = F.filter(
        points, lambda point: isnotnull(point["time"]) & is_valid_position(point)
    )
    return sort_array(valid_points)


def compute_trail_lengths(json_lines: DataFrame) -> DataFrame:
    """Compute trail length and direct start-to-end distance from each flight's latest response.

    Distances are computed map-side, so only a few numbers per response are shuffled.
    """
    path = col("path")
    segment_lengths = transform(
        path, lambda point, index: great_circle_km(get(path, index - 1), point)
    )
    flown_km = aggregate(
        array_compact(segment_lengths), lit(0.0), lambda acc, km: acc + km
    )
    direct_km = great_circle_km(get(path, 0), try_element_at(path, lit(-1)))
    trail_metrics = (
        drop_missing(parse_responses(json_lines), "id")
        .withColumn("path", _sort_valid_trail_points(col("trail")))
        .withColumns(
            {"points": array_size(path), "flown_km": flown_km, "direct_km": direct_km}
        )
    )
    return (
        latest_per_key(trail_metrics, "id", "landed_at", "line_id")
        .filter(col("points") >= 2)
        .select("id", "points", "flown_km", "direct_km")
    )


def locate_grounded_flights(
    feed: DataFrame, airports: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Match each distinct listing at altitude 0 to the nearest airport within `radius_km`, if any."""
    grounded = feed.filter((col("altitude") == 0) & is_valid_position(position()))
    points = grounded.select("feed_seq", "id", "latitude", "longitude")
    return with_nearest_airport(points, airports, radius_km).drop(
        "latitude", "longitude"
    )


def details_as_of_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time details for each listing, so reprocessing ignores later responses."""
    feed = read_table(spark, data_dir, "flight_feed")
    return join_details_as_of_poll(feed, read_table(spark, data_dir, "flight_details"))


def diverted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diverted flights with the distance between their planned and final destinations."""
    details = read_table(spark, data_dir, "flight_details")
    return find_destination_changes(details, read_table(spark, data_dir, "airports"))


def flown_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flight's actual flown distance with the direct great-circle distance."""
    return compute_trail_lengths(read_table(spark, data_dir, "details_json_lines"))


def grounded_flight_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest airport for each flight that the feed reports on the ground."""
    feed = read_table(spark, data_dir, "flight_feed")
    return locate_grounded_flights(feed, read_table(spark, data_dir, "airports"))
