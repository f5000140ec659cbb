"""Data quality checks for the feed: rejected rows, rejection reasons and late-arriving data."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    nullif,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from skytally.functions.aggregates import flights_number
from skytally.functions.clock import SECONDS_PER_HOUR, seconds_between
from skytally.functions.geo import great_circle_km, is_valid_position, position
from skytally.functions.text import null_if_missing
from skytally.operators.airports import get_airport_positions
from skytally.operators.cleaning import drop_missing
from skytally.operators.ranking import exact_percentile, rank_histogram
from skytally.operators.snapshots import with_snapshot_columns
from skytally.plans.enrich import VERDICTS, enrich_listings
from skytally.schemas import DESTINATION, ORIGIN, SNAPSHOT_COLUMNS
from skytally.sources.landed import ExtractInputs, read_polls, read_table


def count_verdicts_per_poll(inputs: ExtractInputs) -> DataFrame:
    """Count the feed rows in each poll, in total and by verdict."""
    verdict_counts = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    return (
        enrich_listings(inputs)
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(count("*").alias("feed_rows"), *verdict_counts)
    )


def compute_arrival_delays(
    feed: DataFrame, late_after_seconds: float = 600
) -> DataFrame:
    """Compute delivery metrics for each poll.

    Returns the counts of listings, redeliveries and late rows, the exact p99 delay and the latest
    arrival time.
    """
    listings = feed.groupBy("feed_seq", "observed_at", "received_at").count()
    histogram = (
        with_snapshot_columns(listings, "observed_at")
        .groupBy(
            *SNAPSHOT_COLUMNS,
            seconds_between("observed_at", "received_at").alias("delay")
        )
        .agg(
            count("*").alias("listings"),
            F.sum(col("count") - 1).alias("redelivered"),
            F.max("received_at").alias("received_at"),
        )
    )
    late_count = when(col("delay") > late_after_seconds, col("listings")).otherwise(0)
    return (
        rank_histogram(histogram, SNAPSHOT_COLUMNS, "delay", "listings")
        .groupBy(*SNAPSHOT_COLUMNS)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("redelivered").alias("redelivered"),
            F.sum(late_count).alias("late"),
            exact_percentile("delay", 99).alias("p99_delay_seconds"),
            F.max("received_at").alias("complete_at"),
        )
    )


def find_unresolved_airport_codes(details: DataFrame, airports: DataFrame) -> DataFrame:
    """Find codes in `details` that are `absent` from `airports` or have `bad_coordinates` there.

    `suggested_iata` is the known code, if any, that matches after trimming and upper-casing.
    """
    flight_airports = details.select(
        null_if_missing("id").alias("id"),
        explode(array(ORIGIN, DESTINATION)).alias("iata"),
    )
    normalized_iata = translate(
        trim("iata"), string.ascii_lowercase, string.ascii_uppercase
    )
    known_codes = airports.select("iata", lit("bad_coordinates").alias("problem"))
    suggestions = airports.select("iata").toDF("suggested_iata")
    return (
        drop_missing(flight_airports, "iata")
        .join(get_airport_positions(airports), "iata", "left_anti")
        .groupBy("iata")
        .agg(flights_number())
        .join(known_codes, "iata", "left")
        .join(
            suggestions,
            nullif(normalized_iata, "iata") == col("suggested_iata"),
            "left",
        )
        .fillna({"problem": "absent"})
        .select("iata", "problem", "flights_number", "suggested_iata")
    )


def find_speed_violations(feed: DataFrame, max_speed_kmh: float = 1500) -> DataFrame:
    """Find position changes between a flight's consecutive polls that exceed `max_speed_kmh`.

    A flight's position in a poll comes from its latest listing with valid coordinates in that poll.
    """
    observation = struct("observed_at", "feed_seq", "latitude", "longitude")
    previous_observation = lag("fix").over(
        Window.partitionBy("id").orderBy(*SNAPSHOT_COLUMNS)
    )
    elapsed_hours = (
        seconds_between("before.observed_at", "fix.observed_at") / SECONDS_PER_HOUR
    )
    return (
        with_snapshot_columns(
            drop_missing(feed, "id").filter(is_valid_position(position())),
            "observed_at",
        )
        .groupBy("id", *SNAPSHOT_COLUMNS)
        .agg(F.max(observation).alias("fix"))
        .withColumn("before", previous_observation)
        .withColumn("distance_km", great_circle_km(col("before"), col("fix")))
        .select(
            "id",
            col("before.observed_at").alias("seen_before"),
            "fix.observed_at",
            "distance_km",
            try_divide("distance_km", elapsed_hours).alias("speed_kmh"),
        )
        .filter(col("speed_kmh") > max_speed_kmh)
    )


def extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each poll's accepted listings and its rejected listings by reason."""
    return count_verdicts_per_poll(read_polls(spark, data_dir))


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and redeliveries per poll, to decide when a snapshot is complete."""
    return compute_arrival_delays(read_table(spark, data_dir, "flight_feed"))


def position_jump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with implausible speeds between polls, caused by bad positions or reused ids."""
    return find_speed_violations(read_table(spark, data_dir, "flight_feed"))


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport codes that cause the extract to drop flights, with affected flight counts."""
    details = read_table(spark, data_dir, "flight_details")
    return find_unresolved_airport_codes(
        details, read_table(spark, data_dir, "airports")
    )
