"""Reports by airline code. No window partitions raw rows by airline or snapshot alone."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, least, lit, stack

from skytally.functions.aggregates import flights_number
from skytally.functions.clock import date_and_hour, snapshot_tick, tick_to_timestamp
from skytally.operators.cleaning import clean_flights, regional
from skytally.operators.ranking import (
    build_descending_order,
    top_n_per_group,
    top_row_per_group,
)
from skytally.operators.snapshots import calendar
from skytally.schemas import AIRLINE, DESTINATION, DISTANCE, ORIGIN, SNAPSHOT_COLUMNS
from skytally.sources.landed import read_flights


def build_leaderboard(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each snapshot's top airlines by flight count, with share and previous-snapshot rank."""
    snapshot_window = Window.partitionBy("sequence")
    rank = F.row_number().over(
        snapshot_window.orderBy(*build_descending_order("flights_number", AIRLINE))
    )
    share = col("flights_number") / F.sum("flights_number").over(snapshot_window)
    previous_snapshot_window = (
        Window.partitionBy(AIRLINE).orderBy("sequence").rangeBetween(-1, -1)
    )
    return (
        clean_flights(flights, "id", AIRLINE)
        .groupBy(*SNAPSHOT_COLUMNS, AIRLINE)
        .agg(flights_number())
        .join(calendar(flights), list(SNAPSHOT_COLUMNS))
        .withColumns({"place": rank, "share": share})
        .withColumn("previous_place", F.max("place").over(previous_snapshot_window))
        .filter(col("place") <= top_n)
        .select(
            *SNAPSHOT_COLUMNS,
            "place",
            AIRLINE,
            "flights_number",
            "share",
            "previous_place",
        )
    )


def compute_leader_streaks(flights: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots where one airline led a continent's regional traffic."""
    counts = (
        regional(clean_flights(flights, "id", AIRLINE))
        .groupBy(*SNAPSHOT_COLUMNS, "continent", AIRLINE)
        .agg(flights_number())
    )
    leaders = top_row_per_group(
        counts,
        [*SNAPSHOT_COLUMNS, "continent"],
        build_descending_order("flights_number", AIRLINE),
    )
    row_number = F.row_number().over(
        Window.partitionBy("continent", AIRLINE).orderBy("sequence")
    )
    snapshot_time = tick_to_timestamp(snapshot_tick())
    # Gaps and islands: the snapshot sequence minus the row number is constant within a streak.
    return (
        leaders.join(calendar(flights), list(SNAPSHOT_COLUMNS))
        .withColumn("not_won", col("sequence") - row_number)
        .groupBy("continent", AIRLINE, "not_won")
        .agg(
            F.min(snapshot_time).alias("first_snapshot"),
            F.max(snapshot_time).alias("last_snapshot"),
            count("*").alias("snapshots"),
            F.max("flights_number").alias("peak_flights"),
        )
        .select(
            "continent",
            "first_snapshot",
            "last_snapshot",
            AIRLINE,
            "snapshots",
            "peak_flights",
        )
    )


def rank_aircraft_models(flights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each airline's top aircraft models by flight count."""
    counts = (
        clean_flights(flights, "id", AIRLINE, "aircraft_model")
        .groupBy(AIRLINE, "aircraft_model")
        .agg(flights_number())
    )
    top_models = top_n_per_group(
        counts,
        [AIRLINE],
        build_descending_order("flights_number", "aircraft_model"),
        top_n,
    )
    return top_models.select(AIRLINE, "place", "aircraft_model", "flights_number")


def rank_longest_flights(flights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each airline's longest flights, deduplicated by id to keep the maximum distance."""
    cleaned_df = clean_flights(flights, "id", AIRLINE, DISTANCE)
    deduplicated_df = top_row_per_group(
        cleaned_df,
        [AIRLINE, "id"],
        build_descending_order(DISTANCE, ORIGIN, DESTINATION),
    )
    return top_n_per_group(
        deduplicated_df, [AIRLINE], build_descending_order(DISTANCE, "id"), top_n
    ).select(
        AIRLINE, "place", "id", ORIGIN, DESTINATION, col(DISTANCE).alias("distance_km")
    )


def count_rolling_flights(flights: DataFrame, window_hours: int = 24) -> DataFrame:
    """Count each airline's exact distinct flights per snapshot and over the trailing `window_hours`.

    Each observation opens an interval that ends when the flight is next observed or the observation
    leaves the window. A flight's intervals never overlap, so the distinct count is a running sum of
    interval starts (+1) and ends (-1), which avoids collecting sets of ids.
    """
    tick = col("tick")
    next_tick = lead("tick").over(Window.partitionBy(AIRLINE, "id").orderBy("tick"))
    interval_deltas = stack(lit(2), tick, lit(1), col("until"), lit(-1))
    cumulative_window = Window.partitionBy(AIRLINE).orderBy("tick")
    return (
        clean_flights(flights, "id", AIRLINE)
        .select(AIRLINE, "id", snapshot_tick().alias("tick"))
        .distinct()
        .withColumn("until", least(next_tick, tick + window_hours))
        .select(AIRLINE, interval_deltas.alias("tick", "change"))
        .groupBy(AIRLINE, "tick")
        .agg(
            count_if(col("change") > 0).alias("flights_number"),
            F.sum("change").alias("net"),
        )
        .withColumn(f"flights_{window_hours}h", F.sum("net").over(cumulative_window))
        .filter(col("flights_number") > 0)
        .withColumns(date_and_hour(tick))
        .select(
            AIRLINE, *SNAPSHOT_COLUMNS, "flights_number", f"flights_{window_hours}h"
        )
    )


def airline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest airlines per snapshot, with their share and previous rank."""
    return build_leaderboard(read_flights(spark, data_dir))


def regional_leader_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each airline remained a continent's top regional airline."""
    return compute_leader_streaks(read_flights(spark, data_dir))


def top_models_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's three most used aircraft models."""
    return rank_aircraft_models(read_flights(spark, data_dir))


def longest_flights_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's three longest flights in the stored history."""
    return rank_longest_flights(read_flights(spark, data_dir))


def airline_rolling_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airline's distinct flights over the trailing 24 hours."""
    return count_rolling_flights(read_flights(spark, data_dir))
