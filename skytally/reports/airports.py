"""Reports by airport."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
)

from skytally.functions.aggregates import flights_number
from skytally.operators.cleaning import clean_flights
from skytally.operators.ranking import with_running_sum
from skytally.schemas import DESTINATION, ORIGIN, SNAPSHOT_COLUMNS
from skytally.sources.landed import read_flights, read_table


def compute_traffic_balance(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count departures and arrivals per airport and rank airports by the absolute difference."""
    stacked_endpoints = stack(
        lit(2), col(ORIGIN), lit(True), col(DESTINATION), lit(False)
    )
    balance_df = (
        clean_flights(flights, "id")
        .select("id", stacked_endpoints.alias("iata", "departs"))
        .filter(isnotnull("iata"))
        .distinct()
        .groupBy("iata")
        .agg(
            count_if("departs").alias("departures"),
            count_if(~col("departs")).alias("arrivals"),
        )
        .withColumn("imbalance", col("departures") - col("arrivals"))
    )
    rank = col("position").cast("int").alias("place")
    return (
        with_running_sum(balance_df, [], -F.abs("imbalance"), ["iata"], lit(1))
        .join(airports, "iata", "left")
        .select("iata", "airport_name", "departures", "arrivals", "imbalance", rank)
    )


def detect_departure_anomalies(flights: DataFrame, threshold: float = 3) -> DataFrame:
    """Find departure counts per airport and snapshot whose absolute z-score exceeds `threshold`.

    The z-score is the deviation from the airport's mean over the other snapshots at the same hour,
    in Poisson standard deviations. A snapshot without departures counts as 0. Zeros are filled in
    only for airports where a zero would be anomalous, avoiding a full airport-snapshot cross join.
    """

    def compute_expected(count: Column) -> Column:
        return try_divide(col("total") - count, array_size("dates") - 1)

    def compute_z_score(count: Column) -> Column:
        return (count - compute_expected(count)) / sqrt(
            greatest(compute_expected(count), lit(1.0))
        )

    # Both collections hold at most one entry per calendar date.
    dates_by_hour = flights.groupBy("hour").agg(collect_set("date").alias("dates"))
    counts_by_date = map_from_entries(collect_list(struct("date", "flights_number")))
    is_zero_anomalous = compute_z_score(lit(0)) < -threshold
    dates_to_score = when(is_zero_anomalous, col("dates")).otherwise(
        map_keys("by_date")
    )
    count = col("flights_number")
    return (
        clean_flights(flights, "id", ORIGIN)
        .groupBy(col(ORIGIN).alias("iata"), *SNAPSHOT_COLUMNS)
        .agg(flights_number())
        .groupBy("iata", "hour")
        .agg(F.sum(count).alias("total"), counts_by_date.alias("by_date"))
        .join(dates_by_hour, "hour")
        .withColumn("date", explode(dates_to_score))
        .withColumn(
            "flights_number", coalesce(try_element_at("by_date", "date"), lit(0))
        )
        .withColumns(
            {"expected": compute_expected(count), "score": compute_z_score(count)}
        )
        .filter(F.abs("score") > threshold)
        .select("iata", *SNAPSHOT_COLUMNS, "flights_number", "expected", "score")
    )


def airport_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the absolute difference between departures and arrivals."""
    return compute_traffic_balance(
        read_flights(spark, data_dir), read_table(spark, data_dir, "airports")
    )


def airport_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots where an airport's departures are anomalous for that hour, e.g. a closure."""
    return detect_departure_anomalies(read_flights(spark, data_dir))
