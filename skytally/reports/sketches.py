"""Approximate reports built from mergeable sketches whose size is bounded at any data volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
)
from pyspark.sql.types import BinaryType

from skytally.operators.cleaning import clean_flights, drop_missing
from skytally.schemas import (
    AIRLINE,
    DATE,
    DESTINATION,
    DISTANCE,
    ORIGIN,
    STRING,
    build_schema,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_flights
from skytally.sources.scratch import materialize
from skytally.sources.tables import DailyTable

DAILY_SKETCHES_SCHEMA = build_schema(
    airline_icao=STRING, sketch=BinaryType(), date=DATE
)

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error below 1%.
_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000


def build_daily_sketches(flights: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of flight IDs per airline and date."""
    return (
        drop_missing(flights, "id", AIRLINE)
        .groupBy(AIRLINE, "date")
        .agg(hll_sketch_agg("id", _LOG2_REGISTERS).alias("sketch"))
    )


def merge_sketches(table: DailyTable, sketches: DataFrame) -> None:
    """Merge `sketches` into those stored for the same dates, whose source rows may now be purged.

    The merge is idempotent because a sketch union never counts a flight twice.
    """
    table.create()
    sketches = materialize(sketches)
    combined = table.read_beside(sketches).unionByName(sketches)
    table.replace(
        combined.groupBy(AIRLINE, "date").agg(hll_union_agg("sketch").alias("sketch"))
    )


def estimate_trailing_flights(sketches: DataFrame, days: int = 3) -> DataFrame:
    """Estimate each airline's distinct flights over the `days` days ending on each sketch date."""
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(AIRLINE, date_add("date", "age").alias("date"))
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("flights_estimate"),
            F.min("age").alias("youngest"),
        )
        .filter(col("youngest") == 0)
        .drop("youngest")
    )


def estimate_distance_quantiles(
    flights: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute the row count and approximate distance percentiles per airline."""
    fractions = [percentile / 100 for percentile in percentiles]
    percentile_cols = [
        get("km", index).alias(f"p{percentile}_km")
        for index, percentile in enumerate(percentiles)
    ]
    return (
        clean_flights(flights, AIRLINE, DISTANCE)
        .groupBy(AIRLINE)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(DISTANCE, fractions, _QUANTILE_ACCURACY).alias("km"),
        )
        .select(AIRLINE, "row_count", *percentile_cols)
    )


def find_frequent_routes(flights: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the routes that account for at least 1 / `one_in` of the rows, with their row counts.

    The first pass builds a Misra-Gries summary with 2 * `one_in` counters and no false negatives.
    The second pass counts each candidate and groups all other routes into a single bucket.
    """
    routes = drop_missing(flights, ORIGIN, DESTINATION).select(ORIGIN, DESTINATION)
    summary = routes.select(struct("*").alias("route")).freqItems(
        ["route"], 0.5 / one_in
    )
    candidates = summary.select(explode("route_freqItems").alias("route")).select(
        "*", "route.*"
    )
    tagged_routes = routes.join(broadcast(candidates), [ORIGIN, DESTINATION], "left")
    return (
        tagged_routes.groupBy("route")
        .agg(count("*").alias("rows_estimate"))
        .agg(
            F.sum("rows_estimate").alias("all_rows"),
            collect_list(struct("route", "rows_estimate")).alias("counts"),
        )
        .select("all_rows", inline("counts"))
        .filter(isnotnull("route") & (col("rows_estimate") * one_in >= col("all_rows")))
        .select("route.*", "rows_estimate")
    )


def approx_flights_by_airline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate trailing three-day flight counts per airline from sketches that survive purges."""
    output = output or new_scratch_path(spark, "sketches")
    table = DailyTable(spark, f"{output}/airline_sketches", DAILY_SKETCHES_SCHEMA)
    merge_sketches(table, build_daily_sketches(read_flights(spark, data_dir)))
    return estimate_trailing_flights(table.read())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of flight distance for each airline."""
    return estimate_distance_quantiles(read_flights(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes in the flight history without counting every route."""
    return find_frequent_routes(read_flights(spark, data_dir))
