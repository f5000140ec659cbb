"""Aggregate traffic reports by day, continent and snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    floor,
    get,
    grouping_id,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from skytally.functions.aggregates import flights_number
from skytally.functions.clock import date_and_hour, snapshot_tick
from skytally.functions.geo import is_valid_position, position
from skytally.functions.text import extract_manufacturer
from skytally.operators.cleaning import clean_flights, drop_missing, regional
from skytally.operators.dealing import preaggregate_hot_keys, task_count
from skytally.operators.ranking import exact_percentile, rank_histogram
from skytally.operators.snapshots import with_snapshot_columns
from skytally.schemas import (
    AIRLINE,
    DESTINATION_CONTINENT,
    DISTANCE,
    ORIGIN_CONTINENT,
    SNAPSHOT_COLUMNS,
)
from skytally.sources.landed import read_flights, read_table

MEDIUM_HAUL_FROM_KM = 1500
LONG_HAUL_FROM_KM = 4000

# About 120 MB to sort per task.
_ROWS_PER_TASK = 1_000_000


def _share_within(*keys: str) -> Column:
    return col("flights_number") / F.sum("flights_number").over(
        Window.partitionBy(*keys)
    )


def _first_occurrence_depth(dimensions: list[str]) -> Column:
    """Return the minimum rollup depth at which a row is its flight's first in a group, or null."""
    flight_window = Window.partitionBy("id").orderBy(*dimensions)
    depth = when(isnull("id"), None).when(row_number().over(flight_window) == 1, 0)
    for level, dimension in enumerate(dimensions, 1):
        depth = depth.when(
            ~equal_null(dimension, lag(dimension).over(flight_window)), level
        )
    return depth


def compute_subtotals(flights: DataFrame) -> DataFrame:
    """Roll up flight count, row count and mean distance by date, origin continent and airline.

    Rows are shuffled once, by flight ID. Flagging a flight's first row in each group turns the
    exact distinct count at every `depth` into a sum, so no task holds a set of IDs in memory.
    """
    dimensions = ["date", "continent", AIRLINE]
    measures = {
        "row_count": lit(1),
        "km": col(DISTANCE),
        "measured": isnotnull(DISTANCE).cast("int"),
    }
    flight_measures = clean_flights(flights).withColumns(
        {"continent": col(ORIGIN_CONTINENT), **measures}
    )
    first_row_flags = {
        f"flights_{n}": col("first_from") <= n for n in range(len(dimensions) + 1)
    }
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    return (
        preaggregate_hot_keys(
            flight_measures.select("id", *dimensions, *measures), "id", list(measures)
        )
        .repartition(task_count(flights, _ROWS_PER_TASK), "id")
        .withColumn("first_from", _first_occurrence_depth(dimensions))
        .groupBy(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(count_if(flag).alias(name) for name, flag in first_row_flags.items()),
        )
        .rollup(*dimensions)
        .agg(
            depth, *(F.sum(name).alias(name) for name in (*measures, *first_row_flags))
        )
        .select(
            "depth",
            *dimensions,
            get(array(*first_row_flags), "depth").alias("flights_number"),
            "row_count",
            try_divide("km", "measured").alias("average_km"),
        )
    )


def compute_daily_flows(flights: DataFrame) -> DataFrame:
    """Compute daily flight count, airline count and origin share per ordered continent pair."""
    return (
        clean_flights(flights, "id", ORIGIN_CONTINENT, DESTINATION_CONTINENT)
        .groupBy("date", ORIGIN_CONTINENT, DESTINATION_CONTINENT)
        .agg(flights_number(), count_distinct(AIRLINE).alias("airlines"))
        .withColumn("origin_share", _share_within("date", ORIGIN_CONTINENT))
    )


def count_manufacturer_flights_by_haul(flights: DataFrame) -> DataFrame:
    """Count flights per date and manufacturer, in total and by haul, and add the daily share."""
    distance = col(DISTANCE)
    haul_conditions = {
        "short_haul": distance < MEDIUM_HAUL_FROM_KM,
        "medium_haul": (distance >= MEDIUM_HAUL_FROM_KM)
        & (distance < LONG_HAUL_FROM_KM),
        "long_haul": distance >= LONG_HAUL_FROM_KM,
    }
    return (
        clean_flights(flights, "id", "aircraft_model", DISTANCE)
        .groupBy(
            "date",
            extract_manufacturer("aircraft_model").alias("aircraft_manufacturer"),
            "id",
        )
        .agg(
            *(
                bool_or(condition).alias(haul)
                for haul, condition in haul_conditions.items()
            )
        )
        .groupBy("date", "aircraft_manufacturer")
        .agg(
            count("*").alias("flights_number"),
            *(count_if(haul).alias(haul) for haul in haul_conditions),
        )
        .withColumn("share", _share_within("date"))
    )


def compute_regional_distance_percentiles(
    flights: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact distance statistics per continent, using each regional flight's maximum."""
    histogram = (
        regional(clean_flights(flights, "id", DISTANCE))
        .groupBy("continent", "id")
        .agg(F.max(DISTANCE).alias("km"))
        .groupBy("continent", "km")
        .count()
    )
    return (
        rank_histogram(histogram, ["continent"], "km", "count")
        .groupBy("continent")
        .agg(
            F.sum("count").alias("flights_number"),
            (F.sum(col("km") * col("count")) / F.sum("count")).alias("average_km"),
            *(
                exact_percentile("km", percentile).alias(f"p{percentile}_km")
                for percentile in percentiles
            ),
            F.max("km").alias("max_km"),
        )
    )


def compute_turnover(flights: DataFrame) -> DataFrame:
    """Count the flights that `appeared`, `continued` and `ended` between consecutive snapshots."""
    last_seen_tick = lag("tick").over(Window.partitionBy("id").orderBy("tick"))
    snapshot_counts = (
        clean_flights(flights)
        .select("id", snapshot_tick().alias("tick"))
        .distinct()
        .withColumn("seen_before", last_seen_tick)
        .groupBy("tick", "seen_before")
        .agg(count("id").alias("flights"))
        .groupBy("tick")
        .agg(
            F.sum("flights").alias("flights"),
            F.max(struct("seen_before", "flights")).alias("freshest"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per snapshot.
    snapshot_window = Window.orderBy("tick")
    is_consecutive = col("freshest.seen_before") == lag("tick").over(snapshot_window)
    continued = when(is_consecutive, col("freshest.flights")).otherwise(0)
    return snapshot_counts.withColumns(date_and_hour(col("tick"))).select(
        *SNAPSHOT_COLUMNS,
        (col("flights") - continued).alias("appeared"),
        continued.alias("continued"),
        (lag("flights", default=0).over(snapshot_window) - continued).alias("ended"),
    )


def count_airborne_per_cell(feed: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Count airborne flights per poll and grid cell, keyed by the cell's south-west corner.

    The north pole falls in the top row of cells, and longitude 180 is normalized to -180.
    """

    def floor_to_grid(degrees: Column) -> Column:
        return (floor(degrees / cell_degrees) * cell_degrees).cast("int")

    south = floor_to_grid(least("latitude", lit(89.5)))
    west = floor_to_grid(
        when(col("longitude") == 180, -180).otherwise(col("longitude"))
    )
    airborne = drop_missing(feed, "id").filter(
        (col("altitude") > 0) & is_valid_position(position())
    )
    return (
        with_snapshot_columns(airborne, "observed_at")
        .groupBy(*SNAPSHOT_COLUMNS, south.alias("south"), west.alias("west"))
        .agg(flights_number())
    )


def airspace_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne flights per poll on a five-degree grid for the dashboard heat map."""
    return count_airborne_per_cell(read_table(spark, data_dir, "flight_feed"))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flight counts and mean distance by day, continent and airline, with subtotals."""
    return compute_subtotals(read_flights(spark, data_dir))


def continent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily origin-destination matrix of traffic within and between continents."""
    return compute_daily_flows(read_flights(spark, data_dir))


def manufacturer_share_by_haul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare manufacturers by daily short-, medium- and long-haul flight counts."""
    return count_manufacturer_flights_by_haul(read_flights(spark, data_dir))


def flight_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional flight distance percentiles per continent, counting each flight once."""
    return compute_regional_distance_percentiles(read_flights(spark, data_dir))


def snapshot_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many flights appeared, continued and ended from each snapshot to the next."""
    return compute_turnover(read_flights(spark, data_dir))
