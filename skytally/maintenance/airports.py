"""Update the airport table and its change history from the lookups made during polling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from skytally.functions.geo import is_valid_position, position
from skytally.operators.cleaning import drop_missing
from skytally.operators.runs import collapse_consecutive_runs
from skytally.schemas import AIRPORT_VALUE_FIELDS
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_table
from skytally.sources.versioned import publish, read_published

_VALUE_COLUMNS = tuple(AIRPORT_VALUE_FIELDS)
_RECENCY_COLUMNS = ("fetched_at", "lookup_id")


def _filter_valid_lookups(lookups: DataFrame) -> DataFrame:
    return drop_missing(lookups, "iata").filter(is_valid_position(position()))


def apply_lookups(airports: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return one row per airport with its latest values and the `outcome` of applying `lookups`.

    The result records which lookup supplied the values, so when it is passed back as `airports`,
    a late-arriving lookup cannot overwrite a newer one.
    """
    values = struct(*_VALUE_COLUMNS)
    combined = airports.withColumn("before", values).unionByName(
        _filter_valid_lookups(lookups), allowMissingColumns=True
    )
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before") == values, "unchanged")
        .otherwise("updated")
    )
    return (
        combined.groupBy("iata")
        .agg(
            F.max(struct(*_RECENCY_COLUMNS, *_VALUE_COLUMNS)).alias("newest"),
            F.max("before").alias("before"),
        )
        .select("iata", "newest.*", "before")
        .select("iata", *_VALUE_COLUMNS, outcome.alias("outcome"), *_RECENCY_COLUMNS)
    )


def upsert_airports(
    path: str, lookups: DataFrame, initial_airports: DataFrame
) -> DataFrame:
    """Upsert `lookups` into the airport table at `path`, seeded from `initial_airports` if new."""
    existing = read_published(lookups.sparkSession, path)
    return publish(
        apply_lookups(initial_airports if existing is None else existing, lookups), path
    )


def build_airport_history(lookups: DataFrame) -> DataFrame:
    """Return each airport's successive versions with their validity periods (SCD Type 2)."""
    return (
        collapse_consecutive_runs(
            _filter_valid_lookups(lookups), "iata", _RECENCY_COLUMNS, _VALUE_COLUMNS
        )
        .withColumn("version", col("version").cast("int"))
        .withColumnRenamed("observations", "lookups")
    )


def airport_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert new airports, update changed ones, and return every airport with its `outcome`."""
    output = output or new_scratch_path(spark, "airports")
    lookups = read_table(spark, data_dir, "airport_lookups")
    initial_airports = read_table(spark, data_dir, "airports")
    return upsert_airports(f"{output}/airports", lookups, initial_airports).drop(
        *_RECENCY_COLUMNS
    )


def airport_change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return each airport's versions, derived from the repeated lookups."""
    output = output or new_scratch_path(spark, "airports")
    versions = build_airport_history(read_table(spark, data_dir, "airport_lookups"))
    return publish(versions, f"{output}/airport_history")
