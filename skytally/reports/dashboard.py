"""Dashboard summary tables. They hold a few rows per snapshot and survive flight data purges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, max_by, min_by, struct

from skytally.operators.cleaning import trim_text
from skytally.operators.snapshots import Snapshot, in_snapshots
from skytally.plans.config import EtlConfig
from skytally.plans.indicators import (
    INDICATORS,
    union_as_readings,
    compute_indicators_batched,
)
from skytally.plans.transform import (
    read_indicators,
    write_indicators,
    get_stored_indicator_tables,
)
from skytally.schemas import SNAPSHOT_COLUMNS
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.tables import DailyTable, Table

_SERIES_KEYS = ("indicator", "continent")


def with_previous_reading(readings: DataFrame) -> DataFrame:
    """Add the label and value of the previous reading in the same series."""
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy(*SNAPSHOT_COLUMNS)
    return readings.withColumns(
        {
            f"previous_{name}": lag(name).over(series_window)
            for name in ("label", "value")
        }
    )


def daily_digest(readings: DataFrame) -> DataFrame:
    """Compute the min, max, mean, most frequent label and last reading per date and series.

    Ties for the most frequent label go to the label that sorts first.
    """
    label_count = count("label").over(
        Window.partitionBy("date", *_SERIES_KEYS, "label")
    )
    return (
        readings.withColumn("label_readings", label_count)
        .groupBy("date", *_SERIES_KEYS)
        .agg(
            count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            min_by("label", struct(-col("label_readings"), "label")).alias(
                "usual_label"
            ),
            F.max("label_readings").alias("usual_readings"),
            F.max("hour").alias("last_hour"),
            max_by("label", "hour").alias("last_label"),
            max_by("value", "hour").alias("last_value"),
        )
    )


def update_trends(
    readings: DataFrame, snapshots: set[Snapshot], output: str
) -> DataFrame:
    """Overwrite `snapshots` in the trend table with `readings` and return the full table.

    Readings from other snapshots are retained and still used to compute previous values.
    """
    schema = with_previous_reading(readings).schema
    table = DailyTable(readings.sparkSession, f"{output}/indicator_trends", schema)
    table.create()
    retained_readings = (
        table.read().filter(~in_snapshots(snapshots)).select(*readings.columns)
    )
    table.replace(with_previous_reading(retained_readings.union(readings)))
    return table.read().select(*schema.names)


def update_digest(spark: SparkSession, indicators_dir: str, output: str) -> DataFrame:
    """Recompute the digest only for the dates in `indicators_dir` and return the full table."""
    digest = daily_digest(union_as_readings(read_indicators(spark, indicators_dir)))
    table = DailyTable(spark, f"{output}/daily_digest", digest.schema)
    table.replace(digest)
    return table.read().select(*digest.columns)


def _list_stored_snapshots(spark: SparkSession, indicators_dir: str) -> set[Snapshot]:
    return set().union(
        *(
            table.snapshots()
            for table in get_stored_indicator_tables(spark, indicators_dir).values()
        )
    )


def run_dashboard(spark: SparkSession, indicators_dir: str, output: str) -> DataFrame:
    """Update the trend and digest tables using only stored indicators, and return the digest."""
    readings = union_as_readings(read_indicators(spark, indicators_dir))
    update_trends(readings, _list_stored_snapshots(spark, indicators_dir), output)
    return update_digest(spark, indicators_dir, output)


def _load_or_compute_readings(
    flights: Table, indicators_dir: str
) -> tuple[DataFrame, set[Snapshot]]:
    """Load stored readings, compute the missing ones, and return both with their snapshots."""
    stored_indicators = read_indicators(flights.spark, indicators_dir)
    stored_snapshots = (
        _list_stored_snapshots(flights.spark, indicators_dir)
        if len(stored_indicators) == len(INDICATORS)
        else set()
    )
    missing_snapshots = flights.snapshots() - stored_snapshots
    readings = union_as_readings(
        compute_indicators_batched(flights.read_snapshots(missing_snapshots))
    )
    return (
        readings.union(union_as_readings(stored_indicators))
        if stored_snapshots
        else readings
    ), stored_snapshots | missing_snapshots


def dashboard_indicator_trends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each indicator's time series, with the previous reading on every row.

    Indicators already stored in `data_dir` are reused without reading those snapshots' flights.
    """
    indicators_dir = EtlConfig.under(data_dir).transform_output
    readings, snapshots = _load_or_compute_readings(
        get_landed_table(spark, data_dir, "flight"), indicators_dir
    )
    return update_trends(
        readings, snapshots, output or new_scratch_path(spark, "dashboard")
    )


def dashboard_daily_digest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute and write the indicators, then build the daily digest from the stored copy."""
    output = output or new_scratch_path(spark, "dashboard")
    flights = get_landed_table(spark, data_dir, "flight")
    indicators_dir = EtlConfig.under(output).load_input
    indicators = compute_indicators_batched(trim_text(flights.read()))
    write_indicators(spark, indicators, indicators_dir, flights.snapshots())
    return update_digest(spark, indicators_dir, output)
