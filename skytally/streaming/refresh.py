"""Incremental refresh of the indicators, run every two hours."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.snapshots import snapshots_of
from skytally.plans.config import EtlConfig
from skytally.plans.indicators import INDICATORS, union_as_readings, get_indicator_table
from skytally.plans.transform import read_indicators, update_indicators
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.tables import Table
from skytally.streaming.runner import run_stream


def refresh_indicators(
    flights_table: Table,
    output_dir: str,
    checkpoint_dir: str,
    require_airline: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Recompute the indicators for snapshots that have received new files since the last run.

    Distinct counts cannot be updated from late-arriving rows alone, so each affected snapshot is
    reread in full. Other snapshots are neither read nor written.
    """
    for name in INDICATORS:
        get_indicator_table(flights_table.spark, output_dir, name).create()

    def process_batch(changes_df: DataFrame) -> None:
        update_indicators(
            flights_table, output_dir, snapshots_of(changes_df), require_airline
        )

    run_stream(
        flights_table.stream_changes(files_per_batch),
        process_batch,
        checkpoint_dir,
        every,
    )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the stored indicators from newly landed snapshot files and return them."""
    output = output or new_scratch_path(spark, "refresh")
    indicators_dir = EtlConfig.under(output).transform_output
    flights_table = get_landed_table(spark, data_dir, "flight")
    refresh_indicators(
        flights_table, indicators_dir, f"{output}/checkpoints/refresh", every=every
    )
    return union_as_readings(read_indicators(spark, indicators_dir))
