"""Transform stage: compute the indicators and write each to its own table."""

import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.cleaning import filter_with_airline
from skytally.operators.snapshots import Snapshot, batch_snapshots_by_date
from skytally.plans.config import EtlConfig
from skytally.plans.indicators import (
    COUNT_INDICATORS,
    INDICATORS,
    union_as_readings,
    compute_counts,
    compute_indicators,
    get_indicator_table,
)
from skytally.session import run_concurrently
from skytally.sources.folders import exists, new_scratch_path
from skytally.sources.landed import get_landed_table
from skytally.sources.tables import SnapshotTable, Table

log = logging.getLogger(__name__)

# Process a long history in batches of this many dates to bound the size of each shuffle.
_DATES_PER_BATCH = 14


def write_indicators(
    spark: SparkSession,
    indicators: Mapping[str, DataFrame],
    output_dir: str,
    snapshots: Collection[Snapshot],
) -> None:
    """Overwrite only the indicator partitions for `snapshots`. Raise if any write fails."""
    write_tasks = [
        partial(get_indicator_table(spark, output_dir, name).replace, df, snapshots)
        for name, df in indicators.items()
    ]
    run_concurrently(spark, write_tasks)
    log.info(
        "Stored %d indicators of %d snapshots in %s",
        len(indicators),
        len(snapshots),
        output_dir,
    )


def get_stored_indicator_tables(
    spark: SparkSession, output_dir: str
) -> dict[str, SnapshotTable]:
    """Return the indicator tables that exist under `output_dir`, keyed by name."""
    tables = {name: get_indicator_table(spark, output_dir, name) for name in INDICATORS}
    return {name: table for name, table in tables.items() if exists(spark, table.path)}


def read_indicators(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the full history of every stored indicator, keyed by name."""
    return {
        name: table.read()
        for name, table in get_stored_indicator_tables(spark, output_dir).items()
    }


def update_indicators(
    flights: Table,
    output_dir: str,
    snapshots: Collection[Snapshot],
    require_airline: bool = False,
) -> None:
    """Compute and write the indicators for the given snapshots of `flights`.

    If `require_airline` is set, flights without an airline are excluded from every indicator.
    """

    def update_batch(
        batch: list[Snapshot], compute_fn: Callable[[DataFrame], dict[str, DataFrame]]
    ) -> None:
        batch_df = flights.read_snapshots(batch)
        indicators = compute_fn(
            filter_with_airline(batch_df) if require_airline else batch_df
        )
        write_indicators(flights.spark, indicators, output_dir, batch)

    compute_fns = (compute_counts, partial(compute_indicators, skip=COUNT_INDICATORS))
    for batch in batch_snapshots_by_date(snapshots, _DATES_PER_BATCH) or [[]]:
        run_concurrently(
            flights.spark,
            [partial(update_batch, batch, compute_fn) for compute_fn in compute_fns],
        )


def run_transform(
    flights: Table, output_dir: str, require_airline: bool = False
) -> list[Snapshot]:
    """Write the latest snapshot's indicators and return a list of that snapshot, if any."""
    latest = flights.newest()
    snapshots = [latest] if latest else []
    update_indicators(flights, output_dir, snapshots, require_airline)
    return snapshots


def run_backfill(
    flights: Table, output_dir: str, require_airline: bool = False
) -> None:
    """Compute and write the indicators for every snapshot."""
    update_indicators(flights, output_dir, flights.snapshots(), require_airline)


def transform_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the five indicators for the latest snapshot and return the stored readings."""
    output_dir = EtlConfig.under(
        output or new_scratch_path(spark, "transform")
    ).transform_output
    run_transform(get_landed_table(spark, data_dir, "flight"), output_dir)
    return union_as_readings(read_indicators(spark, output_dir))


def indicator_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the five indicators for every snapshot and return the stored readings."""
    output_dir = EtlConfig.under(
        output or new_scratch_path(spark, "backfill")
    ).transform_output
    run_backfill(get_landed_table(spark, data_dir, "flight"), output_dir)
    return union_as_readings(read_indicators(spark, output_dir))
