"""Compact the text-format history into a typed, deduplicated Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftleft

from skytally.functions.clock import snapshot_tick
from skytally.operators.cleaning import clean_flights
from skytally.operators.dealing import preaggregate_hot_keys, task_count
from skytally.operators.snapshots import Snapshot, in_snapshots
from skytally.schemas import COMPACTED_SCHEMA, FLIGHT_COLUMNS, SNAPSHOT_COLUMNS
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import COMPACTED_FLIGHTS, read_flights
from skytally.sources.tables import SnapshotTable

# Keeps each task's hash table at about 100 MB.
_ROWS_PER_TASK = 250_000


class CompactionError(RuntimeError):
    """The compacted table does not account for every source row."""


def _count_copies_per_snapshot(df: DataFrame) -> dict[Snapshot, int]:
    totals = df.groupBy(*SNAPSHOT_COLUMNS).agg(F.sum("copies")).collect()
    return {Snapshot(date, hour): copies for date, hour, copies in totals}


def verify_compaction(flights: DataFrame, table: SnapshotTable) -> None:
    """Raise unless the stored `copies` sum to the row count of each snapshot in `flights`."""
    expected = _count_copies_per_snapshot(flights.withColumn("copies", lit(1)))
    actual = _count_copies_per_snapshot(table.read().filter(in_snapshots(expected)))
    if mismatched := [
        snapshot
        for snapshot, n_rows in expected.items()
        if actual.get(snapshot) != n_rows
    ]:
        raise CompactionError(
            f"{len(mismatched)} snapshots lost or gained rows, first {min(mismatched)}"
        )


def compact(flights: DataFrame, table: SnapshotTable) -> None:
    """Overwrite the snapshots of `flights` with cleaned, deduplicated rows and verify the result.

    A single shuffle assigns each task a few snapshots, or part of a large one, to aggregate and
    write. The hash is used only for partitioning; deduplication compares all columns.
    """
    cleaned = clean_flights(flights).select(*FLIGHT_COLUMNS, *SNAPSHOT_COLUMNS)
    partition_key = shiftleft(snapshot_tick().cast("long"), 32) + F.hash(
        *FLIGHT_COLUMNS
    )
    cleaned = preaggregate_hot_keys(
        cleaned.withColumns({"place": partition_key, "copies": lit(1)}),
        "place",
        ["copies"],
    )
    partitioned = cleaned.repartitionByRange(
        task_count(flights, _ROWS_PER_TASK), "place"
    )
    grouped = partitioned.groupBy("place", *FLIGHT_COLUMNS, *SNAPSHOT_COLUMNS)
    table.unshuffled().replace(grouped.agg(F.sum("copies").alias("copies")))
    verify_compaction(flights, table)


def history_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the stored history and return each distinct row with its occurrence count."""
    output = output or new_scratch_path(spark, "compaction")
    table = SnapshotTable(spark, f"{output}/{COMPACTED_FLIGHTS}", COMPACTED_SCHEMA)
    compact(read_flights(spark, data_dir), table)
    return table.read().select(*FLIGHT_COLUMNS, *SNAPSHOT_COLUMNS, "copies")
