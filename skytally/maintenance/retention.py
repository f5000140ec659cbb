"""Apply a retention window to a snapshot table.

Nothing is deleted: the retained snapshots are written as a new table version, which all jobs then
read and write. The old version is left to expire under the storage lifecycle rules, so a mistyped
path or date cannot destroy history.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.snapshots import filter_trailing_days
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import RETAINED_FLIGHTS, get_landed_table, read_flights
from skytally.sources.tables import SnapshotTable, Table
from skytally.sources.versioned import next_version_folder


def purge(
    table: Table, target: str, days: int = 3, as_of: dt.date | None = None
) -> SnapshotTable:
    """Write the last `days` dates of a flight or indicator table as a new version under `target`.

    The window ends on `as_of`, which defaults to the table's latest date. Values and format are
    preserved, and expired partitions are not read. To purge a table in place, pass its own folder
    as `target`.
    """
    if as_of is None and (latest_snapshot := table.newest()):
        as_of = latest_snapshot.date
    version_dir = next_version_folder(table.spark, target)
    retained_table = SnapshotTable(table.spark, version_dir, table.schema, table.format)
    retained_df = filter_trailing_days(table.read(), days, as_of)
    retained_table.for_copy_of(retained_df).append(retained_df)
    return retained_table


def retention_window(
    spark: SparkSession, data_dir: str, days: int = 3, as_of: dt.date | None = None
) -> DataFrame:
    """Return the stored flights that a purge would retain, without writing anything."""
    return filter_trailing_days(read_flights(spark, data_dir), days, as_of)


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: int = 3,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Apply the retention window to the flight history and return the retained rows."""
    output = output or new_scratch_path(spark, "retention")
    flights = get_landed_table(spark, data_dir, "flight")
    return purge(flights, f"{output}/{RETAINED_FLIGHTS}", days, as_of).read()
