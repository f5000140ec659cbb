"""Selecting and ordering snapshots: the groups of rows that share a date and an hour.

There are at most 24 snapshots a day regardless of table size, so lists of snapshots are small
enough to collect, and a table with one row per snapshot is small enough for a global sort.
"""

import datetime as dt
from collections.abc import Collection, Iterable
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, row_number

from skytally.functions.clock import (
    HOURS_PER_DAY,
    date_and_hour,
    snapshot_tick,
    tick_to_timestamp,
    time_slot,
)
from skytally.schemas import SNAPSHOT_COLUMNS

_EPOCH = dt.date(1970, 1, 1)


class Snapshot(NamedTuple):
    """The UTC date and hour of a snapshot. Snapshots sort chronologically."""

    date: dt.date
    hour: int

    @classmethod
    def at(cls, tick: int) -> "Snapshot":
        """Return the snapshot `tick` hours after the Unix epoch."""
        days, hour = divmod(tick, HOURS_PER_DAY)
        return cls(_EPOCH + dt.timedelta(days), hour)

    @classmethod
    def named(cls, name: str) -> "Snapshot":
        """Parse a snapshot from its `name`."""
        start = dt.datetime.strptime(name, "%Y-%m-%dT%H")
        return cls(start.date(), start.hour)

    @property
    def name(self) -> str:
        """The date and hour in ISO 8601 format, such as `2024-02-29T08`."""
        return f"{self.date}T{self.hour:02d}"

    @property
    def tick(self) -> int:
        """Hours since the Unix epoch."""
        return (self.date - _EPOCH).days * HOURS_PER_DAY + self.hour


def shift_snapshots(
    snapshots: Iterable[Snapshot], hour_offsets: Collection[int]
) -> set[Snapshot]:
    """Return every snapshot shifted by each of `hour_offsets`."""
    return {
        Snapshot.at(snapshot.tick + offset)
        for snapshot in snapshots
        for offset in hour_offsets
    }


def batch_snapshots_by_date(
    snapshots: Iterable[Snapshot], dates_per_batch: int
) -> list[list[Snapshot]]:
    """Sort snapshots into batches of at most `dates_per_batch` dates, never splitting a date."""
    days = [
        list(day)
        for _, day in groupby(sorted(snapshots), lambda snapshot: snapshot.date)
    ]
    return [
        sum(days[start : start + dates_per_batch], [])
        for start in range(0, len(days), dates_per_batch)
    ]


def with_snapshot_columns(rows: DataFrame, timestamp_column: Column | str) -> DataFrame:
    """Add the UTC `date` and `hour` of `timestamp_column`."""
    return rows.withColumns(date_and_hour(time_slot(timestamp_column)))


def snapshots_of(rows: DataFrame) -> set[Snapshot]:
    """Collect the distinct snapshots in `rows`."""
    return {
        Snapshot(*row) for row in rows.select(*SNAPSHOT_COLUMNS).distinct().collect()
    }


def in_snapshots(snapshots: Collection[Snapshot]) -> Column:
    """Build a filter for `snapshots`. Separate date and hour predicates prune the file scan."""
    if not snapshots:
        return lit(False)
    return (
        col("date").between(min(snapshots).date, max(snapshots).date)
        & col("hour").isin(sorted({snapshot.hour for snapshot in snapshots}))
        & snapshot_tick().isin(sorted(snapshot.tick for snapshot in snapshots))
    )


def between_hours(
    timestamp_column: str, first: Snapshot | None, last: Snapshot | None
) -> Column:
    """Build a filter for timestamps in the hours `first` through `last`; None means unbounded.

    The predicate is pushed down to the file scan.
    """
    lower_bound = (
        col(timestamp_column) >= tick_to_timestamp(lit(first.tick))
        if first
        else lit(True)
    )
    upper_bound = (
        col(timestamp_column) < tick_to_timestamp(lit(last.tick + 1))
        if last
        else lit(True)
    )
    return lower_bound & upper_bound


def in_snapshot_hours(timestamp_column: str, snapshots: Collection[Snapshot]) -> Column:
    """Build a filter for timestamps within `snapshots`. Its range predicate prunes the file scan."""
    if not snapshots:
        return lit(False)
    ticks = sorted(snapshot.tick for snapshot in snapshots)
    return between_hours(timestamp_column, min(snapshots), max(snapshots)) & time_slot(
        timestamp_column
    ).isin(ticks)


def get_latest_snapshot(rows: DataFrame) -> Snapshot | None:
    """Return the latest snapshot, or None if there are no rows."""
    tick = rows.agg(F.max(snapshot_tick())).first()[0]
    return None if tick is None else Snapshot.at(tick)


def last_date(rows: DataFrame) -> Column:
    """Return the latest date as a literal that can prune a scan, or null if there are no rows."""
    return lit(rows.agg(F.max("date")).first()[0]).cast("date")


def filter_trailing_days(
    rows: DataFrame, days: int, as_of: dt.date | None = None
) -> DataFrame:
    """Keep the last `days` calendar days ending on `as_of`, which defaults to the latest date."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    end = last_date(rows) if as_of is None else lit(as_of)
    return rows.filter(col("date").between(date_sub(end, days - 1), end))


def calendar(rows: DataFrame) -> DataFrame:
    """Return one row per snapshot, with its chronological `sequence` number."""
    window = Window.orderBy(*SNAPSHOT_COLUMNS)
    return (
        rows.select(*SNAPSHOT_COLUMNS)
        .distinct()
        .withColumn("sequence", row_number().over(window))
    )
