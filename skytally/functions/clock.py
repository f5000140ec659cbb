"""UTC date and time arithmetic that does not depend on the session time zone.

A *tick* is the number of whole hours since the Unix epoch, used as a sort key for snapshots.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3600


def time_slot(instant: Column | str, bucket_seconds: int = SECONDS_PER_HOUR) -> Column:
    """Return the index of the time bucket containing `instant`; by default, its tick."""
    return floor(unix_seconds(instant) / bucket_seconds)


def snapshot_tick() -> Column:
    """Convert a row's `date` and `hour` to a tick."""
    return unix_date("date") * HOURS_PER_DAY + col("hour")


def date_and_hour(tick: Column) -> dict[str, Column]:
    """Convert a tick to `date` and `hour` columns."""
    return {
        "date": date_from_unix_date(floor(tick / HOURS_PER_DAY).cast("int")),
        "hour": pmod(tick, HOURS_PER_DAY).cast("int"),
    }


def tick_to_timestamp(tick: Column) -> Column:
    """Return the start timestamp of a tick."""
    return timestamp_seconds(tick.cast("long") * SECONDS_PER_HOUR)


def utc_text(instant: Column) -> Column:
    """An instant as text such as `2024-02-29 08:00:00Z`, with a fraction only if it has one."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return concat(utc_ntz.cast("string"), lit("Z"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional number of seconds from `start_col` to `end_col`."""
    return (unix_micros(end_col) - unix_micros(start_col)) / 1e6
