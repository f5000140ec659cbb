"""Maintain the flight register: one row per flight ever seen, retained after raw snapshots expire.

Each row stores the ticks of the snapshots containing the flight rather than a count, which makes
merging a snapshot idempotent. The array grows with the flight's duration, not its row count.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    explode,
    isnull,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from skytally.functions.clock import snapshot_tick, tick_to_timestamp
from skytally.maintenance.batches import merge_backlog
from skytally.operators.cleaning import clean_flights
from skytally.schemas import (
    AIRLINE,
    DESTINATION,
    INT,
    ORIGIN,
    STRING,
    build_schema,
    string_columns,
)
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_flights
from skytally.sources.versioned import KeyedTable

_ROUTE_COLUMNS = (AIRLINE, ORIGIN, DESTINATION)
_REGISTER_SCHEMA = build_schema(
    id=STRING, ticks=ArrayType(INT), **string_columns(_ROUTE_COLUMNS)
)


def get_register_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the flight register table at `path`."""
    return KeyedTable(spark, path, _REGISTER_SCHEMA, "id", recency="array_max(ticks)")


def _merge_entries(entries: DataFrame) -> DataFrame:
    """Return each id's distinct ticks and latest route. Ties go to the smallest, nulls last."""
    route_sort_keys = [
        key for name in _ROUTE_COLUMNS for key in (isnull(name), col(name))
    ]
    return (
        entries.withColumn("tick", explode("ticks"))
        .groupBy("id")
        .agg(
            sort_array(collect_set("tick")).alias("ticks"),
            F.min(struct(-col("tick"), *route_sort_keys)).alias("latest"),
        )
        .select("id", "ticks", *(f"latest.{name}" for name in _ROUTE_COLUMNS))
    )


def upsert_register(register: KeyedTable, flights: DataFrame) -> None:
    """Upsert a batch of stored flights into the register. Earlier snapshots are not required."""
    entries = clean_flights(flights, "id").withColumn("ticks", array(snapshot_tick()))
    register.merge(entries.select(*_REGISTER_SCHEMA.names), _merge_entries)


def read_register(register: KeyedTable) -> DataFrame:
    """Return each flight's first and last snapshot times, snapshot count and last known route."""
    return register.read().select(
        "id",
        tick_to_timestamp(array_min("ticks")).alias("first_seen"),
        tick_to_timestamp(array_max("ticks")).alias("last_seen"),
        array_size("ticks").cast("long").alias("snapshots"),
        *_ROUTE_COLUMNS,
    )


def flight_register_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the stored history into the register in batches of whole dates and return its rows."""
    output = output or new_scratch_path(spark, "register")
    register = get_register_table(spark, f"{output}/flight_register")
    upsert = partial(upsert_register, register)
    merge_backlog(
        read_flights(spark, data_dir), upsert, f"{register.path}/_merged", batches
    )
    return read_register(register)
