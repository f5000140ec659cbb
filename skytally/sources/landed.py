"""Readers for a data directory's landed inputs and the tables this package's jobs maintain."""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    least,
    lit,
    sequence,
)

from skytally.functions.text import decimal_text
from skytally.schemas import COMPACTED_SCHEMA, DISTANCE, LANDED_SCHEMAS
from skytally.sources.folders import exists, glob_paths
from skytally.sources.tables import FORMATS, SnapshotTable, Table
from skytally.sources.versioned import (
    KeyedTable,
    current_folder,
    current_version_folder,
)

# Directory names of job outputs that downstream jobs read.
CURRENT_DETAILS = "current_details"
RETAINED_FLIGHTS = "retained_flights"
STREAMED_FLIGHTS = "listed_flights"
COMPACTED_FLIGHTS = "compacted_flights"

_COPIES_PER_CHUNK = 10_000


class ExtractInputs(NamedTuple):
    """Inputs to the extract job: the flight feed, flight details and known airports."""

    feed: DataFrame
    details: DataFrame
    airports: DataFrame


class ScheduledExtractInputs(NamedTuple):
    """All tables landed by polling. Field names match the table names."""

    flight_feed: DataFrame
    flight_details: DataFrame
    details_json_lines: DataFrame
    airports: DataFrame
    airport_lookups: DataFrame


class _TypedHistory(SnapshotTable):
    """Adapter that reads the streamed or compacted table in the landed flight history schema."""

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        # Restore duplicates with two explodes so that no array has one element per duplicate.
        remaining_counts = sequence(
            coalesce("copies", lit(1)), lit(1), lit(-_COPIES_PER_CHUNK)
        )
        chunk_size = least("copies", lit(_COPIES_PER_CHUNK)).cast("int")
        return (
            reader.schema(COMPACTED_SCHEMA)
            .load(paths)
            .withColumn("copies", explode(remaining_counts))
            .withColumn("copies", explode(array_repeat(lit(1), chunk_size)))
            .withColumn(DISTANCE, decimal_text(col(DISTANCE)))
            .select(*self.schema.names)
        )


def _detect_format(spark: SparkSession, path: str) -> str:
    """Infer a snapshot table's file format from its latest date partition, defaulting to CSV."""
    for date_partition in glob_paths(spark, path, "date=*")[-1:]:
        for file_format in FORMATS:
            if glob_paths(spark, path, f"{date_partition}/hour=*/*.{file_format}"):
                return file_format
    return "csv"


def _iter_candidate_tables(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[Table]:
    path = f"{data_dir}/{name}"
    schema = LANDED_SCHEMAS[name]
    if name == "airports" and (published_dir := current_version_folder(spark, path)):
        yield Table(spark, published_dir, schema)
    for file_format in FORMATS:
        yield Table(spark, f"{path}.{file_format}", schema, file_format)
    if name == "flight":
        for subdir in (name, RETAINED_FLIGHTS):
            current_dir = current_folder(spark, f"{data_dir}/{subdir}")
            yield SnapshotTable(
                spark, current_dir, schema, _detect_format(spark, current_dir)
            )
        for subdir in (STREAMED_FLIGHTS, COMPACTED_FLIGHTS):
            yield _TypedHistory(spark, f"{data_dir}/{subdir}", schema)


def _find_existing_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    existing_tables = (
        table
        for table in _iter_candidate_tables(spark, data_dir, name)
        if exists(spark, table.path)
    )
    return next(existing_tables, None)


def get_landed_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Resolve a table name to the first existing `NAME.FORMAT` file or directory.

    Airports published by an upsert take precedence over landed ones. If no flight history has
    landed, falls back to the output of the extract, purge, streaming extract or compaction job.
    """
    if table := _find_existing_table(spark, data_dir, name):
        return table
    raise FileNotFoundError(f"There is no table {name} in {data_dir}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of the named table using its declared schema."""
    return get_landed_table(spark, data_dir, name).read()


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored flight history."""
    return read_table(spark, data_dir, "flight")


def read_newest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest snapshot of the stored flight history."""
    return get_landed_table(spark, data_dir, "flight").read_newest()


def read_airports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read the airports table from `store_dir`, falling back to `data_dir`."""
    stored_table = store_dir and _find_existing_table(spark, store_dir, "airports")
    return (stored_table or get_landed_table(spark, data_dir, "airports")).read()


def _read_details(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> DataFrame:
    paths = {
        f"{base_dir}/{CURRENT_DETAILS}"
        for base_dir in (data_dir, store_dir)
        if base_dir
    }
    dfs = [
        KeyedTable(spark, path, LANDED_SCHEMAS["flight_details"], "id").read()
        for path in sorted(paths)
        if exists(spark, path)
    ]
    if not dfs or _find_existing_table(spark, data_dir, "flight_details"):
        dfs.append(read_table(spark, data_dir, "flight_details"))
    return reduce(DataFrame.unionByName, dfs)


def read_polls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> ExtractInputs:
    """Read the three inputs of the extract job.

    Includes details and airports upserted into `data_dir` or `store_dir`, so raw responses can
    safely expire once they have been merged.
    """
    return ExtractInputs(
        feed=read_table(spark, data_dir, "flight_feed"),
        details=_read_details(spark, data_dir, store_dir),
        airports=read_airports(spark, data_dir, store_dir),
    )


def read_arrivals(spark: SparkSession, data_dir: str) -> ScheduledExtractInputs:
    """Read the five inputs of the scheduled extract job."""
    return ScheduledExtractInputs(
        *(read_table(spark, data_dir, name) for name in ScheduledExtractInputs._fields)
    )
