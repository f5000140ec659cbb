"""Ingestion of legacy snapshot files that arrive as raw lines of pipe-delimited CSV.

Each line is validated independently, using only its file's header, so a very large file is
parallelized like any other input.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_size,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    regexp_extract,
    transform,
    when,
)

from skytally.functions.delimited import split_on_pipes, split_record, unquote
from skytally.operators.cleaning import clean_flights, missing_to_null
from skytally.operators.joins import lookup
from skytally.schemas import (
    FLIGHT_COLUMNS,
    LONG,
    SNAPSHOT_COLUMNS,
    STRING,
    TYPED_FLIGHT_FIELDS,
    build_schema,
    build_snapshot_schema,
    string_columns,
)
from skytally.session import cached, run_concurrently
from skytally.sources.folders import new_scratch_path
from skytally.sources.landed import read_table
from skytally.sources.scratch import materialize
from skytally.sources.tables import SNAPSHOT_PARTITION_PATTERN, SnapshotTable, Table

log = logging.getLogger(__name__)

DEFAULT_CSV_COLUMNS = (*FLIGHT_COLUMNS, "altitude")

_SNAPSHOT_FILE_PATTERN = (
    rf"\A(?!date=0000){SNAPSHOT_PARTITION_PATTERN.pattern}/[^/]+\.csv\z"
)
_LINE_FIELDS = {"file_path": STRING, "line_no": LONG}
_QUARANTINE_SCHEMA = build_schema(**_LINE_FIELDS, line_text=STRING, status=STRING)


def _parse_path_date() -> Column:
    """Parse the partition date from `file_path`; null unless it is a valid snapshot file path."""
    return regexp_extract("file_path", _SNAPSHOT_FILE_PATTERN, 1).try_cast("date")


def _parse_headers(
    lines: DataFrame, columns: Sequence[str], exact_header: bool
) -> DataFrame:
    """Return each valid file's snapshot, field count (`width`) and column indices (`places`)."""
    header = split_on_pipes("line_text")
    if exact_header:
        is_valid = col("line_text") == "|".join(columns)
    else:
        is_valid = array_contains(header, "id") & (array_distinct(header) == header)
    col_indices = transform(
        lit(list(columns)), lambda name: array_position(header, name) - 1
    )
    return lines.filter(
        (col("line_no") == 1) & is_valid & _parse_path_date().isNotNull()
    ).select(
        "file_path",
        _parse_path_date().alias("date"),
        regexp_extract("file_path", _SNAPSHOT_FILE_PATTERN, 2)
        .try_cast("int")
        .alias("hour"),
        array_size(header).alias("width"),
        col_indices.cast("array<int>").alias("places"),
    )


def parse_lines(
    lines: DataFrame, columns: Sequence[str], exact_header: bool
) -> DataFrame:
    """Parse each data line into string `columns`, and add its `status` and snapshot.

    The status is the first match among `bad_path`, `bad_header`, `bad_record` and `ok`. With
    `exact_header`, the header must equal `columns`. Otherwise, any header with unique names that
    includes `id` is valid: fields are matched by name, and missing columns are null.
    """
    # Materialize the headers so Spark knows they are small and can avoid shuffling the lines.
    headers = materialize(_parse_headers(lines, columns, exact_header))
    status = (
        when(array_size("fields") == col("width"), "ok")
        .when(isnotnull("width"), "bad_record")
        .when(_parse_path_date().isNotNull(), "bad_header")
        .otherwise("bad_path")
    )
    column_exprs = {
        name: unquote(get("fields", get("places", index)))
        for index, name in enumerate(columns)
    }
    return (
        lookup(lines.filter(col("line_no") > 1), headers, ["file_path"])
        .withColumn("fields", split_record("line_text"))
        .withColumns({"status": status, **column_exprs})
        .drop("width", "places", "fields")
    )


def load_lines(parsed: DataFrame, flights: SnapshotTable, quarantine: Table) -> None:
    """Idempotently append valid lines to `flights` and invalid lines to `quarantine`."""
    is_valid = col("status") == "ok"
    with cached(
        parsed.withColumn("line_text", when(~is_valid, col("line_text")))
    ) as lines:
        writes = [
            partial(flights.append_new, lines.filter(is_valid), list(_LINE_FIELDS)),
            partial(quarantine.append_new, lines.filter(~is_valid), list(_LINE_FIELDS)),
        ]
        run_concurrently(parsed.sparkSession, writes)
    counts = (
        quarantine.read().groupBy("status").agg(count("*"), count_distinct("file_path"))
    )
    for status, line_count, file_count in counts.collect():
        log.info(
            "In quarantine as %s: %d lines of %d files", status, line_count, file_count
        )


def stored_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate raw snapshot files against the flight schema, and return each line's status."""
    output = output or new_scratch_path(spark, "csv-scan")
    schema = build_snapshot_schema(**_LINE_FIELDS, **TYPED_FLIGHT_FIELDS)
    flights = SnapshotTable(spark, f"{output}/scanned_flights", schema)
    quarantine = Table(spark, f"{output}/invalid_lines", _QUARANTINE_SCHEMA)

    lines = read_table(spark, data_dir, "flight_csv_lines")
    parsed = parse_lines(lines, FLIGHT_COLUMNS, exact_header=True)
    load_lines(clean_flights(parsed), flights, quarantine)
    return (
        flights.read()
        .withColumn("status", lit("ok"))
        .unionByName(quarantine.read(), allowMissingColumns=True)
        .select(*_LINE_FIELDS, "status", *FLIGHT_COLUMNS, *SNAPSHOT_COLUMNS)
    )


def csv_layout_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    columns: tuple[str, ...] = DEFAULT_CSV_COLUMNS,
) -> DataFrame:
    """Merge snapshot files with different schemas into one table."""
    output = output or new_scratch_path(spark, "csv-merge")
    schema = build_snapshot_schema(**_LINE_FIELDS, **string_columns(columns))
    flights = SnapshotTable(spark, f"{output}/merged_flights", schema)
    quarantine = Table(spark, f"{output}/skipped_lines", _QUARANTINE_SCHEMA)

    lines = read_table(spark, data_dir, "flight_csv_lines")
    parsed = parse_lines(lines, columns, exact_header=False)
    load_lines(missing_to_null(parsed, columns), flights, quarantine)
    return flights.read()
