"""ETL configuration: the tables to extract and their storage paths."""

import json
import posixpath
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from skytally.schemas import (
    COMPUTED_COLUMNS,
    FLIGHT_COLUMNS,
    LANDED_SCHEMAS,
    build_snapshot_schema,
    string_columns,
)
from skytally.sources.tables import SnapshotTable
from skytally.sources.versioned import current_folder

EXTRACTABLE_COLUMNS = frozenset(
    [
        *LANDED_SCHEMAS["flight_feed"].names,
        *LANDED_SCHEMAS["flight_details"].names,
        *COMPUTED_COLUMNS,
    ]
)


@dataclass(frozen=True)
class ExtractTableConfig:
    """Configuration of an extract output table. Columns are stored as strings, in the order listed.

    A column may be any attribute of the feed or of the details, a continent, or the distance.
    Rejected listings are written to `quarantine_path` if it is set.
    """

    output_path: str
    columns: Sequence[str] = FLIGHT_COLUMNS
    table_name: str = "flight"
    quarantine_path: str | None = None
    format: str = "csv"

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.columns) - EXTRACTABLE_COLUMNS):
            raise ValueError(
                f"Table {self.table_name} lists unknown columns: {', '.join(unknown)}"
            )
        if not self.columns or len(set(self.columns)) < len(self.columns):
            raise ValueError(
                f"Table {self.table_name} must list at least one column, each once"
            )

    def open(self, spark: SparkSession) -> SnapshotTable:
        """Open the current version of the table, which reflects the latest purge."""
        schema = build_snapshot_schema(**string_columns(tuple(self.columns)))
        return SnapshotTable(
            spark, current_folder(spark, self.output_path), schema, self.format
        )


@dataclass(frozen=True)
class EtlConfig:
    """The tables to extract, and the paths used by the transform and load steps."""

    tables: Sequence[ExtractTableConfig]
    transform_input: str
    transform_output: str
    load_input: str

    @property
    def flights(self) -> ExtractTableConfig:
        """The transform's input table. Uses the default settings if it is not an extract output."""
        matching_tables = (
            table for table in self.tables if table.output_path == self.transform_input
        )
        return next(matching_tables, ExtractTableConfig(self.transform_input))

    @classmethod
    def under(cls, root: str, columns: Sequence[str] = FLIGHT_COLUMNS) -> "EtlConfig":
        """Build the default configuration: `flight`, `rejected` and `indicators` under `root`."""
        table = ExtractTableConfig(
            f"{root}/flight", columns, quarantine_path=f"{root}/rejected"
        )
        return cls(
            [table], table.output_path, f"{root}/indicators", f"{root}/indicators"
        )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any], root: str) -> "EtlConfig":
        """Parse the `extract`, `transform` and `load` sections, resolving paths against `root`."""
        return cls(
            tables=[parse_extract_table(entry, root) for entry in settings["extract"]],
            transform_input=_resolve_path(settings["transform"]["input_path"], root),
            transform_output=_resolve_path(settings["transform"]["output_path"], root),
            load_input=_resolve_path(settings["load"]["input_path"], root),
        )


def parse_extract_table(entry: Mapping[str, Any], root: str) -> ExtractTableConfig:
    """Parse one entry of the `extract` list, resolving relative paths against `root`."""
    paths = {
        key: _resolve_path(path, root)
        for key, path in entry.items()
        if key.endswith("_path")
    }
    return ExtractTableConfig(**{**entry, **paths})


def read_config(spark: SparkSession, path: str, root: str) -> EtlConfig:
    """Read a JSON configuration from any file system that Spark can access."""
    text = "".join(row.value for row in spark.read.text(path, wholetext=True).take(1))
    try:
        return EtlConfig.from_settings(json.loads(text), root)
    except KeyError as error:
        raise ValueError(f"Configuration {path} lacks the setting {error}") from error
    except (TypeError, ValueError) as error:
        raise ValueError(f"Configuration {path} is not valid: {error}") from error


def _resolve_path(path: str, root: str) -> str:
    return (path if urlsplit(path).scheme else posixpath.join(root, path)).rstrip("/")
