"""File-based tables with explicit schemas, either unpartitioned or partitioned by date and hour.

Concurrent writes to a table are not supported.
"""

import dataclasses
import datetime as dt
import logging
import re
import secrets
from collections.abc import Collection, Sequence
from contextlib import suppress
from typing import ClassVar, TypeVar

from pyspark.sql import (
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lpad,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

from skytally.operators.snapshots import (
    Snapshot,
    in_snapshots,
    get_latest_snapshot,
    snapshots_of,
)
from skytally.schemas import SNAPSHOT_COLUMNS
from skytally.session import configured
from skytally.sources import folders

log = logging.getLogger(__name__)

AnyTable = TypeVar("AnyTable", bound="Table")

FORMATS = ("parquet", "orc", "json", "csv")

# CSV files are stored as pipe-delimited UTF-8 with a header.
_CSV_OPTIONS = {"sep": "|", "encoding": "UTF-8", "header": True}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# Multiline CSV files are not splittable across tasks, so cap the number of records per file.
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}

# Maximum open files per task. Columnar formats need much larger buffers than text formats.
_MAX_OPEN_FILES = {"parquet": 32, "orc": 32, "json": 256, "csv": 256}
# A copy skips the shuffle if doing so adds at most one output file per this many rows.
_ROWS_PER_EXTRA_FILE = 5_000

_BYTES_PER_MICRO_BATCH = 256 * 2**30
# By default a stream skips files a week older than its latest file, such as restored or moved ones.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
SNAPSHOT_PARTITION_PATTERN = re.compile(
    r"date=([0-9]{4}-[0-9]{2}-[0-9]{2})/hour=([01][0-9]|2[0-3])"
)


@dataclasses.dataclass(frozen=True)
class Table:
    """A file or directory of files read with an explicit schema.

    Set `one_file_per_partition` only if partitions stay small regardless of data volume.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"
    one_file_per_partition: bool = False
    shuffled: bool = dataclasses.field(default=True, compare=False)

    partitions: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"Format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )

    def create(self) -> None:
        """Create the table directory so that it can be read before the first write."""
        folders.make_folder(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all rows, failing on any CSV header or record that does not match the schema."""
        return self._load(self._reader(), [self.path])

    def snapshots(self) -> set[Snapshot]:
        """Return the snapshots present in the table."""
        return snapshots_of(self.read())

    def read_snapshots(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Read the rows of the given snapshots."""
        return self.read().filter(in_snapshots(snapshots))

    def newest(self) -> Snapshot | None:
        """Return the latest non-empty snapshot, scanning any date partitions newest first."""
        df = self.read()
        for date_partition in reversed(
            folders.glob_paths(self.spark, self.path, "date=*")
        ):
            date = lit(date_partition.removeprefix("date=")).try_cast("date")
            if latest_snapshot := get_latest_snapshot(df.filter(col("date") == date)):
                return latest_snapshot
        return get_latest_snapshot(df)

    def read_newest(self) -> DataFrame:
        """Read the latest snapshot, filtering on literals so that Spark can prune the scan."""
        latest_snapshot = self.newest()
        return self.read_snapshots([latest_snapshot] if latest_snapshot else [])

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once, in bounded micro-batches."""
        reader = self.spark.readStream.format(self.format).schema(self.schema)
        reader = reader.options(
            **self.read_options(), **_stream_options(files_per_batch)
        )
        if not folders.is_file(self.spark, self.path):
            return reader.load(self.path)
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return reader.load(f"{parent_dir}{separator}{{{file_name}}}")

    def stream_changes(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the `date` and `hour` of the rows added to the table."""
        return self.stream(files_per_batch).select(*SNAPSHOT_COLUMNS)

    def unshuffled(self: AnyTable) -> AnyTable:
        """Return this table configured to skip the rebalance shuffle on write."""
        return dataclasses.replace(self, shuffled=False)

    def for_copy_of(self: AnyTable, df: DataFrame) -> AnyTable:
        """Return this table, `unshuffled` unless writing `df` that way creates many small files.

        The check scans the partition columns of `df`, so it suits data read directly from files.
        """
        file_stats_df = df.groupBy(
            spark_partition_id().alias("task"), *self.partitions
        ).count()
        file_stats_df = file_stats_df.withColumn(
            "open", count("*").over(Window.partitionBy("task"))
        )
        extra_file_count = count("*") - count_distinct(struct(*self.partitions))
        has_few_extra_files = extra_file_count * _ROWS_PER_EXTRA_FILE <= F.sum("count")
        skip_shuffle = file_stats_df.agg(
            has_few_extra_files & (F.max("open") <= _MAX_OPEN_FILES[self.format])
        ).first()[0]
        return self.unshuffled() if skip_shuffle else self

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        # A unique attempt ID stops this write from committing files left behind by a killed job.
        attempt_id = secrets.randbelow(2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        self._save(writer, "append")

    def append_new(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, making retries idempotent."""
        if folders.glob_paths(self.spark, self.path, "[!._]*"):
            df = df.join(self.read_beside(df), list(key_columns), "left_anti")
        self.append(df)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions that `df` would be written to."""
        return self.read()

    def read_options(self) -> dict[str, object]:
        """Return the reader options for the table's file format."""
        return _CSV_READ_OPTIONS if self.format == "csv" else {}

    def _reader(self) -> DataFrameReader:
        reader = self.spark.read.format(self.format).schema(self.schema)
        return reader.options(**self.read_options())

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.load(paths)

    def _write_options(self) -> dict[str, object]:
        if self.format != "csv":
            return {}
        if len(self.schema) - len(self.partitions) == 1:
            # A null in a single-column file would be written as a blank line, which readers skip.
            return {**_CSV_WRITE_OPTIONS, "nullValue": '""'}
        return _CSV_WRITE_OPTIONS

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.schema.names)
        if self.one_file_per_partition:
            # File creation dominates the cost, so spread it across all cores even for small data.
            df = df.repartition(
                self.spark.sparkContext.defaultParallelism, *self.partitions
            )
        elif self.shuffled:
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            df = df.hint("rebalance", *self.partitions)
        writer = df.write.format(self.format).options(**self._write_options())
        return writer.partitionBy(*self.partitions)

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        # Concurrent writers let a task keep one file open per partition instead of sorting rows.
        # Spark falls back to sorting as soon as the number of open files reaches this limit.
        concurrent_writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(
                _MAX_OPEN_FILES[self.format] + 1
            )
        }
        with configured(self.spark, {} if self.shuffled else concurrent_writer_conf):
            writer.save(self.path, mode=mode)


class DailyTable(Table):
    """A table partitioned by `date=YYYY-MM-DD`."""

    partitions = ("date",)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        Spark writes to a staging directory and then replaces each partition directory as a whole.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        self._save(writer, "overwrite")

    def copy_in(self, df: DataFrame) -> None:
        """Like `replace`, but skip the shuffle where possible for data read directly from files."""
        self.for_copy_of(df).replace(df)

    def read_beside(self, df: DataFrame) -> DataFrame:
        dates = [row.date for row in df.select("date").distinct().collect()]
        return self.read().filter(col("date").isin(dates))


class SnapshotTable(DailyTable):
    """A table partitioned by `date=YYYY-MM-DD/hour=HH`."""

    partitions = SNAPSHOT_COLUMNS

    def snapshots(self) -> set[Snapshot]:
        """Return the snapshots that have a partition directory, even an empty one."""
        return self._snapshots_in("date=*")

    def read_snapshots(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Read the given snapshots without listing the files of other partitions."""
        paths = [self._folder(snapshot) for snapshot in self._present(snapshots)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self._load(self._reader().option("basePath", self.path), paths)

    def newest(self) -> Snapshot | None:
        """Return the latest non-empty snapshot, checking partition directories newest first."""
        if not folders.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no table at {self.path}")
        for date_partition in reversed(
            folders.glob_paths(self.spark, self.path, "date=*")
        ):
            for snapshot in sorted(self._snapshots_in(date_partition), reverse=True):
                if not self.read_snapshots([snapshot]).isEmpty():
                    return snapshot
        return None

    def stream_changes(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the `date` and `hour` of each new file, including files with no rows.

        Files are only listed, never opened.
        """
        reader = self.spark.readStream.format("binaryFile")
        reader = reader.schema(f"{_BINARY_FILE_SCHEMA}, date date, hour int")
        reader = reader.options(
            ignoreMissingFiles=True, **_stream_options(files_per_batch)
        )
        return reader.load(self.path).select(*SNAPSHOT_COLUMNS)

    def replace(self, df: DataFrame, snapshots: Collection[Snapshot] = ()) -> None:
        """Overwrite the snapshots present in `df`.

        Existing `snapshots` with no rows in `df` are truncated. All others are left unchanged.
        """
        files_before_write = {
            snapshot: self._files(snapshot) for snapshot in self._present(snapshots)
        }
        super().replace(df)
        for snapshot, files in files_before_write.items():
            if self._files(snapshot) == files:
                empty_df = empty_dataframe(self.spark, self.schema).drop(
                    *SNAPSHOT_COLUMNS
                )
                writer = empty_df.write.format(self.format).options(
                    **self._write_options()
                )
                writer.save(self._folder(snapshot), mode="overwrite")

    def read_beside(self, df: DataFrame) -> DataFrame:
        return self.read_snapshots(snapshots_of(df))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        padded_hour = lpad(col("hour").cast("string"), 2, "0")
        return super()._writer(df.withColumn("hour", padded_hour))

    def _snapshots_in(self, date_pattern: str) -> set[Snapshot]:
        partition_paths = folders.glob_paths(
            self.spark, self.path, f"{date_pattern}/hour=*"
        )
        return set(filter(None, map(_parse_partition_path, partition_paths)))

    def _present(self, snapshots: Collection[Snapshot]) -> list[Snapshot]:
        date_partitions = {f"date={snapshot.date}" for snapshot in snapshots}
        existing_snapshots = {
            snapshot
            for partition in date_partitions
            for snapshot in self._snapshots_in(partition)
        }
        return sorted(existing_snapshots.intersection(snapshots))

    def _folder(self, snapshot: Snapshot) -> str:
        return f"{self.path}/date={snapshot.date}/hour={snapshot.hour:02d}"

    def _files(self, snapshot: Snapshot) -> list[str]:
        return folders.glob_paths(self.spark, self._folder(snapshot), "*")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with `schema` that the optimiser recognises as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def _stream_options(files_per_batch: int | None) -> dict[str, object]:
    if files_per_batch:
        return {**_UNLIMITED_FILE_AGE_OPTIONS, "maxFilesPerTrigger": files_per_batch}
    return {**_UNLIMITED_FILE_AGE_OPTIONS, "maxBytesPerTrigger": _BYTES_PER_MICRO_BATCH}


def _parse_partition_path(name: str) -> Snapshot | None:
    if match := SNAPSHOT_PARTITION_PATTERN.fullmatch(name):
        with suppress(ValueError):
            return Snapshot(dt.date.fromisoformat(match[1]), int(match[2]))
    log.warning("Ignoring %s, which does not name a snapshot", name)
    return None
