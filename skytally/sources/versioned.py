"""Versioned Parquet tables where each write adds a `version=N` directory and deletes no files.

A version is committed once Spark writes its `_SUCCESS` marker. An interrupted job therefore leaves
the table unchanged, and in-progress readers keep a consistent view. Concurrent writes to a table
are not supported.
"""

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from skytally.sources import folders
from skytally.sources.tables import empty_dataframe

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# High-end estimate of a stored value's size, used when assigning new keys to cohorts.
_BYTES_PER_VALUE = 12
# With fewer keys, file overhead would dominate a cohort's size.
_MIN_COHORT_KEYS = 64
# A cohort this many times smaller than the target size is cheap to rewrite just to add keys.
_SMALL_COHORT = 16


def _parse_partition_numbers(folder: str) -> list[int]:
    return [int(number) for number in re.findall(r"=([0-9]+)", folder)]


def _list_committed_versions(spark: SparkSession, path: str) -> set[int]:
    return {
        _parse_partition_numbers(marker)[0]
        for marker in folders.glob_paths(spark, path, "version=*/_SUCCESS")
    }


def next_version_folder(spark: SparkSession, path: str) -> str:
    """Return an unused directory for the next version of the table at `path`."""
    existing_versions = (
        _parse_partition_numbers(folder)[0]
        for folder in folders.glob_paths(spark, path, "version=*")
    )
    return f"{path}/version={max(existing_versions, default=0) + 1}"


def current_version_folder(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version at `path`, or None if there is none."""
    versions = _list_committed_versions(spark, path)
    return f"{path}/version={max(versions)}" if versions else None


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version, falling back to `path`."""
    return current_version_folder(spark, path) or path


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a full new version of the table at `path` and read it back."""
    spark = df.sparkSession
    version_dir = next_version_folder(spark, path)
    df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(version_dir)
    return spark.read.schema(df.schema).parquet(version_dir)


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest version published at `path`, or return None if there is none."""
    version_dir = current_version_folder(spark, path)
    return spark.read.parquet(version_dir) if version_dir else None


@dataclass(frozen=True)
class KeyedTable:
    """A large copy-on-write table that supports batch upserts on a non-null key.

    Keys inserted together are grouped into cohorts: `cohort=N` partitions of about `cohort_bytes`.
    A large batch is range-partitioned by `recency`, a SQL expression for when a key was last
    active. A merge rewrites only the cohorts that contain its keys. Flights last only hours, so
    these are the most recent cohorts, and only the key column is scanned in the rest of the table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    cohort_bytes: int = 2**27
    recency: str = "0"

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first merge."""
        return self._read(self._cohorts().values()).drop("cohort")

    def read_beside(self, batch_df: DataFrame) -> DataFrame:
        """Read the current rows of only the cohorts that contain a key from `batch_df`."""
        return self._read(
            self._holding_keys_of(batch_df, self._cohorts()).values()
        ).drop("cohort")

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert a batch that has the table's schema.

        `merge_fn` receives the union of existing and new rows and returns the merged rows for each
        key. If it ignores row order and duplicates, merges are order-independent and idempotent.
        """
        cohorts = self._cohorts()
        affected_cohorts = self._holding_keys_of(batch_df, cohorts)
        keys_df = batch_df.groupBy(self.key).agg(
            F.max(expr(self.recency)).alias("recency")
        )
        new_keys_df = keys_df.join(
            self._read(affected_cohorts.values()), self.key, "left_anti"
        )
        bytes_per_key = _BYTES_PER_VALUE * len(self.schema)
        new_key_count = new_keys_df.count()

        latest_cohort = max(cohorts, default=0)
        max_bytes = self.cohort_bytes // (
            1 if latest_cohort in affected_cohorts else _SMALL_COHORT
        )
        target_cohort = latest_cohort + 1
        if cohorts and new_key_count:
            if (
                folders.size_in_bytes(self.spark, cohorts[latest_cohort])
                + new_key_count * bytes_per_key
                <= max_bytes
            ):
                target_cohort, affected_cohorts[latest_cohort] = (
                    latest_cohort,
                    cohorts[latest_cohort],
                )

        existing_df = self._read(affected_cohorts.values())
        key_cohorts_df = existing_df.groupBy(self.key).agg(
            F.min("cohort").alias("cohort")
        )
        num_partitions = math.ceil(
            new_key_count / max(self.cohort_bytes // bytes_per_key, _MIN_COHORT_KEYS)
        )
        if num_partitions > 1:
            partitioned_df = new_keys_df.repartitionByRange(
                num_partitions, "recency", self.key
            )
            key_cohorts_df = key_cohorts_df.union(
                partitioned_df.select(self.key, spark_partition_id() + target_cohort)
            )
        merged_df = (
            merge_fn(existing_df.drop("cohort").unionByName(batch_df))
            .join(key_cohorts_df, self.key, "left")
            .select(
                *self.schema.names,
                coalesce("cohort", lit(target_cohort)).alias("cohort"),
            )
        )
        if len(affected_cohorts) + num_partitions > 1:
            merged_df = merged_df.hint("rebalance", "cohort")
        writer = merged_df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
            "cohort"
        )
        writer.parquet(next_version_folder(self.spark, self.path))

    def superseded(self) -> list[str]:
        """List directories that new readers no longer use, for cleanup by storage lifecycle rules."""
        cohort_paths = folders.glob_paths(self.spark, self.path, "version=*/cohort=*")
        return sorted(
            {f"{self.path}/{name}" for name in cohort_paths}
            - set(self._cohorts().values())
        )

    def _cohorts(self) -> dict[int, str]:
        """Map each cohort to its directory in the latest committed version that wrote it."""
        committed_versions = _list_committed_versions(self.spark, self.path)
        partitions = sorted(
            map(
                _parse_partition_numbers,
                folders.glob_paths(self.spark, self.path, "version=*/cohort=*"),
            )
        )
        return {
            cohort: f"{self.path}/version={version}/cohort={cohort}"
            for version, cohort in partitions
            if version in committed_versions
        }

    def _holding_keys_of(
        self, batch_df: DataFrame, cohorts: dict[int, str]
    ) -> dict[int, str]:
        keys_df = batch_df.select(self.key).distinct()
        matched_df = (
            self._read(cohorts.values())
            .join(keys_df, self.key, "left_semi")
            .select("cohort")
        )
        return {
            row.cohort: cohorts[row.cohort] for row in matched_df.distinct().collect()
        }

    def _read(self, cohort_paths: Iterable[str]) -> DataFrame:
        schema = StructType(list(self.schema)).add("cohort", "integer")
        if paths := list(cohort_paths):
            reader = self.spark.read.schema(schema).option("basePath", self.path)
            return reader.parquet(*paths).select(*schema.names)
        return empty_dataframe(self.spark, schema)
