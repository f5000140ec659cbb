"""Session utilities for shipping operator code to workers and materialising intermediate results."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, broadcast, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import skytally
from skytally.sources.folders import new_scratch_path, working_folder, write_file

Batches = Iterator[pa.RecordBatch]
Materialiser = Callable[[DataFrame], DataFrame]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# At most about 100 MB in memory, for rows with a few numeric columns.
_MAX_BROADCAST_ENTRIES = 1_000_000

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and limit the Arrow batch size.

    Spark's default Arrow batch size assumes narrow rows. Unless the session sets its own limit,
    batches are capped at 2 MB, since processing a text batch takes many times its size in memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(skytally.__file__).parent
    # A package imported from an archive was submitted with the job, so executors already have it.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'code')}.zip"
        write_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers and apply `func` with `mapInArrow`."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Prepare the workers and wrap `func` as an Arrow UDF."""
    prepare_workers(SparkSession.active())
    return arrow_udf(func, return_type)


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a local relation from configuration rows, so that no worker is needed to read it."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Materialise `df` to shared storage and read it back, so that it survives executor loss.

    This truncates the lineage, so Spark is told to clean up the upstream shuffle files.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


def materialise_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialise a narrow lookup table with `keep`, for joining to full documents.

    The table is broadcast if its combined count of rows and array elements is within a fixed limit.
    This is far cheaper than shuffling every text, which the join would otherwise require.
    """
    lookup_df = keep(lookup_df)
    array_columns = [
        name for name, dtype in lookup_df.dtypes if dtype.startswith("array")
    ]
    array_sizes = [coalesce(array_size(name), lit(0)) for name in array_columns]
    num_entries = lookup_df.agg(F.sum(sum(array_sizes, lit(1)))).first()[0] or 0
    return broadcast(lookup_df) if num_entries <= _MAX_BROADCAST_ENTRIES else lookup_df


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a materialiser like `keep`, for results that are only needed inside the `with` block."""
    with working_folder(spark) as folder:
        yield lambda df: _write_and_reload(df, f"{folder}/{uuid.uuid4().hex}")
