"""Truncate lineage by writing a DataFrame to the shared directory and reading it back.

The stored copy survives executor loss. Unlike a checkpoint, it also gives the query planner
actual size statistics instead of estimates that would compound across iterations.
"""

from functools import partial

from pyspark.sql import DataFrame

from skytally.session import run_concurrently
from skytally.sources.folders import new_scratch_path


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch path as Parquet and return the stored copy."""
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )
