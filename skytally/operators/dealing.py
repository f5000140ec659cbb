"""Repartitioning helpers that keep shuffle task size constant as a table grows.

Spark partially aggregates each input split before a shuffle. When grouping keys are nearly unique,
this saves nothing and holds the whole split in memory, so it is better to repartition first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import find_hot_keys, is_hot


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return the task count for at most `rows_per_task` rows each, with at least one per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(df.count() / rows_per_task), parallelism)


def preaggregate_hot_keys(
    df: DataFrame, key: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate hot keys so `df` can be repartitioned by `key` without skew.

    Hot-key rows that differ only in `sum_cols` are combined by summing those columns.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df
    grouped = df.filter(is_hot(key, hot_keys)).groupBy(*df.drop(*sum_cols).columns)
    aggregated = grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))
    return df.filter(~is_hot(key, hot_keys)).unionByName(aggregated)
