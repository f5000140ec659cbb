"""Top-N, running totals and exact percentiles that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    floor,
    isnotnull,
    log1p,
    row_number,
    signum,
    when,
)

from skytally.operators.joins import lookup
from skytally.sources.scratch import materialize

_BLOCKS_PER_LOG_UNIT = 1000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with the 1-based row number in `place`.

    For `n` up to 1,000, Spark applies the group limit in each input partition before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)


def top_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, or the first row overall if `keys` is empty."""
    if not keys:
        return df.orderBy(*order_by).limit(1)
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def build_descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build a sort order of `measure` descending, then `tie_breakers` ascending, all nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def latest_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the latest row for each non-null key, according to `order_by`."""
    return top_row_per_group(
        df.filter(isnotnull(key)), [key], [desc(name) for name in order_by]
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add each group's running sum of `weight` as `position` and its overall sum as `total`.

    `block` must be a non-null bucketing of `order_by` that is non-decreasing in that order. Blocks
    are sorted independently, and only their sums are combined in one task. Keys must not be null.
    """
    df = materialize(df.withColumn("block", block))
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "block")
        .agg(F.sum(weight).alias("size"))
        .select(
            *keys,
            "block",
            (F.sum("size").over(group_window.orderBy("block")) - col("size")).alias(
                "offset"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup(df, offsets, [*keys, "block"])
        .withColumn("position", col("offset") + F.sum(weight).over(running_window))
        .drop("block", "offset")
    )


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative counts that `exact_percentile` needs to a histogram of distinct values."""
    block = floor(
        signum(value_column) * log1p(F.abs(value_column)) * _BLOCKS_PER_LOG_UNIT
    )
    return with_running_sum(histogram, keys, block, [value_column], col(count_column))


def exact_percentile(value_column: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the value at ascending rank ceil(percent * n / 100)."""
    return F.min(
        when(col("position") * 100 >= col("total") * percent, col(value_column))
    )
