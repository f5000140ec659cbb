"""Detect runs of consecutive equal values in each key's history (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lag,
    lead,
    max_by,
    min_by,
    struct,
)

from skytally.functions.clock import time_slot

_SLOT_SECONDS = 600


def _compute_bucket_runs(
    observations: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute the runs within each time bucket, numbered from 1 in `piece`."""
    bucket_window = Window.partitionBy(key, "slot").orderBy(*order_by)
    is_run_start = ~equal_null("value", lag("value").over(bucket_window))
    next_start = lead("valid_from").over(
        Window.partitionBy(key, "slot").orderBy("piece")
    )
    return (
        observations.withColumn("slot", time_slot(order_by[0], _SLOT_SECONDS))
        .withColumn("piece", count_if(is_run_start).over(bucket_window))
        .groupBy(key, "slot", "piece", "value")
        .agg(F.min(order_by[0]).alias("valid_from"), count("*").alias("observations"))
        .withColumn("valid_to", next_start)
    )


def _compute_bucket_boundaries(bucket_runs: DataFrame, key: str) -> DataFrame:
    """Compute each bucket's offset from `piece` to `version`, and the next bucket's start time."""
    buckets = bucket_runs.groupBy(key, "slot").agg(
        min_by("value", "piece").alias("first_value"),
        max_by("value", "piece").alias("last_value"),
        F.min("valid_from").alias("start"),
        count("*").alias("pieces"),
    )
    key_window = Window.partitionBy(key).orderBy("slot")
    continues_run = equal_null("first_value", lag("last_value").over(key_window))
    cumulative_runs = F.sum(col("pieces") - continues_run.cast("int")).over(key_window)
    return buckets.select(
        key,
        "slot",
        (cumulative_runs - col("pieces")).alias("offset"),
        lead("start").over(key_window).alias("next_slot_start"),
    )


def collapse_consecutive_runs(
    df: DataFrame, key: str, order_by: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `value_columns` into one row per run.

    `order_by` lists a timestamp column, then any tie-breakers. Duplicate rows count once. Each
    output row has the key, a 1-based `version`, the value columns, `valid_from`, `valid_to` (null
    for the last run) and an `observations` count.

    Runs are detected within ten-minute buckets and then merged using one summary row per bucket,
    so a hot key is spread over many tasks even if its value changes with every row.
    """
    observations = df.select(
        key, *order_by, struct(*value_columns).alias("value")
    ).distinct()
    bucket_runs = _compute_bucket_runs(observations, key, order_by)
    return (
        bucket_runs.join(_compute_bucket_boundaries(bucket_runs, key), [key, "slot"])
        .groupBy(key, (col("offset") + col("piece")).alias("version"), "value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_slot_start"), "slot").alias("valid_to"),
            F.sum("observations").alias("observations"),
        )
        .select(key, "version", "value.*", "valid_from", "valid_to", "observations")
    )
