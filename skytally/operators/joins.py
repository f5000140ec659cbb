"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from skytally.functions.clock import time_slot

# Keys with about 20,000 rows or more are hot. Missing one affects performance, not correctness.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_MIN_SAMPLED_ROWS = 20
_MAX_HOT_KEYS = 1000

_MAX_BROADCAST_HASHES = 1_000_000
_AS_OF_SLOT_SECONDS = 60


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Sample `df` and return up to 1,000 of the hottest values of `key`, which may include null."""
    counts = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    hot_key_counts = counts.filter(col("count") >= _HOT_KEY_MIN_SAMPLED_ROWS).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_key_counts.take(_MAX_HOT_KEYS)]


def is_hot(key: str, hot_keys: Sequence) -> Column:
    """Return a predicate for whether `key` is in `hot_keys`. It never evaluates to null."""
    matches_non_null = col(key).isin([value for value in hot_keys if value is not None])
    return (
        isnull(key) | matches_non_null
        if None in hot_keys
        else isnotnull(key) & matches_non_null
    )


def _split_by_hot_keys(
    df: DataFrame, key: str, hot_keys: Sequence
) -> tuple[DataFrame, DataFrame]:
    return df.filter(is_hot(key, hot_keys)), df.filter(~is_hot(key, hot_keys))


def _join_lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    return facts.join(lookup_df, list(keys), how).select(
        *facts.columns, *lookup_columns
    )


def lookup(
    facts: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a narrow or fairly small lookup table with one row per key.

    Spark broadcasts the table if it is small enough, and otherwise splits skewed partitions at
    run time. Skew join optimization requires both sides to come directly from a shuffle, but a
    table that was just aggregated by the join keys would skip its shuffle. Wrapping the keys in
    a no-op expression keeps that shuffle in the plan.
    """
    reshuffled = lookup_df.withColumns({key: greatest(key, key) for key in keys})
    return _join_lookup(facts, reshuffled, keys, how)


def skew_aware_lookup(
    facts: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Sequence,
    how: str = "left",
) -> DataFrame:
    """Like `lookup`, for a table that is too large to be shuffled a second time.

    Facts with `hot_keys` avoid a shuffle through a broadcast join to just those keys' lookup rows,
    one per key. The remaining facts are shuffled to match the table's existing partitioning.
    """
    if not hot_keys:
        return _join_lookup(facts, lookup_df, [key], how)
    hot_facts, other_facts = _split_by_hot_keys(facts, key, hot_keys)
    hot_lookup, other_lookup = _split_by_hot_keys(lookup_df, key, hot_keys)
    return _join_lookup(other_facts, other_lookup, [key], how).union(
        _join_lookup(hot_facts, broadcast(hot_lookup), [key], how)
    )


def prefilter_by_batch_keys(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter `df` to a superset of the rows matching `batch`, to reduce shuffle volume.

    For batches of up to a million rows, the 8-byte key hashes are broadcast in a semi join. For
    larger batches, `df` is returned unfiltered.
    """
    if batch.count() > _MAX_BROADCAST_HASHES:
        return df
    hashes = batch.select(xxhash64(key).alias("wanted"))
    return df.join(broadcast(hashes), xxhash64(key) == col("wanted"), "left_semi")


def _forward_fill_versions(
    facts: DataFrame, versions: DataFrame, *keys: str
) -> DataFrame:
    """Add the latest `version` as of each fact's `moment`, using a running max over the union."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_first("moment"), asc_nulls_first("is_fact"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        facts.withColumn("is_fact", lit(True))
        .unionByName(versions, allowMissingColumns=True)
        .withColumn("version", F.max("version").over(running_window))
        .filter("is_fact")
        .drop("is_fact")
    )


def _forward_fill_versions_by_bucket(
    facts: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    """Forward-fill versions for hot keys, first across one-minute buckets and then within each."""
    bucket = time_slot("moment", _AS_OF_SLOT_SECONDS)
    fact_times = (
        facts.select(key, "moment").dropna().distinct().withColumn("slot", bucket)
    )
    versions = versions.groupBy(key, "moment").agg(F.max("version").alias("version"))
    versions = versions.withColumn("slot", bucket)
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_start_versions = (
        versions.unionByName(fact_times, allowMissingColumns=True)
        .groupBy(key, "slot")
        .agg(F.max("version").alias("version"))
        .withColumn("version", F.max("version").over(preceding_window))
    )
    bucket_versions = versions.unionByName(
        bucket_start_versions, allowMissingColumns=True
    )
    filled_versions = _forward_fill_versions(
        fact_times, bucket_versions, key, "slot"
    ).drop("slot")
    return lookup(facts, filled_versions, [key, "moment"])


def as_of(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    cutoff: Column,
    order_by: Sequence[str],
    hot_keys: Sequence,
) -> DataFrame:
    """Left as-of join each fact to its key's latest version at or before `cutoff`.

    `order_by` lists the version timestamp column, then any tie-breakers. Fact-version pairs are
    never generated, so the work is linear, and the history of each hot key is split across tasks.
    """
    value_columns = [
        *order_by,
        *(name for name in versions.columns if name not in (key, *order_by)),
    ]
    facts = facts.withColumn("moment", cutoff)
    versions = versions.filter(isnotnull(key)).select(
        key, col(order_by[0]).alias("moment"), struct(*value_columns).alias("version")
    )
    hot_facts, other_facts = _split_by_hot_keys(facts, key, hot_keys)
    hot_versions, other_versions = _split_by_hot_keys(versions, key, hot_keys)
    matched = _forward_fill_versions(other_facts, other_versions, key)
    if hot_keys:
        matched = matched.unionByName(
            _forward_fill_versions_by_bucket(hot_facts, hot_versions, key)
        )
    return matched.select("*", "version.*").drop("moment", "version")
