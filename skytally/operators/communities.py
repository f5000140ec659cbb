"""Louvain-style community detection by greedy modularity optimisation.

The algorithm alternates two parallel steps: merge communities into a larger neighbour, then move
individual nodes to their best neighbouring community. Both use joins and partial aggregations.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct, when, xxhash64

from skytally.sources.scratch import materialize

log = logging.getLogger(__name__)


def _with_volume(members: DataFrame) -> DataFrame:
    """Add the `volume` of each node's community: the sum of its members' `strength`."""
    return members.withColumn(
        "volume", F.sum("strength").over(Window.partitionBy("community"))
    )


def _join_link_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Join each edge to its source node's membership and its target's community (`other`)."""
    targets = members.select("node", "community", "volume").toDF(
        "target", "other", "other_volume"
    )
    return edges.join(targets, "target").join(members, "node")


def _merge_communities(
    edges: DataFrame, members: DataFrame, total_weight: float
) -> DataFrame:
    """Merge each community into the larger neighbour with the highest modularity gain, if any."""
    gain = F.sum("weight") - col("volume") * col("other_volume") / total_weight
    # Merging in one direction of a strict ordering prevents two communities from swapping labels.
    is_larger = "(other_volume, xxhash64(other), other) > (volume, xxhash64(community), community)"
    merge_targets = (
        _join_link_communities(edges, members)
        .filter(is_larger)
        .groupBy("community", "volume", "other", "other_volume")
        .agg(gain.alias("gain"))
        .filter("gain > 0")
        .groupBy("community")
        .agg(max_by("other", struct("gain", xxhash64("other"))).alias("joins"))
    )
    return members.join(merge_targets, "community", "left").select(
        "node", "strength", coalesce("joins", "community").alias("community")
    )


def _move_nodes(edges: DataFrame, members: DataFrame, total_weight: float) -> DataFrame:
    """Move each node to its best community. `fit` is its pre-move contribution to modularity."""
    is_internal = col("other") == col("community")
    adjusted_volume = col("other_volume") - when(
        is_internal, col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") * adjusted_volume / total_weight
    contribution = (
        col("weight") - col("strength") * col("other_volume") / total_weight
    ) / total_weight
    return (
        _join_link_communities(edges, members)
        .groupBy("node", "strength", "community", "other", "other_volume")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node", "strength")
        .agg(
            max_by("other", struct(gain, is_internal, "other")).alias("community"),
            F.sum(when(is_internal, contribution)).alias("fit"),
        )
    )


def modularity_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return each `node` with its `community` and `strength` (weighted degree).

    Edges are undirected and have a `source`, a different `target` and a positive `weight`. The
    search stops when an iteration improves modularity by less than `min_gain`, and the best
    assignment found is returned. The result is deterministic for integer weights.
    """
    adjacency_expr = (
        "stack(4, source, target, weight, target, source, weight, "
        "source, source, 0d, target, target, 0d) AS (node, target, weight)"
    )
    # Zero-weight self-loops make each node's current community one of its candidates.
    adjacency = materialize(
        edges.withColumn("weight", col("weight").cast("double"))
        .selectExpr(adjacency_expr)
        .groupBy("node", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    total_weight = adjacency.agg(F.sum("weight")).first()[0]
    strengths = adjacency.groupBy("node").agg(F.sum("weight").alias("strength"))
    members = materialize(
        strengths.selectExpr("*", "node AS community", "strength AS volume")
    )

    best_members = members
    best_modularity = -1.0
    gain = min_gain
    while total_weight and gain >= min_gain:
        merged = materialize(
            _with_volume(_merge_communities(adjacency, members, total_weight))
        )
        members = materialize(
            _with_volume(_move_nodes(adjacency, merged, total_weight))
        )
        modularity = members.agg(F.sum("fit")).first()[0]
        gain = modularity - best_modularity
        if gain > 0:
            best_members, best_modularity = merged, modularity
    log.info("Found communities with a modularity of %.3f", best_modularity)
    return best_members.select("node", "community", "strength")
