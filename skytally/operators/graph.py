"""Graph algorithms as joins and aggregations over an edge table with `source` and `target`.

A node's edges are always partially aggregated and never collected in one task, so high-degree nodes
do not cause skew. Iterations are checkpointed to shared storage, which truncates query plans and
lets a job recover from the last checkpoint after executor loss.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    when,
)

from skytally.operators.joins import lookup
from skytally.sources.scratch import materialize, materialize_concurrently

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, the smallest node it can reach.

    Edges are treated as undirected, and each combination of `group_cols` is a separate graph.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They repeatedly halve paths, so long chains converge quickly.
    """
    high = col("high")
    low = col("low")
    lowest = col("lowest")

    def with_min_neighbour(links: DataFrame, node_col: str) -> DataFrame:
        neighbours = links.groupBy(*group_cols, high.alias(node_col)).agg(
            F.min(low).alias("lowest")
        )
        return lookup(links, neighbours, [*group_cols, node_col])

    links = edges.select(
        *group_cols,
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    links = materialize(
        links.filter(high != low).distinct().withColumn("moved", lit(True))
    )
    while not links.filter("moved").isEmpty():
        large_star = with_min_neighbour(links, "low").select(
            *group_cols,
            high,
            coalesce(lowest, low).alias("low"),
            lowest.isNotNull().alias("moved"),
        )
        small_star = with_min_neighbour(large_star, "high").select(
            *group_cols,
            when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
            (col("moved") | (low != lowest)).alias("moved"),
        )
        grouped = small_star.groupBy(*group_cols, high, low)
        links = materialize(grouped.agg(bool_or("moved").alias("moved")))
    nodes = explode(array(high, low)).alias("node")
    return links.select(*group_cols, nodes, low.alias("component")).distinct()


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its PageRank `score` over edges that have a positive `weight`.

    Dangling nodes (those with no outgoing edges) distribute their score uniformly. Their combined
    score is tracked by a virtual null node, which receives a copy of every edge into a dangling
    node. Each iteration is then a single join and sum, with no separate pass for dangling nodes.
    """
    edges = materialize(edges)
    endpoints = stack(
        lit(2), "source", col("weight").cast("double"), "target", lit(0.0)
    )
    nodes = materialize(
        edges.select(endpoints.alias("node", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("outgoing"))
    )
    is_dangling = col("outgoing") == 0
    node_count, dangling_count = nodes.agg(count("*"), count_if(is_dangling)).first()
    uniform_prob = 1 / max(node_count, 1)

    transitions = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .select("source", "target", (col("weight") / col("outgoing")).alias("share"))
        .union(nodes.select(lit(None), "node", lit(uniform_prob)))
    )
    dangling = nodes.filter(is_dangling).select(col("node").alias("target"))
    to_dangling = transitions.join(dangling, "target", "left_semi").withColumn(
        "target", lit(None)
    )
    transitions = materialize(transitions.unionByName(to_dangling))

    uniform_score = when(isnull("node"), dangling_count).otherwise(1) * uniform_prob
    scores = (
        transitions.select(col("target").alias("node"))
        .distinct()
        .withColumn("score", uniform_score)
    )
    new_score = ((1 - damping) * uniform_score + damping * col("received")).alias(
        "score"
    )
    for iteration in range(1, iterations + 1):
        scores = (
            scores.join(transitions, equal_null("node", "source"))
            .groupBy(col("target").alias("node"))
            .agg(expr("sum(score * share) AS received"))
            .select("node", new_score)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < iterations:
            scores = materialize(scores)
    return scores.filter(isnotnull("node"))


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Compute the minimum `hops` and `distance` from each `start` to each reachable `node`.

    Edges have a non-negative `length`. The two metrics are minimised independently using
    Bellman-Ford, relaxing only the edges of nodes that improved in the previous iteration.
    """
    # Zero-cost self-loops carry each node's state forward, so an iteration reads its input once.
    adjacency_expr = (
        "stack(3, source, target, 1, length, source, source, 0, 0d, target, target, 0, 0d)"
        " AS (node, target, hop, length)"
    )
    initial_paths = start_nodes.selectExpr(
        "start", "start AS node", "0 AS hops", "0d AS distance", "true AS improved"
    )
    adjacency, paths = materialize_concurrently(
        edges.selectExpr(adjacency_expr).distinct(), initial_paths
    )

    is_self_loop = col("hop") == 0
    distance = F.min(col("distance") + col("length"))
    agg_exprs = [
        F.min(col("hops") + col("hop")).alias("hops"),
        distance.alias("distance"),
        # A node's hop count is minimal on first visit, so only its distance can improve afterwards.
        (~equal_null(distance, F.min(when(is_self_loop, col("distance"))))).alias(
            "improved"
        ),
    ]
    while not paths.filter("improved").isEmpty():
        for _ in range(_CHECKPOINT_INTERVAL):
            candidates = paths.join(adjacency, "node").filter(
                is_self_loop | col("improved")
            )
            paths = candidates.groupBy("start", col("target").alias("node")).agg(
                *agg_exprs
            )
        paths = materialize(paths)
    return paths.drop("improved")
