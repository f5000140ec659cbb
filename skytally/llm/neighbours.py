"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Vectors are hash-partitioned by id into fixed-size shards, so frequent vectors do not cause skew.
Each shard is searched with one block of queries at a time, and the results are merged per query.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from skytally.llm.arrays import lists, expand_ranges
from skytally.llm.hnsw import Graph, draw_levels
from skytally.llm.runtime import keep, prepare_workers
from skytally.llm.tables import read_embeddings

_SHARD_KEYS = ["dimensions", "shard"]
_INDEX_SCHEMA = (
    "dimensions int, shard int, degree int, node int,"
    " vec_ids array<long>, vector array<double>, neighbours array<int>"
)
_MATCH_TYPE = pa.struct({"vec_id": pa.int64(), "score": pa.float64()})
_RESULT_SCHEMA = pa.schema({"query_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _index_shard(table: pa.Table, degree: int, ef_construction: int) -> pa.Table:
    # Duplicate vectors share a node; otherwise they would fill each other's neighbour lists.
    vectors, unique_idx = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    num_nodes = len(vectors)
    rng = np.random.default_rng(table["shard"][0].as_py())
    unique_to_node = rng.permutation(num_nodes)
    vectors = vectors[np.argsort(unique_to_node)]
    graph = Graph.build(
        vectors, draw_levels(num_nodes, degree, rng), degree, ef_construction
    )
    node, vec_id = np.unique(
        np.column_stack([unique_to_node[unique_idx], table["vec_id"]]), axis=0
    ).T
    return pa.table(
        {
            **{name: pa.repeat(table[name][0], num_nodes) for name in _SHARD_KEYS},
            "degree": np.full(num_nodes, degree, np.int32),
            "node": np.arange(num_nodes, dtype=np.int32),
            "vec_ids": lists(vec_id, node, num_nodes),
            "vector": lists(
                vectors.ravel(), np.arange(vectors.size) // vectors.shape[1], num_nodes
            ),
            "neighbours": pa.ListArray.from_arrays(graph.offsets, graph.neighbours),
        }
    )


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    ef_construction: int = 64,
) -> DataFrame:
    """Build and materialise an index of every valid `embedding`, with one row per graph node.

    Rows with a null `vec_id` are skipped, as are vectors that are null, empty or all zeros, or that
    contain a null, NaN or infinite value. Duplicate rows are indexed once and other columns are
    ignored. Empty input produces an empty index, which returns no matches.
    """
    prepare_workers(embeddings.sparkSession)
    vectors = _filter_valid_embeddings(embeddings)
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    sharded = vectors.withColumn(
        "shard", _hash_partition_id(num_shards)
    ).repartitionByRange(num_shards, *_SHARD_KEYS)
    grouped = sharded.groupBy(*_SHARD_KEYS)
    return keep(
        grouped.applyInArrow(
            lambda table: _index_shard(table, degree, ef_construction), _INDEX_SCHEMA
        )
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, ef_search: int
) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    neighbours = nodes["neighbours"].combine_chunks()
    vec_ids = nodes["vec_ids"].combine_chunks()
    degree = nodes["degree"][0].as_py()
    query_vectors = _to_matrix(queries)
    graph = Graph(
        _to_matrix(nodes),
        neighbours.offsets.to_numpy(),
        neighbours.values.to_numpy(),
        degree,
    )
    # Fetch one extra neighbour, since a query may match its own row.
    nearest = graph.search(query_vectors, k + 1, ef_search)
    query_idx = np.nonzero(nearest >= 0)[0]
    node_idx = nearest[nearest >= 0]
    # Sum in a fixed order so that identical vectors get exactly the same score in every shard.
    scores = sum(
        left[query_idx] * right[node_idx]
        for left, right in zip(query_vectors.T, graph.vectors.T)
    )
    offsets = vec_ids.offsets.to_numpy()
    hit_idx, vec_idx = expand_ranges(
        offsets[node_idx], np.minimum(np.diff(offsets)[node_idx], k + 1)
    )
    matches = pa.StructArray.from_arrays(
        [vec_ids.values.take(vec_idx), scores[hit_idx]], type=_MATCH_TYPE
    )
    return pa.table(
        [queries["vec_id"], lists(matches, query_idx[hit_idx], len(queries))],
        schema=_RESULT_SCHEMA,
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    ef_search: int = 128,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the approximate top `k` per valid query as `query_id`, `rank`, `vec_id` and `score`.

    Scores are exact inner products in double precision, and ties go to the smaller id. A query only
    matches vectors of the same dimension, and never a row with its own id. Queries are deduplicated
    by id, keeping the lexicographically smallest vector. A larger `ef_search` improves recall but
    takes longer.
    """
    prepare_workers(index.sparkSession)
    min_vector = F.min(struct("vector", "dimensions")).alias("query")
    queries = keep(
        _filter_valid_embeddings(queries)
        .groupBy("vec_id")
        .agg(min_vector)
        .select("vec_id", "query.*")
    )
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def group_by_shard_and_block(df: DataFrame):
        return df.repartition(
            2 * num_shards * num_blocks, *_SHARD_KEYS, "block"
        ).groupBy(*_SHARD_KEYS, "block")

    index_groups = group_by_shard_and_block(
        index.withColumn("block", _explode_partition_ids(num_blocks))
    )
    query_groups = group_by_shard_and_block(
        queries.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
            "shard", _explode_partition_ids(num_shards)
        )
    )
    shard_results = index_groups.cogroup(query_groups).applyInArrow(
        lambda nodes, block: _search_shard(nodes, block, k, ef_search),
        "query_id long, matches array<struct<vec_id: long, score: double>>",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        shard_results.select("query_id", inline("matches"))
        .filter(col("vec_id") != col("query_id"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_embeddings(spark, data_dir)
    return search_index(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0)
    )
