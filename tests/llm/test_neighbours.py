"""Test HNSW nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from skytally.llm.hnsw import Graph, draw_levels
from skytally.llm.neighbours import build_index, nearest_neighbours, search_index
from tests.llm.corpora import read_sample_rows, with_clashing_columns

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def embeddings(spark, rows) -> DataFrame:
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return with_clashing_columns(spark, pa.Table.from_pylist(records, SCHEMA))


def recall(neighbours_df: DataFrame, vectors: np.ndarray) -> float:
    """Return recall@20 with every 20th vector as a query, asserting that scores are exact."""
    scores = vectors[::20].astype(float) @ vectors.astype(float).T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    ground_truth = np.argsort(-scores.round(9), kind="stable")[:, :20]
    rows = sorted(neighbours_df.collect())
    assert [row.rank for row in rows] == list(range(1, 21)) * len(scores)
    exact_scores = [scores[row.query_id // 20, row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    return np.mean([row.vec_id in ground_truth[row.query_id // 20] for row in rows])


def test_recall_on_sample_data(spark, medium_dir):
    rows = sorted(
        read_sample_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert recall(nearest_neighbours(spark, medium_dir), vectors) >= 0.95


def test_recall_across_shards_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4500, 32)) * rng.lognormal(0, 0.4, (4500, 1))).astype(
        "f4"
    )
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, enumerate(vectors))
    index_df = build_index(embeddings_df, shard_rows=1500)
    neighbours_df = search_index(
        index_df, embeddings_df.filter("vec_id % 20 = 0"), block_rows=120
    )
    assert index_df.select("shard").distinct().count() == 3
    assert recall(neighbours_df, vectors) >= 0.95


def test_recall_on_full_shard_of_random_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8292, 64))
    queries, vectors = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [100]
    )
    graph = Graph.build(vectors, draw_levels(len(vectors), 16, rng), 16, 64)
    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    neighbours = graph.search(queries, 20, 128)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        >= 0.9
    )


def test_search_takes_far_fewer_steps_than_beam_width(monkeypatch):
    rng = np.random.default_rng(0)
    queries, vectors = np.split(rng.normal(size=(2020, 32)), [20])
    graph = Graph.build(vectors, draw_levels(len(vectors), 16, rng), 16, 64)
    step_levels, original_slots = [], Graph._slots

    def slots_spy(self, nodes, level):
        step_levels.append(level)
        return original_slots(self, nodes, level)

    monkeypatch.setattr(Graph, "_slots", slots_spy)
    neighbours = graph.search(queries, 20, 128)
    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    assert 0 < step_levels.count(0) < 32
    assert all(len(set(nodes)) == 20 for nodes in neighbours)
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        >= 0.99
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 1]),
        (3, [2, 1]),
        (4, [2, -9]),
        (6, [-1, 0]),
    ]
    embeddings_df = embeddings(
        spark, [*rows, (None, [9, 9]), (7, [9, 9, 9]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id = 0 OR vec_id >= 7")
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 2),
        (0, 2, 4, 2),
        (0, 3, 5, 2),
        (0, 4, 6, -1),
    ]


def test_empty_table_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    assert search_index(build_index(empty_df), empty_df).collect() == []
