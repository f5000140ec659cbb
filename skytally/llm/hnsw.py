"""Hierarchical navigable small-world (HNSW) graph for one shard (Malkov and Yashunin, 2016).

Similarity is the inner product. Nodes are numbered by descending level, so each layer is a prefix
of the nodes and node 0 is the entry point. Adjacency lists share one flat array: each node has
`2 * degree` slots for the bottom layer, then `degree` for every layer above, padded with -1.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from skytally.llm.arrays import expand_ranges, find_run_starts

_NONE = -1
_VALUES_PER_BLOCK = 1 << 20
_STEPS_PER_BEAM = 6


def _row_blocks(num_rows: int, values_per_row: int) -> list[np.ndarray]:
    blocks = np.array_split(
        np.arange(num_rows), num_rows * values_per_row // _VALUES_PER_BLOCK + 1
    )
    return [block for block in blocks if len(block)]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` largest scores, unsorted."""
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def _gather_columns(indices: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    return [np.take_along_axis(array, indices, axis=1) for array in arrays]


def _select_neighbours(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select `k` neighbours for each node using the paper's diversity heuristic.

    A candidate that is closer to an already selected neighbour than to the node is pruned as
    redundant, and only used to fill a slot that would otherwise stay empty.
    """
    width = candidates.shape[1]
    selected = np.empty((len(vectors), k), np.int32)
    for block in _row_blocks(len(vectors), width * max(width, vectors.shape[1])):
        ids = candidates[block]
        scores = np.einsum("nd,ncd->nc", vectors[block], vectors.take(ids, axis=0))
        scores[ids == _NONE] = -np.inf
        ids, scores = _gather_columns(
            np.argsort(-scores, axis=1, kind="stable"), ids, scores
        )
        candidate_vectors = vectors.take(ids, axis=0)
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = ids == _NONE
        for i in range(width - 1):
            pruned[:, i + 1 :] |= dominates[:, i, i + 1 :] & ~pruned[:, i, None]
        selected[block] = _gather_columns(
            np.argsort(pruned, axis=1, kind="stable")[:, :k], ids
        )[0]
    return selected


def _build_layer(
    vectors: np.ndarray, max_degree: int, num_candidates: int
) -> np.ndarray:
    """Insert nodes in order, add bidirectional edges to earlier nodes, and prune to `max_degree`.

    The nearest earlier nodes are found by matrix multiplication, which at shard scale outperforms
    graph traversal.
    """
    num_nodes = len(vectors)
    predecessors = np.full((num_nodes, num_candidates), _NONE)
    for block in _row_blocks(num_nodes, num_nodes):
        scores = vectors[block] @ vectors[: block[-1] + 1].T
        scores[:, block[0] :][block[:, None] <= block] = -np.inf
        nearest = _top_k_indices(scores, num_candidates)
        predecessors[block, : nearest.shape[1]] = np.where(
            nearest < block[:, None], nearest, _NONE
        )
    forward_edges = _select_neighbours(vectors, predecessors, max_degree // 2)

    src, column = np.nonzero(forward_edges != _NONE)
    dst = forward_edges[src, column]
    scores = np.empty(len(src))
    for block in _row_blocks(len(src), vectors.shape[1]):
        scores[block] = np.einsum("nd,nd->n", vectors[src[block]], vectors[dst[block]])
    nodes = np.concatenate([src, dst])
    neighbours = np.concatenate([dst, src])
    order = np.lexsort([-np.tile(scores, 2), nodes])
    node, rank = expand_ranges(0, np.bincount(nodes, minlength=num_nodes))
    candidates = np.full((num_nodes, num_candidates), _NONE)
    in_top_k = rank < num_candidates
    candidates[node[in_top_k], rank[in_top_k]] = neighbours[order][in_top_k]
    return _select_neighbours(vectors, candidates, max_degree)


def draw_levels(num_nodes: int, degree: int, rng: np.random.Generator) -> np.ndarray:
    """Sample node levels, sorted descending. Each layer has about `1 / degree` of the one below."""
    return np.sort(rng.geometric(1 - 1 / degree, num_nodes) - 1)[::-1]


class Graph(NamedTuple):
    """An HNSW graph. Node n's adjacency lists are in `neighbours[offsets[n] : offsets[n + 1]]`."""

    vectors: np.ndarray
    offsets: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(
        cls, vectors: np.ndarray, levels: np.ndarray, degree: int, num_candidates: int
    ) -> "Graph":
        """Build a graph from randomly ordered vectors, considering `num_candidates` per node."""
        offsets = np.concatenate([[0], np.cumsum((levels + 2) * degree)])
        graph = cls(vectors, offsets, np.full(offsets[-1], _NONE, np.int32), degree)
        for level in range(levels[0] + 1):
            slots = graph._slots(np.flatnonzero(levels >= level), level)
            num_nodes, width = slots.shape
            graph.neighbours[slots] = _build_layer(
                vectors[:num_nodes], width, max(num_candidates, width)
            )
        return graph

    def _slots(self, nodes: np.ndarray, level: int) -> np.ndarray:
        start = (level + 1) * self.degree if level else 0
        return self.offsets[nodes, None] + np.arange(start, (level + 2) * self.degree)

    def _discover(
        self, visited: np.ndarray, query_ids: np.ndarray, nodes: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Mark unvisited neighbours of `nodes` and return them as distinct (query, node) pairs."""
        visited_flat = visited.reshape(-1)
        stride = visited.shape[1]
        pairs = query_ids[:, None] * stride + self.neighbours.take(
            self._slots(nodes, level)
        )
        pairs = np.sort(pairs.compress(~visited_flat.take(pairs.ravel())))
        pairs = pairs[find_run_starts(pairs)]
        visited_flat[pairs] = True
        return np.divmod(pairs, stride)

    def _score(
        self, queries: np.ndarray, nodes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's slice of `nodes` and their inner products, as two padded matrices."""
        mask = np.arange(counts.max()) < counts[:, None]
        candidates = np.full(mask.shape, _NONE, np.int32)
        scores = np.full(mask.shape, -np.inf)
        slices = zip(queries, pairwise([0, *np.cumsum(counts).tolist()]))
        products = [
            self.vectors.take(nodes[a:b], axis=0).dot(query) for query, (a, b) in slices
        ]
        candidates[mask], scores[mask] = nodes, np.concatenate(products)
        return candidates, scores

    def _walk(
        self, queries: np.ndarray, beam: np.ndarray, scores: np.ndarray, level: int
    ) -> None:
        """Run a batched beam search on one layer, in place, until every beam node is expanded.

        Reselecting a beam costs more than expanding one node, so each step expands several.
        """
        active = np.arange(len(queries))
        # The extra column is the sentinel that empty slots (-1) index into.
        visited = np.zeros((len(queries), len(self.vectors) + 1), bool)
        visited[:, _NONE] = visited[active[:, None], beam] = True
        frontier = scores.copy()
        while len(active):
            best = _top_k_indices(
                frontier[active], max(beam.shape[1] // _STEPS_PER_BEAM, 1)
            )
            row, column = np.nonzero(frontier[active[:, None], best] > -np.inf)
            query_ids = active[row]
            positions = best[row, column]
            frontier[query_ids, positions] = -np.inf
            query_ids, nodes = self._discover(
                visited, query_ids, beam[query_ids, positions], level
            )
            counts = np.bincount(query_ids, minlength=len(queries))[active]
            candidates, new_scores = self._score(queries[active], nodes, counts)
            merged = [
                np.hstack([old[active], new])
                for old, new in (
                    (scores, new_scores),
                    (frontier, new_scores),
                    (beam, candidates),
                )
            ]
            top_k = _gather_columns(_top_k_indices(merged[0], beam.shape[1]), *merged)
            scores[active], frontier[active], beam[active] = top_k
            active = active[top_k[1].max(axis=1) > -np.inf]

    def search(self, queries: np.ndarray, k: int, beam_width: int) -> np.ndarray:
        """Return each query's approximate `k` nearest nodes using beam search, padded with -1."""
        max_level = int(self.offsets[1] - self.offsets[0]) // self.degree - 2
        beam_width = max(beam_width, k)
        nearest = np.empty((len(queries), k), np.int32)
        for block in _row_blocks(
            len(queries), 2 * self.degree * queries.shape[1] + beam_width
        ):
            beam = np.full((len(block), beam_width), _NONE, np.int32)
            scores = np.full(beam.shape, -np.inf)
            beam[:, 0], scores[:, 0] = 0, queries[block] @ self.vectors[0]
            for level in range(max_level, -1, -1):
                width = self.degree if level else beam_width
                self._walk(queries[block], beam[:, :width], scores[:, :width], level)
            nearest[block] = _gather_columns(_top_k_indices(scores, k), beam)[0]
        return nearest
