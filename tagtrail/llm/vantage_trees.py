"""Nearest-neighbour search by cosine similarity, with one vantage-point tree per shard.

This follows Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (1993).
The metric is Euclidean distance between unit vectors, which gives the same ranking as cosine similarity. Each node
splits its points at their median distance from a vantage point. By the triangle inequality, the distance from a query
to a subtree's bounding shell is a lower bound on its distance to any point in that subtree. The search prunes the
subtree if that bound times `relaxation` exceeds the current k-th best distance. A relaxation of 1 gives exact results.
Larger values prune more, and may miss neighbours.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, try_divide, xxhash64

from tagtrail.llm import vector_shards
from tagtrail.llm.tables import Workspace
from tagtrail.llm.vector_shards import (
    QUERIES_PER_BLOCK,
    ROWS_PER_SHARD,
    Arrays,
    Hits,
    compute_num_partitions,
    filter_valid_vectors,
)

RELAXATIONS = (6.0, 4.0, 2.5, 1.5)

# Upper bounds on the floating-point error in a cosine and in a distance derived from it.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


def build_vantage_trees(
    vectors: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, leaf_size: int = 64
) -> DataFrame:
    """Index the vectors (`vec_id`, `embedding`) and return the materialised table of trees.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite component.
    Duplicate ids keep the lexicographically smallest vector. Other columns are ignored.
    """
    arrays_ddl = "ids array<bigint>, points array<double>, vantage array<double>, shells array<double>"
    valid_vectors = filter_valid_vectors(vectors, allow_zero=False)
    build_fn = partial(_build_tree, leaf_size=leaf_size)
    return vector_shards.build_shards(
        valid_vectors,
        compute_num_partitions(vectors, rows_per_shard),
        build_fn,
        arrays_ddl,
    )


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.0,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score` (cosine similarity).

    Queries (`vec_id`, `embedding`) are filtered and deduplicated like the indexed vectors. Every vector of the same
    dimension is a candidate, except the one with the query's own id. Ties are broken by the smaller id. Queries with
    no candidates produce no rows.
    """
    if relaxation < 1:
        raise ValueError("The relaxation must be at least 1.")

    def search_shard(shard: Arrays, query_ids: np.ndarray, matrix: np.ndarray) -> Hits:
        return _TreeSearch(shard, query_ids, matrix, k, relaxation).run()

    valid_queries = filter_valid_vectors(queries, allow_zero=False)
    n_blocks = compute_num_partitions(queries, queries_per_block)
    return vector_shards.search_shards(
        index, valid_queries, n_blocks, search_shard, "double", k
    )


def compute_recall(approximate_hits: DataFrame, exact_hits: DataFrame) -> float:
    """Return the fraction of `exact_hits` that are also in `approximate_hits`, or 1 if `exact_hits` is empty."""
    joined = exact_hits.select("query_id", "vec_id").join(
        approximate_hits, ["query_id", "vec_id"], "left"
    )
    return joined.agg(
        coalesce(try_divide(count("rank"), count("*")), lit(1.0))
    ).first()[0]


def tune_relaxation(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    min_recall: float = 0.97,
    sample_size: int = 200,
    relaxations: Sequence[float] = RELAXATIONS,
) -> float:
    """Return the largest of `relaxations` that reaches `min_recall`, or 1 if none does.

    Recall is measured against an exact search of the whole index, on at most `sample_size` queries sampled by id hash.
    """
    workspace = Workspace(index.sparkSession)
    sample = workspace.save(
        filter_valid_vectors(queries, allow_zero=False)
        .orderBy(xxhash64("vec_id"))
        .limit(sample_size)
    )
    exact_hits = workspace.save(find_nearest_neighbours(index, sample, k))
    largest_first = sorted(relaxations, reverse=True)
    passing = (
        value
        for value in largest_first
        if compute_recall(find_nearest_neighbours(index, sample, k, value), exact_hits)
        >= min_recall
    )
    best_relaxation = next(passing, 1.0)
    workspace.keep_only()
    return best_relaxation


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are unaffected."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _build_tree(ids: np.ndarray, matrix: np.ndarray, leaf_size: int) -> Arrays:
    """Build a complete binary tree in which node `i` has children `2i` and `2i + 1`, with the points in leaf order.

    `vantage` holds each internal node's vantage point. `shells` holds, for every node, the minimum and maximum
    distance of its points from its parent's vantage point.
    """
    points = _rescale_rows(matrix)
    unit_vectors = points / _row_norms(points)[:, None]
    n_leaves = 1 << ((len(ids) - 1) // max(2, leaf_size)).bit_length()
    order = np.arange(len(ids))
    spans = {1: (0, len(ids))}
    vantage = np.zeros((n_leaves, unit_vectors.shape[1]))
    shells = np.zeros((2 * n_leaves, 2))
    for node in range(1, n_leaves):
        start, end = spans[node]
        # The last point is the farthest from the parent's vantage point, and extreme points give the best splits.
        vantage[node] = unit_vectors[order[end - 1]]
        distances = _cosine_to_distance(unit_vectors[order[start:end]] @ vantage[node])
        by_distance = np.argsort(distances, kind="stable")
        half = (end - start) // 2
        order[start:end] = order[start:end][by_distance]
        shells[2 * node : 2 * node + 2] = distances[
            by_distance[[[0, half - 1], [half, -1]]]
        ]
        spans[2 * node], spans[2 * node + 1] = (start, start + half), (
            start + half,
            end,
        )
    return {
        "ids": ids[order],
        "points": points[order],
        "vantage": vantage,
        "shells": shells,
    }


class _TreeSearch:
    """Vectorised top-k search of one tree for a block of queries."""

    def __init__(
        self,
        shard: Arrays,
        query_ids: np.ndarray,
        matrix: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        dims = matrix.shape[1]
        self._ids = shard["ids"]
        self._points = shard["points"].reshape(-1, dims)
        self._vantage = shard["vantage"].reshape(-1, dims)
        self._shells = shard["shells"].reshape(-1, 2)
        self._query_ids = query_ids
        self._queries = _rescale_rows(matrix)
        self._relaxation = relaxation
        self._point_norms, self._query_norms = _row_norms(self._points), _row_norms(
            self._queries
        )
        self._scores = np.full((len(matrix), k), -np.inf)
        self._found = np.zeros((len(matrix), k), np.int64)

    def run(self) -> Hits:
        """Scan the leaf each query falls in to get an initial search radius, then all other unpruned leaves."""
        all_queries = np.arange(len(self._queries))
        for first_pass in (True, False):
            self._descend(
                1,
                0,
                len(self._ids),
                all_queries,
                np.ones(len(all_queries), bool),
                first_pass,
            )
        query_indices, ranks = np.nonzero(np.isfinite(self._scores))
        return (
            query_indices,
            self._found[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def _descend(
        self,
        node: int,
        start: int,
        end: int,
        active_queries: np.ndarray,
        in_node: np.ndarray,
        first_pass: bool,
    ):
        if not len(active_queries):
            return
        if node >= len(self._vantage):
            self._scan(np.arange(start, end), active_queries[in_node == first_pass])
            return
        distance = _cosine_to_distance(
            self._queries[active_queries]
            @ self._vantage[node]
            / self._query_norms[active_queries]
        )
        is_inside = distance <= self._shells[2 * node, 1]
        middle = (start + end) // 2
        for child, span, in_child in (
            (2 * node, (start, middle), is_inside),
            (2 * node + 1, (middle, end), ~is_inside),
        ):
            min_distance, max_distance = self._shells[child]
            lower_bound = (
                np.maximum(min_distance - distance, distance - max_distance)
                - _DISTANCE_TOLERANCE
            )
            should_visit = (
                in_child
                if first_pass
                else lower_bound * self._relaxation
                <= _cosine_to_distance(self._scores[active_queries, -1])
            )
            self._descend(
                child,
                *span,
                active_queries[should_visit],
                (in_node & in_child)[should_visit],
                first_pass
            )

    def _scan(self, leaf_points: np.ndarray, active_queries: np.ndarray) -> None:
        """Merge a leaf's points into the top-k results of the active queries.

        The matrix product is only used to select candidates. Its rounding error depends on a point's position, so
        candidates are rescored pair by pair to ensure that identical vectors get identical scores.
        """
        approx_scores = self._queries[active_queries] @ self._points[leaf_points].T
        approx_scores /= np.outer(
            self._query_norms[active_queries], self._point_norms[leaf_points]
        )
        is_not_self = self._ids[leaf_points] != self._query_ids[active_queries, None]
        is_candidate = is_not_self & (
            approx_scores >= self._scores[active_queries, -1:] - _COSINE_TOLERANCE
        )
        has_candidates = is_candidate.any(axis=1)
        active_queries = active_queries[has_candidates]
        is_candidate = is_candidate[has_candidates]
        rows, columns = np.nonzero(is_candidate)
        query_indices = active_queries[rows]
        point_indices = leaf_points[columns]
        dot_products = (self._queries[query_indices] * self._points[point_indices]).sum(
            axis=1
        )
        exact_scores = np.full(is_candidate.shape, -np.inf)
        exact_scores[rows, columns] = dot_products / (
            self._query_norms[query_indices] * self._point_norms[point_indices]
        )
        scores = np.hstack([self._scores[active_queries], exact_scores])
        neighbour_ids = np.hstack(
            [
                self._found[active_queries],
                np.broadcast_to(self._ids[leaf_points], exact_scores.shape),
            ]
        )
        top_k = np.lexsort((neighbour_ids, -scores))[:, : self._scores.shape[1]]
        self._scores[active_queries], self._found[active_queries] = (
            np.take_along_axis(values, top_k, 1) for values in (scores, neighbour_ids)
        )
