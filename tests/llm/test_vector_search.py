"""Test bit-sliced index and vantage-point tree search against brute-force k-NN."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tagtrail.llm.bit_slices import build_bit_sliced_index, find_top_inner_products
from tagtrail.llm.queries import cosine_neighbours, highest_inner_products
from tagtrail.llm.sql import HIGHEST_INNER_PRODUCTS
from tagtrail.llm.vantage_trees import (
    build_vantage_trees,
    find_nearest_neighbours,
    compute_recall,
    tune_relaxation,
)
from tests.llm.support import run_duckdb_query, table
from tests.support import assert_same_rows, collect_sorted_tuples

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 0.0],
    [math.nan, 1.0, 1.0],
    [-math.inf, 1.0, 1.0],
]


def create_vectors_df(spark, rows):
    return table(spark, list(rows), "vec_id bigint, embedding array<double>")


def inner_product(a, b) -> int:
    return sum(
        math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b, strict=True)
    )


def cosine(a, b) -> float:
    return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))


def brute_force_knn(known: dict, query_ids, score_fn, k=5) -> list[tuple]:
    hits = []
    for query_id in sorted(query_ids):
        query = known[query_id]
        candidates = [
            (-score_fn(query, v), vec_id)
            for vec_id, v in known.items()
            if vec_id != query_id and len(v) == len(query)
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return hits


@pytest.fixture(scope="module")
def known() -> dict[int, list[float]]:
    """Return random vectors by ID. About a third are identical, and a few have a different dimension."""
    rng = np.random.default_rng(0)
    vectors = {
        vec_id: (rng.normal(size=3) * 10 ** rng.uniform(-2, 1)).tolist()
        for vec_id in range(-50, 850)
    }
    vectors |= dict.fromkeys(range(0, 850, 3), [0.5, -0.25, 2.0])
    return vectors | {1001: [1.0, 2.0], 1002: [-3.0, 0.5], 1008: [1.0]}


@pytest.fixture(scope="module")
def awkward(spark, known):
    """Return a DataFrame of the known vectors plus invalid vectors, null and duplicate IDs, and colliding column names."""
    rows = [
        *known.items(),
        *enumerate(INVALID_VECTORS, 2002),
        (None, [1.0, 1.0, 1.0]),
        (7, known[7]),
        (7, [1e3, 0.0, 0.0]),
    ]
    return create_vectors_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("shard", "dims", "score", "rank")}
    )


def test_bit_sliced_index_returns_exact_top_k(spark, known, awkward):
    vectors_df = awkward.unionByName(
        create_vectors_df(spark, [(3003, [0.0] * 3)]), allowMissingColumns=True
    )
    index = build_bit_sliced_index(vectors_df, rows_per_shard=200)
    result_df = find_top_inner_products(
        index, vectors_df.filter("vec_id % 7 = 0"), queries_per_block=50
    )
    valid_vectors = known | {3003: [0.0] * 3}
    assert collect_sorted_tuples(result_df) == brute_force_knn(
        valid_vectors,
        [vec_id for vec_id in valid_vectors if vec_id % 7 == 0],
        inner_product,
    )


def test_raises_when_scores_overflow_int64(spark):
    with pytest.raises(Exception, match="too large"):
        build_bit_sliced_index(create_vectors_df(spark, [(0, [1e30])]))
    vectors_df = create_vectors_df(spark, [(0, [1e9]), (1, [1e9])])
    with pytest.raises(Exception, match="too large"):
        find_top_inner_products(
            build_bit_sliced_index(vectors_df), vectors_df
        ).collect()


def test_outlier_scores_are_exact_within_int64_range(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(70, 3)).tolist()))
    vectors |= {70: [1e12, 0.5, -1.0], 71: [0.25, -3e11, 2.0]}
    vectors_df = create_vectors_df(spark, vectors.items())
    assert collect_sorted_tuples(
        find_top_inner_products(build_bit_sliced_index(vectors_df), vectors_df)
    ) == brute_force_knn(vectors, vectors, inner_product)


def test_exact_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        highest_inner_products(spark, data_dir),
        run_duckdb_query(data_dir, HIGHEST_INNER_PRODUCTS),
    )


def test_vantage_trees_are_exact_without_relaxation(spark, known, awkward):
    vectors_df = awkward.unionByName(
        create_vectors_df(spark, [(3003, [0.0] * 3)]), allowMissingColumns=True
    )
    index = build_vantage_trees(vectors_df, rows_per_shard=300, leaf_size=4)
    actual = collect_sorted_tuples(
        find_nearest_neighbours(
            index, vectors_df.filter("vec_id % 7 = 0"), queries_per_block=50
        )
    )
    expected = brute_force_knn(
        known, [vec_id for vec_id in known if vec_id % 7 == 0], cosine
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=1e-14
    )


def test_cosine_is_stable_at_extreme_magnitudes(spark):
    vectors_df = create_vectors_df(
        spark, [(0, [1e300, 1e300]), (1, [1e-300, 0.0]), (2, [-3.0, -3.0])]
    )
    result_df = find_nearest_neighbours(
        build_vantage_trees(vectors_df), vectors_df.filter("vec_id = 0"), relaxation=50
    )
    assert collect_sorted_tuples(result_df, "vec_id", "score") == [
        (1, pytest.approx(0.5**0.5)),
        (2, pytest.approx(-1)),
    ]


def test_high_relaxation_lowers_recall_and_is_rejected_by_tuning(spark):
    vectors_df = create_vectors_df(
        spark, enumerate(np.random.default_rng(1).normal(size=(2000, 16)).tolist())
    )
    index = build_vantage_trees(vectors_df, leaf_size=8)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    approx_df = find_nearest_neighbours(index, queries_df, relaxation=40)
    assert (
        approx_df.count() == 500
        and compute_recall(approx_df, find_nearest_neighbours(index, queries_df)) < 0.8
    )
    assert tune_relaxation(index, queries_df, relaxations=(1.2, 40)) == 1.2


def test_approximate_query_meets_recall_target(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in run_duckdb_query(data_dir, "FROM embeddings")
    }
    exact_pairs = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], cosine
        )
    }
    actual = collect_sorted_tuples(
        cosine_neighbours(spark, data_dir), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(exact_pairs) and len(
        exact_pairs & {hit[:2] for hit in actual}
    ) >= 0.9 * len(exact_pairs)
    assert all(
        score == pytest.approx(cosine(vectors[query_id], vectors[vec_id]), abs=1e-14)
        for query_id, vec_id, score in actual
    )


def test_handles_empty_and_single_row_input(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(0, [1.0])])
    assert find_top_inner_products(
        build_bit_sliced_index(empty_df), single_row_df
    ).isEmpty()
    assert find_top_inner_products(
        build_bit_sliced_index(single_row_df), single_row_df
    ).isEmpty()
    trees = build_vantage_trees(empty_df)
    assert find_nearest_neighbours(
        trees, empty_df, relaxation=tune_relaxation(trees, empty_df)
    ).isEmpty()
