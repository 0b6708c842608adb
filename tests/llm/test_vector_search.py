import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import kd_tree, plans
from shoptrail.llm.vector_search import quantize, find_top_inner_products
from shoptrail.workspace import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql, assert_rows


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def run_vector_search(spark, vectors, queries, **options):
    return find_top_inner_products(
        with_clashing_columns(
            create_local_df(spark, vectors, "vec_id long, vector array<long>")
        ),
        with_clashing_columns(
            create_local_df(spark, queries, "query_id long, vector array<long>")
        ),
        **options,
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        plans.nearest_embeddings(spark, medium_tables),
        plans.NEAREST_EMBEDDINGS_SQL,
        medium_tables,
    )


def test_sharded_search_handles_ties_and_skew(spark, as_if_large):
    points = np.random.default_rng(0).integers(-3, 4, size=(300, 3))
    points[::3] = [3, 3, 3]
    vectors = list(enumerate(points.tolist(), -20))
    result_df = run_vector_search(
        spark, vectors, vectors[::2], k=7, leaf_size=4, task_components=150
    )
    assert_rows(result_df, brute_force_top_k(vectors, vectors[::2], 7))


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    valid_vectors = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, [5]),
        (5, []),
    ]
    vectors = [
        *valid_vectors,
        valid_vectors[1],
        (4, [6]),
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
    ]
    assert_rows(
        run_vector_search(spark, vectors, vectors),
        brute_force_top_k(valid_vectors, valid_vectors, 10),
    )


@pytest.mark.parametrize(
    ("vectors", "queries"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_without_candidate_pairs(spark, vectors, queries):
    assert run_vector_search(spark, vectors, queries).collect() == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[-0.0001, 0.5], [math.nan], [-math.inf, 1.0], [None], None]
    quantized_df = create_local_df(spark, zip(embeddings), "x array<float>").select(
        quantize(F.col("x"))
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [-1, 512],
        None,
        None,
        None,
        None,
    ]


def test_bounding_boxes_and_initial_lower_bound_prune_search():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, size=(20_000, 3)).astype(float)
    queries = rng.integers(-9, 9, size=(20, 3)).astype(float)
    tree = kd_tree.build_tree(np.arange(len(points)), points, leaf_size=16)
    top_k = kd_tree.TopKAccumulator(
        5, np.full(20, kd_tree.LOWEST), np.full(20, kd_tree.HIGHEST)
    )
    num_scored = kd_tree.search(tree, queries, top_k)
    assert np.array_equal(top_k.scores, -np.sort(-queries @ points.T)[:, :5])
    assert num_scored < 0.02 * len(points) * len(queries)
    bounded_top_k = kd_tree.TopKAccumulator(5, top_k.scores[:, -1], top_k.ids[:, -1])
    assert kd_tree.search(tree, queries, bounded_top_k) < num_scored
    assert np.array_equal(bounded_top_k.results()[1], top_k.ids[:, :-1].ravel())
