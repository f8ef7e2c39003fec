"""Test nearest-neighbour graph construction and search against brute-force inner products."""

from __future__ import annotations

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.samples import add_conflicting_columns
from tests.samples import create_df_from_tuples
from tillhouse.llm.neighbour_graph import build_graph
from tillhouse.llm.neighbour_search import search_graph


def create_vectors_df(spark, rows):
    return create_df_from_tuples(spark, "vec_id long, embedding array<float>", rows)


def generate_mixed_vectors() -> np.ndarray:
    """Generate random vectors with varying norms, a tight cluster, and one third identical vectors."""
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(2600, 32)) * rng.uniform(0.7, 1.3, (2600, 1))
    cluster = scattered[0] + rng.normal(0, 0.02, (400, 32))
    vectors = np.concatenate([scattered, cluster, np.tile(scattered[1], (1500, 1))])
    return rng.permutation(vectors).astype(np.float32).astype(float)


def test_search_reaches_90_percent_recall_with_exact_scores(spark):
    matrix = generate_mixed_vectors()
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    graph = build_graph(vectors_df, shard_rows=1600)
    results_by_query = defaultdict(list)
    recalls = []
    for query, *result in collect_sorted_rows(
        search_graph(graph, vectors_df.filter("vec_id % 20 = 0"), beam=60)
    ):
        results_by_query[query].append(result)
    for query in range(0, len(matrix), 20):
        scores = (matrix * matrix[query]).sum(axis=1)
        scores[query] = -inf
        ranks, ids, actual_scores = zip(*results_by_query[query])
        assert ranks == tuple(range(1, 21)) and actual_scores == pytest.approx(
            scores[list(ids)], 1e-12
        )
        assert sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id)) == list(ids)
        recalls.append(len({*ids} & {*np.argsort(-scores, kind="stable")[:20]}) / 20)
    assert graph.shards == 2 and np.mean(recalls) >= 0.9


def test_nn_descent_converges_from_random_edges_to_nearest_neighbours(spark):
    matrix = np.random.default_rng(2).normal(size=(1500, 8))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    true_neighbours = np.argsort(-matrix @ matrix.T)[:, 1:11]
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))

    def compute_recall(rounds: int) -> float:
        nodes_df = build_graph(vectors_df, degree=10, max_rounds=rounds).nodes
        edges = collect_sorted_rows(nodes_df, "node", "neighbours")
        return (
            sum(
                len({*neighbours} & {*true_neighbours[node]})
                for node, neighbours in edges
            )
            / true_neighbours.size
        )

    assert compute_recall(0) < 0.2 and compute_recall(5) > 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (4, [1.0, -0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = add_conflicting_columns(
        create_vectors_df(spark, rows), "vector", "node", "rank", "score"
    )
    assert_rows_equal(
        search_graph(
            build_graph(vectors_df),
            vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3)"),
        ),
        [
            (1, 1, 2, 2),
            (1, 2, 3, 2),
            (1, 3, 4, 1),
            (4, 1, 2, 2),
            (4, 2, 3, 2),
            (4, 3, 1, 1),
        ],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_fewer_than_two_vectors_returns_no_neighbours(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert search_graph(build_graph(vectors_df), vectors_df).isEmpty()
