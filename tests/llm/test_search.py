"""Tests comparing exact and approximate vector search with brute-force search."""

import math

import numpy as np
import pytest

from corpuslens.llm import jobs
from corpuslens.llm.exact_search import (
    segment_statistics,
    find_candidate_pairs,
    top_inner_products,
)
from corpuslens.llm.kmeans_tree import KMeansTree
from corpuslens.llm.tree_search import nearest_neighbours
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>"


def get_valid_vectors(rows: list[tuple]) -> list[tuple[int, np.ndarray]]:
    rows = [(i, v) for i, v in rows if i is not None and v is not None]
    rows = [
        (i, v) for i, v in rows if all(x is not None and math.isfinite(x) for x in v)
    ]
    dim = max((len(v) for _, v in rows), default=0)
    return [(i, np.array(v + [0.0] * (dim - len(v)))) for i, v in rows]


def brute_force_search(
    rows: list[tuple], cost_fn, every: int = 100, k: int = 10
) -> list[tuple]:
    return [
        (query_id, rank, i, cost)
        for query_id, query in sorted({i: v for i, v in rows if i % every == 0}.items())
        for top_k in [
            sorted((cost_fn(query, v), i) for i, v in rows if i != query_id)[:k]
        ]
        for rank, (cost, i) in enumerate(top_k, 1)
    ]


def distance(a: np.ndarray, b: np.ndarray) -> float:
    return math.sqrt(((a - b) ** 2).sum())


def recall(actual: list, expected: list) -> float:
    pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in pairs for row in expected] or [1])


def test_best_matches_equal_brute_force(spark, folder):
    rows = get_valid_vectors(corpus.read(folder, "embeddings", "vec_id", "embedding"))
    quantised = [(i, np.floor(1024 * v).astype(int)) for i, v in rows]
    expected = [
        (*row, -cost)
        for *row, cost in brute_force_search(quantised, lambda a, b: -(a @ b))
    ]
    assert sorted(jobs.best_matches(spark, folder).collect()) == expected


def test_exact_search_matches_brute_force_across_blocks(spark, many_partitions):
    rows = corpus.make_edge_case_embeddings()
    df = spark.createDataFrame(rows, SCHEMA)
    actual = top_inner_products(df.filter("vec_id % 3 = 0"), df, k=4, block_values=500)
    expected = brute_force_search(
        get_valid_vectors(rows), lambda a, b: -(a @ b), every=3, k=4
    )
    assert sorted(actual.collect()) == [(*row, -cost) for *row, cost in expected]


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    rows = [
        (0, [2**31, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**40, 0]),
        (4, [-(2**63), 0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    actual = sorted(top_inner_products(df.filter("vec_id = 0"), df).collect())
    expected = [(3, 2**63 - 1), (2, 2**61 + 2), (1, 2**61 + 1), (4, 1 - 2**63)]
    assert [(row.vec_id, row.score) for row in actual] == expected


@pytest.mark.parametrize("width", [1, 7, 64])
def test_bounds_prune_candidates_without_dropping_top_k_pairs(width):
    vectors = np.random.default_rng(0).normal(size=(520, width)).cumsum(axis=1)
    queries, rows = vectors[:20], vectors[20:]
    scores = queries @ rows.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    candidates = set(
        zip(
            *find_candidate_pairs(
                segment_statistics(queries), segment_statistics(rows), thresholds
            )
        )
    )
    assert candidates >= set(zip(*np.nonzero(scores >= thresholds[:, None])))
    assert len(candidates) < scores.size / 5


def test_approximate_neighbours_meet_recall_target_with_exact_distances(spark, folder):
    rows = get_valid_vectors(corpus.read(folder, "embeddings", "vec_id", "embedding"))
    rows = [(i, v) for i, v in rows if v.any()]
    expected = brute_force_search(rows, distance)
    actual = sorted(jobs.approximate_neighbours(spark, folder).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    vectors = dict(rows)
    assert all(
        row.score == distance(vectors[row.query_id], vectors[row.vec_id])
        for row in actual
    )
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )


def test_recall_holds_for_out_of_sample_queries_and_rows(
    spark, many_partitions, caplog
):
    rows = corpus.vectors(3000, 6)
    rows += [(5000 + i, rows[0][1]) for i in range(1500)]
    df = spark.createDataFrame(rows, SCHEMA)
    with caplog.at_level("INFO", "corpuslens"):
        actual = nearest_neighbours(
            df.filter("vec_id % 10 = 0"),
            df,
            leaf_size=4,
            max_fit_rows=900,
            max_calibration_queries=100,
            block_values=1800,
        ).collect()
    assert (
        recall(actual, brute_force_search(get_valid_vectors(rows), distance, every=10))
        >= 0.9
    )
    leaf_visits = int(caplog.text.partition("leaf_visits=")[2].partition(",")[0])
    assert leaf_visits < 60


def test_returns_all_neighbours_when_fewer_than_k(spark):
    rows = corpus.vectors(7, 3)
    df = spark.createDataFrame(rows, SCHEMA)
    actual = nearest_neighbours(df, df, recall=0.1, leaf_size=1)
    assert sorted(actual.collect()) == brute_force_search(
        get_valid_vectors(rows), distance, every=1
    )


@pytest.mark.parametrize("job", [jobs.best_matches, jobs.approximate_neighbours])
@pytest.mark.parametrize("ids", [[0], [1, 2, 3]])
def test_returns_empty_without_candidates_or_queries(spark, tmp_path, job, ids):
    assert job(
        spark, corpus.write(tmp_path, embeddings=[(i, [1.0, 2.0]) for i in ids])
    ).isEmpty()


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(1).normal(size=(500, 4))
    tree = KMeansTree(points, branching=4, leaf_size=8, seed=0)
    leaves = tree.leaves_of(points)
    for point, leaf in zip(points[:20], leaves):
        order = list(tree.best_bins(point))
        assert (
            order[0] == leaf
            and len(order) == len(set(order))
            and set(order) >= set(leaves)
        )
