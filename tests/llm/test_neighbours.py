import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pushback.llm.neighbours import nearest_neighbours, recall
from pushback.llm.queries import embedding_neighbours
from pushback.llm.vantage_tree import TopKSearch, VantagePointTree
from pushback.sources.tables import create_literal_table
from tests.llm.brute_force import nearest


def embeddings(spark, rows):
    return create_literal_table(spark, rows, "vec_id long, embedding array<double>")


def generate_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, dimensions))[rng.integers(30, size=count)]
    vectors = centres + 0.2 * rng.normal(size=(count, dimensions))
    return (
        vectors
        / np.linalg.norm(vectors, axis=1, keepdims=True)
        * rng.uniform(0.97, 1, (count, 1))
    )


def test_relaxation_of_one_is_exact_and_larger_values_trade_recall_for_fewer_comparisons():
    vectors = generate_clustered_vectors(6000, 12)
    ids = np.arange(6000)
    scores = vectors[:200] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = np.argsort(-scores, axis=1)[:, :10]
    tree = VantagePointTree(ids, vectors, leaf_rows=32)
    exact, moderate, aggressive = (
        TopKSearch(tree, ids[:200], vectors[:200], 10, relaxation)
        for relaxation in (1, 2, 50)
    )

    def compute_recall(search: TopKSearch) -> float:
        return np.mean(
            [
                np.isin(expected_ids, actual_ids).mean()
                for expected_ids, actual_ids in zip(expected, search.ids)
            ]
        )

    assert np.array_equal(exact.ids, expected)
    assert scores.size / 2 > exact.compared > moderate.compared > aggressive.compared
    assert compute_recall(aggressive) < compute_recall(moderate) >= 0.9


def test_sharded_search_matches_brute_force_and_breaks_ties_by_smaller_id(spark):
    vectors = (
        np.random.default_rng(1).normal(size=(600, 5))
        * np.arange(1, 601)[:, None] ** 0.3
    )
    vectors[::3] = vectors[599]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = embeddings(spark, rows)
    queries_df = embeddings(spark, rows[::2])
    exact_df = nearest_neighbours(
        vectors_df, queries_df, k=7, relaxation=1, task_rows=280
    )
    actual = sorted(map(tuple, exact_df.collect()))
    expected = nearest(rows, rows[::2], 7)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )
    assert (
        recall(nearest_neighbours(vectors_df, queries_df, k=7, relaxation=2), exact_df)
        >= 0.9
    )


def test_full_recall_with_varying_norms_and_large_norm_outlier(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 16)) * rng.uniform(0.5, 2, (4000, 1))
    query_ids = np.arange(0, 4000, 20)
    vectors[7] *= 50
    pq.write_table(
        pa.table({"vec_id": range(4000), "embedding": vectors.tolist()}),
        tmp_path / "embeddings.parquet",
    )
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    top_k = np.argsort(-scores, axis=1)[:, :20]
    expected = [
        (query_id, vec_id)
        for query_id, ids in zip(query_ids.tolist(), top_k.tolist())
        for vec_id in ids
    ]
    actual = [
        (row.query_id, row.vec_id)
        for row in sorted(embedding_neighbours(spark, str(tmp_path)).collect())
    ]
    actual_recall = len(set(actual) & set(expected)) / len(expected)
    assert actual_recall == 1
    assert actual == expected


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = embeddings(
        spark, rows + list(enumerate(invalid_vectors, 10))
    ).selectExpr("*", "0 score", "0 rank", "0 shard")
    actual = sorted(map(tuple, nearest_neighbours(vectors_df, vectors_df).collect()))
    assert actual == [(1, 1, 2, -2.0), (1, 2, 2, -2.0), (2, 1, 1, -2.0)]


def test_empty_vectors_or_queries_return_no_rows(spark):
    non_empty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert (
        nearest_neighbours(non_empty_df, empty_df).count()
        == nearest_neighbours(empty_df, non_empty_df).count()
        == 0
    )
