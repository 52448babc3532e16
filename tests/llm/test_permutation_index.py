"""Tests for inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from pennytrail.llm import jobs
from pennytrail.llm.permutation_index import PermutationIndex
from tests.llm.corpus import with_colliding_columns
from tests.support import create_df, to_pandas, read_sample_table


def vectors(spark, rows):
    return with_colliding_columns(
        create_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )


def recall(results, matrix, k=20):
    recalls = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        scores = matrix @ matrix[query_id]
        assert list(neighbours["rank"]) == list(range(1, k + 1))
        assert neighbours["score"].is_monotonic_decreasing
        assert np.allclose(
            neighbours["score"], scores[neighbours["vec_id"]], rtol=1e-12
        )
        scores[query_id] = -np.inf
        recalls.append(
            np.mean(scores[neighbours["vec_id"]] >= np.sort(scores)[-k] - 1e-12)
        )
    return np.mean(recalls)


@pytest.mark.parametrize("shape", ["unit", "any length", "a third are copies"])
def test_recall_on_random_vectors(spark, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(12_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if shape == "any length":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    if shape == "a third are copies":
        matrix[::3] = matrix[0]
    df = vectors(spark, enumerate(matrix))
    queries = df.where("vec_id % 100 = 0")
    actual = to_pandas(PermutationIndex.build(df).search(queries, block_rows=50))
    assert actual["query_id"].nunique() == 120
    assert recall(actual, matrix) >= 0.97


def test_reranking_meets_target_recall_on_high_dimensional_vectors(spark):
    matrix = np.random.default_rng(4).normal(size=(9000, 384))
    df = vectors(spark, enumerate(matrix))
    index = PermutationIndex.build(df, segment_rows=4096)
    queries = df.where("vec_id % 100 = 0")
    assert index.segments.count() > 2
    assert 0.95 <= recall(to_pandas(index.search(queries)), matrix) < 1
    assert recall(to_pandas(index.search(queries, recall=1)), matrix) == 1


def test_job_returns_neighbours_for_every_twentieth_vector(spark, large_dir):
    table = read_sample_table(large_dir, "embeddings").sort_by("vec_id")
    actual = to_pandas(jobs.nearest_vectors(spark, large_dir))
    assert set(actual["query_id"]) == set(range(0, len(table), 20))
    assert recall(actual, np.array(table["embedding"].to_pylist())) >= 0.97


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [2.0, 1.0]),
        (5, [2.0]),
        (5, [-9.0, 0.0]),
    ]
    df = vectors(
        spark,
        [
            *valid_rows,
            (6, [-1e300, 1e300]),
            (None, [5.0, 5.0]),
            *enumerate(invalid_vectors, 10),
        ],
    )
    actual = PermutationIndex.build(df).search(df.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 5, 2.0),
        (0, 2, 7, 2.0),
        (0, 3, 6, -1e300),
    ]


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, given):
    df = vectors(spark, given)
    assert PermutationIndex.build(df).search(df).collect() == []
