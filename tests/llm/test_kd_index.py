"""Tests for exact vector search against brute-force scoring of all pairs."""

import math
from collections import defaultdict

import numpy as np
import pytest

from pennytrail.llm import jobs, jobs_sql, kd_tree
from pennytrail.llm.kd_index import KDIndex, quantise_vectors
from tests.llm.corpus import run_corpus_sql, with_colliding_columns
from tests.support import assert_same_rows, create_df


def clamp_to_long(value):
    return min(max(value, kd_tree.LOWEST), kd_tree.HIGHEST)


def brute_force_search(rows, query_stride, k):
    vectors = [
        (vec_id, [clamp_to_long(math.floor(64 * x)) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    candidates = defaultdict(list)
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        scores = (
            (sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        )
        candidates[query_id] += [(-clamp_to_long(score), n) for score, n in scores]
    return sorted(
        (query_id, rank, vec_id, -score)
        for query_id, scores in candidates.items()
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
    )


def create_quantised_vectors_df(spark, rows):
    return quantise_vectors(
        with_colliding_columns(
            create_df(spark, "vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
        )
    )


def search(index, vectors, query_stride, k, **options):
    neighbours = index.search(
        vectors.where(f"vec_id % {query_stride} = 0"), k, **options
    )
    return sorted(map(tuple, neighbours.collect()))


def test_job_matches_reference_sql(spark, large_dir):
    expected = run_corpus_sql(large_dir, jobs_sql.EXACT_TOP_VECTORS)
    assert_same_rows(jobs.exact_top_vectors(spark, large_dir), expected)


@pytest.mark.parametrize(("width", "spread"), [(2, 0.05), (24, 1.0)])
def test_sharded_search_handles_ties_and_skew(spark, no_broadcasts, width, spread):
    rng = np.random.default_rng(width)
    points = rng.normal(scale=spread, size=(900, width))
    points[::3] = 2 * spread
    rows = list(zip(rng.permutation(900).tolist(), points.tolist(), strict=True))
    vectors = create_quantised_vectors_df(spark, rows)
    index = KDIndex.build(vectors, shard_rows=60, leaf_rows=7)
    shard_sizes = (
        index.nodes.selectExpr("shard", "size(ids) AS n")
        .groupBy("shard")
        .sum("n")
        .collect()
    )
    assert max(size for _, size in shard_sizes) < 90
    assert search(index, vectors, 7, 9, block_rows=40) == brute_force_search(rows, 7, 9)


def test_bounding_boxes_and_score_bounds_prune_most_leaves_in_low_dimensions():
    points = np.random.default_rng(5).integers(-1000, 1000, (4096, 3))
    nodes = kd_tree.build(np.arange(4096), points, 16)
    queries = points[:50]
    sentinel_ids = np.full(50, -1)
    sorted_scores = np.sort(queries @ points.T)[:, ::-1]
    unbounded = kd_tree.BestFirstSearch(
        nodes, queries, sentinel_ids, np.full(50, kd_tree.LOWEST), 10
    )
    assert np.array_equal(unbounded.run()[2], sorted_scores[:, :10].ravel())
    bounded = kd_tree.BestFirstSearch(
        nodes, queries, sentinel_ids, sorted_scores[:, 0], 10
    )
    assert set(bounded.run()[2]) == set(sorted_scores[:, 0])
    assert bounded.leaves_read < unbounded.leaves_read < 0.05 * 50 * 256


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, [0.5, -0.25])] * 2,
        *[
            (1, [-1.0, 1.0]),
            (2, [0.0, 0.0]),
            (3, []),
            (4, [1.0]),
            (-5, [-0.001, 2.0, 3.0]),
        ],
        *[
            (None, [1.0, 1.0]),
            (6, None),
            (7, [None, 1.0]),
            (8, [math.nan]),
            (9, [-math.inf]),
        ],
        *[(10, [3e7 + 1 / 64, 1.0]), (11, [3e7 + 3 / 64, 1.0]), (12, [1e30, -1e30])],
        (2**63 - 1, [0.01] * 3000),
    ]
    vectors = create_quantised_vectors_df(spark, rows)
    index = KDIndex.build(vectors, shard_rows=4, leaf_rows=2)
    assert search(index, vectors, 1, 20) == brute_force_search(rows, 1, 20)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors = create_quantised_vectors_df(spark, rows)
    assert search(KDIndex.build(vectors), vectors, 1, 20) == []
