"""Tests that Python worker memory stays bounded regardless of ledger size."""

import tracemalloc
from unittest import mock

import numpy as np

from pennytrail.operators.clustering import KMeans, kernels


def run_kmeans_seeding(n_points):
    points = np.exp(np.random.default_rng(1).normal(size=(1, n_points, 5)))
    return KMeans()._seeding(
        points, np.ones((1, n_points)), 1 / points.std(axis=1), [2, 3, 4, 5]
    )


def test_seeding_peak_memory_is_bounded_for_largest_single_task_ledger():
    tracemalloc.start()
    try:
        run_kmeans_seeding(KMeans.summary_cells)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    # The points use 2 MB; running all initializations at once would use 100 MB.
    assert peak_bytes < 25e6


def test_chunked_seeding_matches_unchunked_seeding():
    unchunked = run_kmeans_seeding(1000)
    with mock.patch.multiple(
        kernels, _SEEDED_POINTS_IN_ALL_STARTS=3000, _STACK_POINTS=300
    ):
        chunked = run_kmeans_seeding(1000)
    for (centroids, costs), (chunked_centroids, chunked_costs) in zip(
        unchunked, chunked, strict=True
    ):
        assert np.allclose(centroids, chunked_centroids, rtol=1e-12, atol=0)
        assert np.array_equal(costs, chunked_costs)
