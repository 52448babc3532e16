"""NumPy reference implementations for validating the distributed clustering code."""

from __future__ import annotations

from functools import cache

import numpy as np


def standardized(points: np.ndarray, like: np.ndarray | None = None) -> np.ndarray:
    """Return z-scores using the mean and population std of `like`; constant features become 0."""
    like = points if like is None else like
    varies = np.ptp(like, axis=0) > 1e-12 * np.abs(like).max(axis=0)
    return np.where(
        varies, (points - like.mean(axis=0)) / np.where(varies, like.std(axis=0), 1), 0
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_points, n_centroids)."""
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each non-empty cluster, in label order."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares. Labels must be consecutive from 0."""
    return ((points - cluster_means(points, labels)[labels]) ** 2).sum()


def count_misassigned(points: np.ndarray, labels: np.ndarray) -> int:
    """Count the points that are closer to another cluster's centroid than to their own."""
    sq_dists = squared_distances(points, cluster_means(points, labels))
    return int(
        (sq_dists[np.arange(len(points)), labels] > sq_dists.min(axis=1) + 1e-9).sum()
    )


def reference_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Run greedy k-means++ ten times and return the labels with the lowest inertia."""
    return _cached_reference_kmeans(points.tobytes(), points.shape, k)


@cache
def _cached_reference_kmeans(
    content: bytes, shape: tuple[int, int], k: int
) -> np.ndarray:
    points = np.frombuffer(content).reshape(shape)
    rng = np.random.default_rng(7)
    runs = []
    n_distinct = len(np.unique(points, axis=0))
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < min(k, n_distinct):
            min_sq_dists = squared_distances(points, centroids).min(axis=1)
            candidates = points[
                rng.choice(len(points), 3, p=min_sq_dists / min_sq_dists.sum())
            ]
            costs = np.minimum(
                squared_distances(points, candidates), min_sq_dists[:, None]
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[costs.argmin()]])
        labels = None
        for _ in range(300):
            previous_labels, labels = labels, squared_distances(
                points, centroids
            ).argmin(axis=1)
            if np.array_equal(previous_labels, labels):
                break
            centroids = cluster_means(points, labels)
        runs.append(np.unique(labels, return_inverse=True)[1])
    return min(runs, key=lambda labels: inertia(points, labels))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette coefficient from all pairwise Euclidean distances."""
    labels = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(labels)
    scores = np.zeros(len(points))
    columns = points.T.copy()
    for index, (point, label) in enumerate(zip(points, labels, strict=True)):
        sums = np.bincount(
            labels, np.sqrt(((columns - point[:, None]) ** 2).sum(axis=0))
        )
        if sizes[label] > 1:
            intra_dist = sums[label] / (sizes[label] - 1)
            inter_dist = np.delete(sums / sizes, label).min()
            scores[index] = (inter_dist - intra_dist) / (
                max(intra_dist, inter_dist) or 1
            )
    return scores
