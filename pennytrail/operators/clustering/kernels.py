"""NumPy kernels run on executors: initialization, distances and k-means for regular ledgers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import (
    batched,
    combinations_with_replacement,
    compress,
    groupby,
    product,
    starmap,
)
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type

import pennytrail

# Pickle functions by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(pennytrail)

# Relative centre shift and absolute inertia below which a value is treated as rounding error.
ROUNDING, NO_INERTIA = 1e-13, 1e-18

# Points per tile, chosen so that a block of distances fits in the CPU cache.
_TILE = 256

# Maximum points in a batch of similarly sized ledgers. Larger ledgers are fitted individually.
_STACK_POINTS = 8192

# Points of a batch initialized at once, since k-means++ holds the distances to all candidates.
_SEEDED_POINTS = 1024

# Limit on points times starts. Larger ledgers process their starts in chunks to bound memory.
_SEEDED_POINTS_IN_ALL_STARTS = 16 * _SEEDED_POINTS

# Up to this many points, computing a ledger's distances directly is faster than tiling.
_FEW_POINTS = 96

# Results buffered before conversion to Arrow, as they take far more memory as Python objects.
_HELD_RESULTS = 128

# Sentinel larger than any real distance to a cluster.
_FAR = 1e300


@dataclass(frozen=True)
class KMeansParams:
    """Parameters for Lloyd's algorithm.

    A run converges once no centre would move by more than `tolerance` times its cluster's radius,
    and stops after at most `iterations` assignment steps. With `reseed`, an empty cluster's centre
    moves to the point farthest from its nearest centre, or is dropped if inertia is zero. Without
    it, the centre stays in place. Distances within `tie` of the minimum count as ties, which
    resolve to the lowest cluster index.
    """

    iterations: int
    tolerance: float = ROUNDING
    reseed: bool = True
    tie: float = 0.0


class KMeansResult(NamedTuple):
    """The `centres` used in the final assignment step, and the resulting cluster statistics."""

    centres: list
    centroids: list
    sizes: list
    inertia: float
    converged: bool


def apply_ledger_udf(func: Callable, result_type: str, *columns: str) -> Column:
    """Apply `func(points, scale, *columns)` per row; `points` has `len(scale) + 1` columns."""
    return apply_batch_udf(
        lambda rows: enumerate(starmap(func, rows)), result_type, *columns
    )


def apply_batch_udf(func: Callable, result_type: str, *columns: str) -> Column:
    """Like `apply_ledger_udf`, but `func` takes a batch of rows and yields `(index, result)`."""

    def unpack_column(column: pa.Array) -> Iterable:
        is_float_list = pa.types.is_list(column.type) and pa.types.is_floating(
            column.type.value_type
        )
        return (
            (row.values.to_numpy() for row in column)
            if is_float_list
            else column.to_pylist()
        )

    def process_batch(ledgers: pa.Array) -> pa.Array:
        rows = [
            (points.reshape(-1, len(scale) + 1), scale, *extra_args)
            for points, scale, *extra_args in zip(
                *map(unpack_column, ledgers.flatten())
            )
        ]
        indices, arrays = [], [pa.array([], arrow_type)]
        for chunk in batched(func(rows), _HELD_RESULTS):
            indices += [index for index, _ in chunk]
            arrays.append(pa.array([result for _, result in chunk], arrow_type))
        return pa.concat_arrays(arrays).take(np.argsort(indices))

    udf = arrow_udf(process_batch, result_type).asNondeterministic()
    arrow_type = to_arrow_type(udf.returnType)
    return udf(struct("points", "scale", *columns))


def deduplicate_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the values, labels and weights of the distinct points, sorted for determinism."""
    points, is_boundary = points[np.lexsort(points.T[::-1])], np.ones(
        len(points) + 1, bool
    )
    (points[1:] != points[:-1]).any(axis=1, out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    distinct = points[boundaries[:-1]]
    return (
        distinct[:, :-1],
        distinct[:, -1],
        (boundaries[1:] - boundaries[:-1]).astype(float),
    )


def stacks(ledgers: Sequence[tuple]) -> Iterator[tuple]:
    """Batch `(points, scale, ks)` ledgers that have the same `ks` and similar point counts.

    Yields each batch's `ks` and arrays of its indices into `ledgers`, values, weights and scales.
    Batching amortizes NumPy call overhead, which dominates for a few dozen points. Each ledger is
    padded by less than an eighth with zero-weight copies of its last point.
    """
    buckets = defaultdict(list)
    for index, (points, scale, ks) in enumerate(ledgers):
        if ks:
            values, _, weights = deduplicate_points(points)
            step = (
                1 << max(len(values).bit_length() - 4, 0)
                if len(values) > max(ks)
                else 1
            )
            buckets[len(values) + -len(values) % step, *ks].append(
                (index, values, weights, scale)
            )
    for (size, *ks), bucket in buckets.items():
        bucket.sort(key=lambda entry: len(entry[1]))
        for chunk in _chunk_slices(len(bucket), _STACK_POINTS // size):
            indices, values, weights, scales = zip(*bucket[chunk])
            counts = np.array([[len(ledger)] for ledger in values])
            offsets = np.arange(size)
            rows = counts.cumsum(axis=0) - counts + np.minimum(offsets, counts - 1)
            values, weights = (
                np.concatenate(values)[rows],
                np.concatenate(weights)[rows],
            )
            yield ks, np.array(indices), values, weights * (offsets < counts), np.array(
                scales
            )


def seed(
    values: np.ndarray,
    weights: np.ndarray,
    scale: np.ndarray,
    ks: Sequence[int],
    starts: int,
    random_seed: int,
    iterations: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Initialize centres with k-means++ and refine them, returning `(centres, costs)` for each k.

    Both arrays are indexed by ledger and start. Centres are sorted by value, and there are never
    more centres than points.
    """
    draws = np.random.default_rng(random_seed).random(
        (max(ks), starts, 2 + int(np.log(max(ks))))
    )
    chunk_results = []
    for chunk, count in _iter_unpadded_slices(weights):
        origin = _robust_origin(values[chunk, :count])
        scaled = (values[chunk] - origin) * scale[chunk, None]
        init_result = _init_kmeans_plus_plus(
            scaled[:, :count], weights[chunk, :count], draws[:count]
        )
        chunk_results.append((origin, scaled, *init_result))
    origin, scaled, seeds, potential = map(np.concatenate, zip(*chunk_results))

    def refine_centres(k: int) -> tuple[np.ndarray, np.ndarray]:
        tolerance = 1e-6 * potential + NO_INERTIA
        centres, inertia = _refine_seeds(
            scaled, weights, seeds[:, :, :k], iterations, tolerance
        )
        # Round so that floating-point noise cannot affect the order of centres or of costs.
        order = np.lexsort(np.moveaxis(centres.round(9), -1, 0)[::-1])
        ledger_idx, run_idx, _ = np.indices(order.shape, sparse=True)
        unscaled = (
            centres[ledger_idx, run_idx, order]
            / np.where(scale, scale, 1)[:, None, None]
        )
        return unscaled + origin[:, None], np.log(inertia + NO_INERTIA).round(8)

    return [refine_centres(k) for k in ks]


def run_lloyd(
    values: np.ndarray,
    weights: np.ndarray,
    scale: np.ndarray,
    centres: np.ndarray,
    params: KMeansParams,
) -> tuple[KMeansResult, np.ndarray]:
    """Run Lloyd's algorithm on one ledger and return the fit and each point's final label."""
    (fit,), (labels,) = run_lloyd_batch(
        values[None], weights[None], scale[None], centres[None], params
    )
    return fit, labels


def run_lloyd_batch(
    values: np.ndarray,
    weights: np.ndarray,
    scale: np.ndarray,
    centres: np.ndarray,
    params: KMeansParams,
) -> tuple[list[KMeansResult], np.ndarray]:
    """Run Lloyd's algorithm on a batch of ledgers, skipping each ledger once it has converged."""
    fits = [None] * len(values)
    labellings = np.empty(weights.shape, int)
    indices = np.arange(len(values))
    scale = scale[:, None]
    clusters = np.arange(centres.shape[1])
    for remaining in reversed(range(params.iterations)):
        sq_dists = _squared_distances_by_diff(
            (values * scale)[:, None], centres * scale
        )
        min_sq_dists = sq_dists.min(axis=1, keepdims=True)
        tie_threshold = (
            (np.sqrt(min_sq_dists) + params.tie) ** 2 if params.tie else min_sq_dists
        )
        labellings[indices] = labels = (sq_dists <= tie_threshold).argmax(axis=1)
        membership = (labels[:, None] == clusters[:, None]) * weights[:, None]
        sizes = membership.sum(axis=2)
        inertias = (membership @ min_sq_dists.mT)[..., 0]
        counts = sizes[..., None]
        inertia = inertias.sum(axis=1)
        means = np.divide(membership @ values, counts, centres + 0, where=counts > 0)
        shifts = (
            ((means - centres) * scale) ** 2 - (ROUNDING * means * scale) ** 2
        ).sum(axis=2)
        needs_reseed = ~sizes.all(axis=1) & (inertia > NO_INERTIA) & params.reseed
        active = needs_reseed | (sizes * shifts > params.tolerance**2 * inertias).any(
            axis=1
        )
        done = ~active | (not remaining)
        results = indices, centres, means, sizes.astype(int), inertia, ~active
        for index, *fields, total, converged in zip(
            *(array[done].tolist() for array in results)
        ):
            if params.reseed and not all(fields[-1]):
                fields = [list(compress(field, fields[-1])) for field in fields]
            fits[index] = KMeansResult(*fields, total, converged)
        if done.all():
            break
        for ledger in np.flatnonzero(needs_reseed):
            farthest = min_sq_dists[ledger].astype(np.float32).argmax()
            means[ledger, sizes[ledger].argmin()] = values[ledger, farthest]
        batch = indices, values, weights, scale, means
        indices, values, weights, scale, centres = (array[active] for array in batch)
    return fits, labellings


def batch_silhouette_scores(
    scaled: np.ndarray, weights: np.ndarray, labellings: np.ndarray
) -> np.ndarray:
    """Compute the exact mean silhouette score for each ledger and labelling in a batch."""
    if (size := scaled.shape[1]) > _FEW_POINTS:
        sums = [
            silhouette_sums(*args).sum(axis=1)
            for args in zip(scaled, weights, labellings)
        ]
    else:
        is_member = labellings[:, :, None] == np.arange(labellings.max() + 1)[:, None]
        membership = is_member * weights[:, None, None]
        dist_sums = np.empty(membership.shape)
        for chunk in _chunk_slices(len(scaled), _TILE**2 // (size * scaled[0].size)):
            dist_sums[chunk] = (
                membership[chunk]
                @ np.sqrt(
                    _squared_distances_by_diff(scaled[chunk, None], scaled[chunk])
                )[:, None]
            )
        scores = _scores(
            is_member, membership.sum(axis=3, keepdims=True), dist_sums, dist_sums
        )
        sums = (scores * weights[:, None]).sum(axis=2)
    return sums / weights.sum(axis=1, keepdims=True)


def silhouette_sums(
    scaled: np.ndarray, weights: np.ndarray, labellings: Sequence
) -> np.ndarray:
    """Sum exact silhouettes by labelling and label. Each labelling needs at least two labels."""
    order = np.lexsort(labellings)
    labels = np.array(labellings)[:, None, order]
    weights = weights[order]
    is_member = labels == np.arange(labels.max() + 1)[:, None]
    membership = is_member * weights
    sizes = membership.sum(axis=2, keepdims=True)
    dist_sums = _weighted_distance_sums(
        scaled[order], membership.reshape(-1, len(order))
    ).reshape(membership.shape)
    return (membership * _scores(is_member, sizes, dist_sums, dist_sums)[:, None]).sum(
        axis=2
    )


def brackets(
    points: np.ndarray,
    scale: np.ndarray,
    label: int,
    centres: np.ndarray,
    cells: np.ndarray,
) -> list[tuple]:
    """Return each cluster's ID and `silhouette_bounds`. Without `centres`, points use `label`."""
    labels = np.full(len(points), label)
    if len(centres):
        # Sum feature by feature to match the rounding of `DistributedPoints.assigned` exactly.
        features = zip(
            (points[:, :-1] * scale).T, (centres.reshape(-1, len(scale)) * scale).T
        )
        labels = sum((x[:, None] - centre_x) ** 2 for x, centre_x in features).argmin(
            axis=1
        )
    clusters = np.unique(labels).tolist()
    return [
        (cluster, *silhouette_bounds(points[labels == cluster], scale, cluster, cells))
        for cluster in clusters
    ]


def silhouette_bounds(
    points: np.ndarray, scale: np.ndarray, label: int, cells: np.ndarray
) -> tuple:
    """Bound the silhouette sum of points in one cluster, as `(weight, lower, estimate, upper)`.

    A point is compared with another cluster's cells only if that cluster could be its nearest.
    Pruning treats each cluster as a single cell, whose bounds enclose the per-cell bounds.
    """
    cells = cells.reshape(-1, len(scale) + 3)
    cells = cells[np.lexsort(cells.T)]
    clusters, offsets = np.unique(cells[:, -1], return_index=True)
    other_clusters = dict(
        zip(clusters, np.split(cells[:, :-1], offsets[1:]), strict=True)
    )
    scaled, weights, own_cells = (
        points[:, :-1] * scale,
        points[:, -1],
        other_clusters.pop(label),
    )
    if not other_clusters:
        return int(weights.sum()), None, None, None
    scaled, cluster_stats = np.asfortranarray(scaled), [
        _merge_cell_stats(other_cells) for other_cells in other_clusters.values()
    ]
    threshold = reduce(
        np.minimum,
        (
            _squared_distances_by_diff(scaled, mean) + variance
            for mean, variance in cluster_stats
        ),
    )
    inter_dists = np.full((3, len(points)), _FAR)
    for other_cells, (mean, _) in zip(
        other_clusters.values(), cluster_stats, strict=True
    ):
        if len(
            candidates := np.flatnonzero(
                ~(_squared_distances_by_diff(scaled, mean) > threshold)
            )
        ):
            bounds = (
                _distance_bounds(scaled[candidates], other_cells)
                / other_cells[:, -2].sum()
            )
            inter_dists[:, candidates] = np.minimum(inter_dists[:, candidates], bounds)
    n_peers = own_cells[:, -2].sum() - 1
    intra_dists = _distance_bounds(scaled, own_cells)[::-1] / max(n_peers, 1)
    return int(weights.sum()), *(
        _silhouette_coefficient(n_peers, intra_dists, inter_dists) @ weights
    )


def _merge_cell_stats(cells: np.ndarray) -> tuple[np.ndarray, float]:
    """Combine cells of `(*means, weight, variance)` into an overall mean and variance."""
    means = cells[:, :-2]
    proportions = cells[:, -2] / cells[:, -2].sum()
    mean = proportions @ means
    return mean, proportions @ (_squared_distances_by_diff(means, mean) + cells[:, -1])


def _distance_bounds(points: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Bound each point's total distance to the rows in `cells`, as `(lower, midpoint, upper)`."""
    (left, right), (weights, variances) = (
        _factors(points, cells[:, :-2]),
        cells[:, -2:].T,
    )
    tile_pairs = product(_chunk_slices(len(left)), _chunk_slices(len(right)))
    lower, upper = np.zeros((2, len(points)))
    if variances.max() <= 1e-12:
        for point_tile, cell_tile in tile_pairs:
            sq_dists = _squared_distances_by_matmul(left[point_tile], right[cell_tile])
            lower[point_tile] += (dist_sums := np.sqrt(sq_dists) @ weights[cell_tile])
            if variances[cell_tile].any():
                dist_sums = (
                    np.sqrt(sq_dists + variances[cell_tile]) @ weights[cell_tile]
                )
            upper[point_tile] += dist_sums
    else:
        # Approximate cells can use float32, provided each bound is widened by its rounding error.
        margin = (left.shape[1] + 2) * float(np.finfo(np.float32).eps) * right
        margin[:, :-2] = 0
        right_lo = (right - margin).T
        right_hi = (right + margin).T
        right_hi[-2] += variances
        factors = left, right_lo, right_hi, weights
        left, right_lo, right_hi, weights = (
            array.astype(np.float32, order="C") for array in factors
        )
        zeros = np.zeros(_TILE**2, np.float32)
        for point_tile, cell_tile in tile_pairs:
            sq_dists = left[point_tile] @ right_lo[:, cell_tile]
            np.maximum(
                sq_dists, zeros[: sq_dists.size].reshape(sq_dists.shape), out=sq_dists
            )
            lower[point_tile] += np.sqrt(sq_dists, out=sq_dists) @ weights[cell_tile]
            np.matmul(left[point_tile], right_hi[:, cell_tile], out=sq_dists)
            upper[point_tile] += np.sqrt(sq_dists, out=sq_dists) @ weights[cell_tile]
    return np.array([lower, (lower + upper) / 2, upper])


def _scores(
    is_member: np.ndarray,
    sizes: np.ndarray,
    intra_sums: np.ndarray,
    inter_sums: np.ndarray,
) -> np.ndarray:
    """Compute each point's silhouette from its intra-cluster and inter-cluster distance sums."""
    n_peers = (is_member * sizes).sum(axis=-2) - 1
    intra_dists = (is_member * intra_sums).sum(axis=-2) / np.maximum(n_peers, 1)
    inter_dists = np.where(
        is_member | (sizes == 0), _FAR, inter_sums / np.maximum(sizes, 1)
    ).min(axis=-2)
    return _silhouette_coefficient(n_peers, intra_dists, inter_dists)


def _silhouette_coefficient(
    n_peers: np.ndarray | float, intra_dists: np.ndarray, outside: np.ndarray
) -> np.ndarray:
    """Compute the silhouette from mean intra-cluster and nearest-cluster (`outside`) distances."""
    return (
        (n_peers > 0)
        * (outside - intra_dists)
        / (np.maximum(intra_dists, outside) + 1 / _FAR)
    )


def _init_kmeans_plus_plus(
    scaled: np.ndarray, weights: np.ndarray, draws: np.ndarray
) -> tuple:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Returns the seeds and each ledger's lowest mean squared distance to them across starts.
    """
    if (
        len(
            chunks := _chunk_slices(
                draws.shape[1], _SEEDED_POINTS_IN_ALL_STARTS // scaled.shape[1]
            )
        )
        > 1
    ):
        seeds, potentials = zip(
            *(
                _init_kmeans_plus_plus(scaled, weights, draws[:, chunk])
                for chunk in chunks
            )
        )
        return np.concatenate(seeds, axis=1), np.min(potentials, axis=0)
    seeds, (ledger_idx, start_idx) = [], np.indices(
        (len(scaled), draws.shape[1]), sparse=True
    )
    sampling_weights = weights[:, None]
    min_sq_dists = np.full(weights[:, None].shape, np.inf)
    # With fewer points than trials, it is faster to precompute all pairwise distances.
    pairwise = (
        _squared_distances_by_diff(scaled[:, None], scaled)
        if scaled.shape[1] < draws[1:].size
        else None
    )
    for step_draws in [draws[0, :, :1], *draws[1:]]:
        cum_weights = sampling_weights.cumsum(axis=2)[:, :, None]
        candidates = (
            cum_weights > step_draws[..., None] * cum_weights[..., -1:]
        ).argmax(axis=3)
        if pairwise is None:
            sq_dists = _squared_distances_by_diff(
                scaled[:, None, None], scaled[ledger_idx[..., None], candidates]
            )
        else:
            sq_dists = pairwise[ledger_idx[..., None], candidates]
        np.minimum(sq_dists, min_sq_dists[:, :, None], out=sq_dists)
        best = (sq_dists @ weights[:, None, :, None])[..., 0].argmin(axis=2)
        min_sq_dists = sq_dists[ledger_idx, start_idx, best]
        sampling_weights = min_sq_dists * weights[:, None]
        seeds.append(scaled[ledger_idx, candidates[ledger_idx, start_idx, best]])
    return np.stack(seeds, axis=2), sampling_weights.sum(axis=2).min(
        axis=1
    ) / weights.sum(axis=1)


def _iter_unpadded_slices(weights: np.ndarray) -> Iterator[tuple[slice, int]]:
    """Yield `(slice, count)` for chunks of ledgers with the same number of non-padding points."""
    for count, group in groupby(
        enumerate(np.count_nonzero(weights, axis=1)), itemgetter(1)
    ):
        for chunk in batched(group, max(_SEEDED_POINTS // count, 1)):
            yield slice(chunk[0][0], chunk[-1][0] + 1), count


def _refine_seeds(
    scaled: np.ndarray,
    weights: np.ndarray,
    seeds: np.ndarray,
    iterations: int,
    tolerance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations from `seeds` and return the centres and inertia by ledger and start."""
    _, starts, k, n_features = seeds.shape
    augmented = np.ones((len(scaled), n_features + 1, scaled.shape[1]))
    augmented[:, :-1] = scaled.mT
    weighted = augmented * weights[:, None]
    centres = seeds.reshape(-1, k, n_features).copy()
    active_runs = np.arange(len(centres))
    previous = centres.T.copy()
    inertia, assigned_weight = np.zeros((2, len(centres)))
    for remaining in reversed(range(iterations)):
        # Keep runs on the last axis so that each NumPy call executes a few long inner loops.
        ledger_idx = active_runs // starts
        coeffs = np.concatenate(
            [-2 * previous, (previous * previous).sum(axis=0, keepdims=True)]
        )
        sums = _cluster_sums(augmented, weighted, coeffs.T, ledger_idx).T.copy()
        updated = np.divide(sums[:-1], sums[-1], previous.copy(), where=sums[-1] > 0)
        shifts = ((updated - previous) ** 2).max(axis=(0, 1))
        active = (shifts > tolerance[ledger_idx]) & bool(remaining)
        inertia[active_runs] = (coeffs * sums).sum(axis=(0, 1))
        assigned_weight[active_runs] = sums[-1].sum(axis=0) * (shifts == 0)
        centres[active_runs[~active]] = updated.T[~active]
        active_runs = active_runs[active]
        previous = updated.compress(active, axis=2)
        if not len(active_runs):
            break
    sum_squares = np.einsum("lfn,lfn->l", augmented[:, :-1], weighted[:, :-1]).repeat(
        starts
    )
    inertia += sum_squares
    # The final sums give the inertia, unless centres moved, a point was tied between clusters or
    # rounding error would be significant. Recompute it directly in those cases.
    is_valid = (assigned_weight == weights.sum(axis=1).repeat(starts)) & (
        inertia > 1e-3 * sum_squares
    )
    (to_recompute,) = (~is_valid).nonzero()
    for chunk in _chunk_slices(len(to_recompute), _TILE**2 // (k * scaled[0].size)):
        run_idx = to_recompute[chunk]
        ledger_idx = to_recompute[chunk] // starts
        sq_dists = _squared_distances_by_diff(
            augmented[ledger_idx, None, :-1].mT, centres[run_idx]
        )
        inertia[run_idx] = (sq_dists.min(axis=1) * weights[ledger_idx]).sum(axis=1)
    return centres.reshape(seeds.shape), inertia.reshape(-1, starts)


def _cluster_sums(
    augmented: np.ndarray,
    weighted: np.ndarray,
    coeffs: np.ndarray,
    ledger_idx: np.ndarray,
) -> np.ndarray:
    """Sum the `weighted` points by run and nearest centre. Runs are ordered by `ledger_idx`.

    The dot product of a centre's `coeffs` and an `augmented` point is their squared distance minus
    the point's squared norm. Ledgers with the same number of runs are processed together, and
    large ledgers are processed in chunks.
    """
    if len(spans := _chunk_slices(augmented.shape[2], _STACK_POINTS)) > 1:
        blocks = ((augmented[..., span], weighted[..., span]) for span in spans)
        return sum(_cluster_sums(*block, coeffs, ledger_idx) for block in blocks)
    k = coeffs.shape[1]
    size = augmented.shape[2]
    flat_coeffs = coeffs.reshape(-1, coeffs.shape[2])
    sums = np.empty(flat_coeffs.shape)
    run_counts = np.bincount(ledger_idx)[ledger_idx]
    clusters = np.arange(k)[:, None]
    for n_runs in np.bincount(run_counts).nonzero()[0].tolist():
        (run_idx,) = (run_counts == n_runs).nonzero()
        rows = (run_idx.reshape(-1, 1, n_runs) * k + clusters).reshape(-1, k * n_runs)
        group_ledgers = ledger_idx[run_idx[::n_runs]]
        for chunk in _chunk_slices(len(rows), _TILE**2 // (k * n_runs * size)):
            partial_dists = flat_coeffs.take(rows[chunk], axis=0) @ augmented.take(
                group_ledgers[chunk], axis=0
            )
            membership = partial_dists.reshape(len(partial_dists), k, -1)
            np.equal(membership, membership.min(axis=1, keepdims=True), out=membership)
            sums[rows[chunk]] = (
                membership.reshape(partial_dists.shape)
                @ weighted.take(group_ledgers[chunk], axis=0).mT
            )
    return sums.reshape(coeffs.shape)


def _weighted_distance_sums(points: np.ndarray, membership: np.ndarray) -> np.ndarray:
    """Multiply `membership` by the symmetric distance matrix without materializing all of it."""
    (left, right), dist_sums, tiles = (
        _factors(points, points),
        0 * membership,
        _chunk_slices(len(points)),
    )
    tile_clusters = [
        (np.flatnonzero(membership[:, tile].any(axis=1)), tile) for tile in tiles
    ]
    for (clusters_i, tile_i), (clusters_j, tile_j) in combinations_with_replacement(
        tile_clusters, 2
    ):
        distances = np.sqrt(
            sq_dists := _squared_distances_by_matmul(left[tile_i], right[tile_j]),
            out=sq_dists,
        )
        dist_sums[clusters_i, tile_j] += membership[clusters_i, tile_i] @ distances
        if tile_i != tile_j:
            dist_sums[clusters_j, tile_i] += (
                membership[clusters_j, tile_j] @ distances.T
            )
    return dist_sums


def _factors(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Augment two point sets so that their pairwise dot products equal squared distances."""
    centred = [points - _robust_origin(ours) for points in (ours, theirs)]
    norm_terms = [
        np.column_stack([np.ones(len(points)), (points**2).sum(axis=1)])
        for points in centred
    ]
    return np.hstack([centred[0], norm_terms[0]]), np.hstack(
        [-2 * centred[1], norm_terms[1][:, ::-1]]
    )


def _squared_distances_by_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances from `_factors`, recomputing close pairs directly for precision."""
    sq_dists = left @ right.T
    threshold = 1e-9 * left[:, -1:]
    if sq_dists.min() <= threshold.max():
        rows, columns = np.divmod(np.flatnonzero(sq_dists <= threshold), len(right))
        sq_dists[rows, columns] = (
            (left[rows, :-2] + right[columns, :-2] / 2) ** 2
        ).sum(axis=1)
    return sq_dists


def _squared_distances_by_diff(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    if points.shape[-2] > _STACK_POINTS:
        spans = _chunk_slices(points.shape[-2], _STACK_POINTS)
        return np.concatenate(
            [
                _squared_distances_by_diff(points[..., span, :], centres)
                for span in spans
            ],
            axis=-1,
        )
    diffs = np.ascontiguousarray(points.mT) - centres[..., None]
    return np.einsum("...fn,...fn->...n", diffs, diffs)


def _robust_origin(points: np.ndarray) -> np.ndarray:
    """Return the per-feature median as an origin, so that outliers cause no loss of precision."""
    return np.sort(points, axis=-2)[..., points.shape[-2] // 2, None, :]


def _chunk_slices(count: int, size: int = _TILE) -> list[slice]:
    size = max(size, 1)
    return [slice(start, start + size) for start in range(0, count, size)]
