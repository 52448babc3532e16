"""Euclidean silhouette scores (Rousseeuw, 1987), without a self-join on oversized ledgers.

Each cluster is summarized as grid cells. The mean distance from a point to the rows of a cell with
mean `m` and variance `v` lies between `|x - m|` and `sqrt(|x - m|^2 + v)`, which bounds the point's
score. The grid is refined until the bounds meet the error tolerance. The cell count depends on
cluster shape rather than size, so the cost is linear in the row count.

Ledgers that fit in a single task are scored exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    greatest,
    inline,
    isnan,
    lit,
    pmod,
    size,
    xxhash64,
)

from pennytrail.functions.relational import skew_aware_join, spread
from pennytrail.operators.clustering import cells
from pennytrail.operators.clustering.kernels import (
    brackets,
    deduplicate_points,
    apply_ledger_udf,
    silhouette_sums,
)
from pennytrail.operators.clustering.points import (
    DistributedPoints,
    FeatureSpace,
    expand_per_feature,
)
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import FEATURES
from pennytrail.session import use_small_batches
from pennytrail.sources.scratch import LONG_ROW_OPTIONS, materialize

SILHOUETTE_ERROR = 0.01

CLUSTERING = ["ledger", "k"]
CLUSTER = [*CLUSTERING, "label"]

# This distance budget sets the first pass's cell count, making it exact for up to 2,048 rows.
_FIRST_DISTANCES = 2048**2
_FEWEST_CELLS = 512
_REFINEMENT = 4

# Points are scored against the cells in blocks of about this size, which each fit splits by cluster.
_BLOCK_POINTS = 16384

# Ledgers with at least this many rows start each pass with one trial block. If its error bound
# exceeds this multiple of the tolerance, the other blocks are deferred to the next, finer grid.
_TRIAL_ROWS, _HOPELESS = 1 << 21, 1.1

# Broadcast the cells if they hold at most this many values, so all tasks can work on one ledger.
_BROADCAST_NUMBERS = 1 << 22


def silhouette_by_label(
    ledgers: Ledgers,
    label: Column,
    features: Sequence[str] = FEATURES,
    error: float = SILHOUETTE_ERROR,
) -> DataFrame:
    """Return `n_rows` and the total silhouette score, `score_sum`, per ledger and integer `label`.

    Features are standardized over each ledger's complete rows. The mean score is accurate to
    within `error` per ledger and twice that per label. `score_sum` is null for ledgers with
    only one label.
    """
    space = FeatureSpace(
        ledgers.keys, features, label=label, n_regular=ledgers.n_regular
    )

    def compute_exact_scores(points: np.ndarray, scale: np.ndarray) -> list[tuple]:
        values, labels, weights = deduplicate_points(points)
        unique_labels, label_indices = np.unique(
            labels.astype(int), return_inverse=True
        )
        (sums,) = silhouette_sums(values * scale, weights, [label_indices])
        sizes = np.bincount(label_indices, weights).astype(int)
        return list(
            zip(
                unique_labels,
                sizes,
                sums if len(unique_labels) > 1 else [None],
                strict=True,
            )
        )

    def score_regular(df: DataFrame) -> DataFrame:
        scores_schema = "array<struct<label: int, n_rows: bigint, score_sum: double>>"
        scores = apply_ledger_udf(compute_exact_scores, scores_schema)
        scored = space.gather(df).where("n_rows > 0").withColumn("scores", scores)
        return scored.select(*ledgers.keys, inline("scores"))

    def score_oversized(df: DataFrame) -> DataFrame:
        points = space.scatter(materialize(df, "ledgers"))
        scores = estimate_bounded_scores(
            points, points.table.withColumn("k", lit(0)), error
        )
        scores = scores.join(points.ledgers.drop("n_rows"), "ledger")
        return scores.select(*ledgers.keys, "label", "n_rows", "score_sum")

    return ledgers.branch(score_regular, score_oversized).rows


def estimate_bounded_scores(
    points: DistributedPoints,
    labelled: DataFrame,
    error: float,
    fits: DataFrame | None = None,
) -> DataFrame:
    """Return `n_rows` and an estimated `score_sum` per `CLUSTER`, refined to the `error` tolerance.

    `labelled` has one row per point and k. Labels come from the nearest `centres` in `fits` if
    given, otherwise from the points themselves. Each pass scores the pending clusterings together,
    and only those still outside the tolerance continue to the next.
    """
    sizes = cells.grid_sizes(
        labelled, CLUSTER, points.width, _FEWEST_CELLS, cells.COARSE_LEVELS
    )
    sizes = sizes.join(points.ledgers.select("ledger", "n_rows"), "ledger")
    size_observation = Observation()
    sizes = materialize(
        sizes.observe(size_observation, F.max("n_rows").alias("n_rows")), "grids"
    )
    if fits is None:
        counts = sizes.select("ledger", "label", "n_points")
        empty_centres = array().cast("array<double>").alias("centres")
        fits = points.ledgers.select(
            "ledger", lit(0).alias("k"), "scale", empty_centres
        )
    else:
        counts = points.ledgers.select("ledger", col("n_rows").alias("n_points"))
        fits = fits.select(*CLUSTERING, "scale", flatten("centres").alias("centres"))
    blocks = materialize(
        _partition_into_blocks(points, counts), "blocks", **LONG_ROW_OPTIONS
    )
    cell_budget = greatest(_FIRST_DISTANCES / col("n_rows"), lit(_FEWEST_CELLS))
    excess_error = _error_bound() - error * col("n_rows")
    window = Window.partitionBy(*CLUSTERING)
    cluster_excess = F.max(excess_error - error * col("n_rows")).over(window)
    max_excess = greatest(F.sum(excess_error).over(window), cluster_excess)
    exceeds_tolerance = coalesce(~isnan(max_excess) & (max_excess > 0), lit(False))
    pending, results = sizes, []
    while True:
        pending = pending.withColumn(
            "budget", cell_budget * _REFINEMENT ** len(results)
        )
        grids = cells.choose_grids(
            labelled, pending, CLUSTER, points.width, _FEWEST_CELLS
        )
        summary = cells.aggregate_cells(labelled, grids, CLUSTER, points.width)
        fit_cells, deferred = _materialize_fit_cells(
            summary, fits, points.width
        ), sizes.select(CLUSTERING).limit(0)
        if (size_observation.get["n_rows"] or 0) >= _TRIAL_ROWS:
            deferred = _find_coarse_clusterings(blocks, fit_cells, sizes, error)
            # Collect the keys (at most a few per million rows); a join would lose the broadcast hint.
            deferred_keys = [f"{ledger} {k}" for ledger, k in deferred.collect()]
            fit_cells = fit_cells.where(
                ~concat_ws(" ", *CLUSTERING).isin(deferred_keys)
            )
        bounds = _compute_score_bounds(blocks, fit_cells).withColumn(
            "in_doubt", exceeds_tolerance
        )
        observation = Observation()
        deferred = deferred.withColumn("in_doubt", lit(True))
        bounds = bounds.unionByName(deferred, allowMissingColumns=True)
        bounds = bounds.observe(observation, F.max("in_doubt").alias("any"))
        with use_small_batches(bounds.sparkSession):
            bounds = materialize(bounds, "brackets")
        results.append(
            bounds.where("NOT in_doubt").select(*CLUSTER, "n_rows", "score_sum")
        )
        if not observation.get["any"]:
            return reduce(DataFrame.union, results)
        pending = sizes.join(bounds.where("in_doubt"), CLUSTERING, "semi")


def _error_bound() -> Column:
    return greatest(col("score_sum") - col("least"), col("most") - col("score_sum"))


def _find_coarse_clusterings(
    blocks: DataFrame, fit_cells: DataFrame, sizes: DataFrame, error: float
) -> DataFrame:
    """Return each `CLUSTERING` of a very large ledger whose trial blocks show too coarse a grid.

    This only skips a pass as an optimization. Final scores always come from a pass over all blocks.
    """
    sizes = sizes.where(col("n_rows") >= _TRIAL_ROWS)
    trial_bounds = _compute_score_bounds(
        blocks.where("block = 0").join(sizes, "ledger", "semi"), fit_cells
    )
    estimated_errors = (
        trial_bounds.select(*CLUSTER, (_error_bound() / col("n_rows")).alias("doubt"))
        .join(sizes, CLUSTER)
        .groupBy(*CLUSTERING)
        .agg(expr("nanvl(sum(doubt * n_points / n_rows), 0D) AS doubt"))
    )
    return materialize(
        estimated_errors.where(col("doubt") > _HOPELESS * error).drop("doubt"), "trials"
    )


def _partition_into_blocks(points: DistributedPoints, counts: DataFrame) -> DataFrame:
    """Hash-partition deduplicated, count-weighted `points` into blocks reused for every k."""
    feature_cols = expand_per_feature("x{0}", points.width)
    block_keys = ["ledger", "label", "block"]
    block_id = pmod(xxhash64(*feature_cols), ceil(col("n_points") / _BLOCK_POINTS))
    with_counts = skew_aware_join(
        points.table, counts, counts.drop("n_points").columns, "inner"
    )
    deduplicated = spread(
        with_counts.withColumn("block", block_id)
        .groupBy(*block_keys, *feature_cols)
        .count(),
        block_keys,
    )
    flat_points = flatten(collect_list(array(*feature_cols, "count"))).alias("points")
    return deduplicated.groupBy(*block_keys).agg(flat_points)


def _materialize_fit_cells(
    summary: DataFrame, fits: DataFrame, width: int
) -> DataFrame:
    """Materialize each fit with its `cells` as one flat array, ready to join to the blocks."""
    cell = array(*expand_per_feature("z{0}", width), "weight", "variance", "label")
    observation = Observation()
    fit_cells = summary.groupBy(*CLUSTERING).agg(
        flatten(collect_list(cell)).alias("cells")
    )
    fit_cells = fit_cells.join(fits, CLUSTERING).observe(
        observation, F.sum(size("cells")).alias("numbers")
    )
    fit_cells = materialize(fit_cells, "cells", **LONG_ROW_OPTIONS)
    return (
        broadcast(fit_cells)
        if (observation.get["numbers"] or 0) <= _BROADCAST_NUMBERS
        else fit_cells
    )


def _compute_score_bounds(blocks: DataFrame, fit_cells: DataFrame) -> DataFrame:
    """Return `n_rows`, the estimated `score_sum` and its bounds (`least`, `most`) per `CLUSTER`."""
    bounds_schema = (
        "label: int, n_rows: bigint, least: double, score_sum: double, most: double"
    )
    bounds = apply_ledger_udf(
        brackets, f"array<struct<{bounds_schema}>>", "label", "centres", "cells"
    )
    return (
        skew_aware_join(blocks, fit_cells, ["ledger"], "inner")
        .select(*CLUSTERING, bounds.alias("found"))
        .select(*CLUSTERING, inline("found"))
        .groupBy(*CLUSTER)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "least", "score_sum", "most")
            )
        )
    )
