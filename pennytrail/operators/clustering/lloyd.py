"""Lloyd's algorithm as Spark aggregations, batched over oversized ledgers, k and initializations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    map_from_entries,
    posexplode,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from pennytrail.functions.relational import named, where_derived
from pennytrail.functions.vectors import array_sum
from pennytrail.operators.clustering import kernels
from pennytrail.operators.clustering.kernels import (
    KMeansParams,
    deduplicate_points,
    run_lloyd,
)
from pennytrail.operators.clustering.points import (
    DistributedPoints,
    FeatureSpace,
    expand_per_feature,
)
from pennytrail.operators.ledgers import Ledgers
from pennytrail.sources.scratch import materialize, release

RUN_KEY = ["ledger", "k", "start"]

# Runs start nearly converged, so prune any whose inertia exceeds the best by more than this factor.
CANDIDATE_INERTIA_RATIO = 1.01

# When refining saved centroids, distances within this tolerance of the minimum count as ties.
REFINE_TOLERANCE = 1e-9


def run_iterations(
    points: DistributedPoints, runs: DataFrame, params: KMeansParams
) -> DataFrame:
    """Iterate each run until it converges or reaches the iteration limit.

    `runs` has the `RUN_KEY` columns, `scale` and `centres`. The result has the fields of a
    `kernels.KMeansResult`. Each iteration scans the points once, shuffles only partial sums, and
    is materialized.
    """
    observation = Observation()
    max_centres_metric = F.max(F.size("centres")).alias("centres")
    runs = runs.select(*RUN_KEY, "scale", "centres")
    state = pending = materialize(runs.observe(observation, max_centres_metric), "runs")
    max_centres = observation.get["centres"] or 1
    converged = None
    for _ in range(params.iterations):
        updated = run_assignment_step(points, pending, params, max_centres)
        observation = Observation()
        previous = state
        updated = updated if converged is None else updated.unionByName(converged)
        metrics = {"open": count_if(~col("converged")), "empty": count_if("needs_seed")}
        state = materialize(updated.observe(observation, *named(metrics)), "runs")
        release(previous)
        if not observation.get["open"]:
            break
        converged = state.where("converged")
        pending = state.where("NOT converged")
        pending = (
            _reseed_empty_cluster(points, pending, max_centres)
            if observation.get["empty"]
            else pending
        )
        pending = pending.select(*RUN_KEY, "scale", col("centroids").alias("centres"))

    def should_keep_cluster(_: Column, cluster: Column) -> Column:
        return (col("sizes")[cluster] > 0) | (not params.reseed)

    cluster_cols = named(
        {
            name: F.filter(name, should_keep_cluster)
            for name in ("centres", "centroids", "sizes")
        }
    )
    return state.select(*RUN_KEY, "scale", *cluster_cols, "inertia", "converged")


def run_assignment_step(
    points: DistributedPoints, runs: DataFrame, params: KMeansParams, max_centres: int
) -> DataFrame:
    """Assign points once and return each unpruned run's `centroids`, `sizes`, `inertia` and status."""
    means = array(*map(avg, expand_per_feature("x{0}", points.width))).alias("mean")
    cluster_stats = struct(
        count("*").alias("size"), means, F.sum("square").alias("inertia")
    )
    run_stats = (
        points.assigned(runs, max_centres, params.tie)
        .groupBy(*RUN_KEY, col("label").alias("cluster"))
        .agg(cluster_stats.alias("tally"))
        .repartition("ledger", "k")
        .groupBy(*RUN_KEY)
        .agg(
            map_from_entries(collect_list(struct("cluster", "tally"))).alias("tallies"),
            F.sum("tally.inertia").alias("inertia"),
        )
    )

    def get_stats(cluster: Column) -> Column:
        return try_element_at("tallies", cluster)

    def has_moved(centre: Column, cluster: Column) -> Column:
        size, mean, inertia = (
            get_stats(cluster)[name] for name in ("size", "mean", "inertia")
        )
        squared_shift = _scaled_squared_norm(zip_with(mean, centre, lambda a, b: a - b))
        rounding_error = kernels.ROUNDING**2 * _scaled_squared_norm(mean)
        return size * (squared_shift - rounding_error) > params.tolerance**2 * inertia

    has_empty_cluster = F.size("tallies") < F.size("centres")
    needs_seed = (
        has_empty_cluster & (col("inertia") > kernels.NO_INERTIA) & params.reseed
    )
    best_inertia = F.min("inertia").over(Window.partitionBy("ledger", "k"))
    candidates = run_stats.withColumn("best", best_inertia).where(
        f"inertia <= best * {CANDIDATE_INERTIA_RATIO}"
    )
    return candidates.join(runs, RUN_KEY).select(
        *runs.columns,
        transform(
            "centres", lambda centre, i: coalesce(get_stats(i)["mean"], centre)
        ).alias("centroids"),
        transform("centres", lambda _, i: coalesce(get_stats(i)["size"], lit(0))).alias(
            "sizes"
        ),
        "inertia",
        needs_seed.alias("needs_seed"),
        ((F.size(F.filter("centres", has_moved)) == 0) & ~needs_seed).alias(
            "converged"
        ),
    )


def _reseed_empty_cluster(
    points: DistributedPoints, runs: DataFrame, max_centres: int
) -> DataFrame:
    """Reseed the first empty cluster with the point farthest from its assigned centre."""
    point = array(*expand_per_feature("x{0}", points.width)).alias("point")
    farthest_point = F.min(struct(-col("square").cast("float"), point))["point"].alias(
        "worst"
    )
    seeds = (
        points.assigned(runs.where("needs_seed"), max_centres)
        .groupBy(*RUN_KEY)
        .agg(farthest_point)
    )

    def reseed(centroid: Column, cluster: Column) -> Column:
        is_first_empty = cluster == array_position("sizes", 0) - 1
        return coalesce(when(is_first_empty, col("worst")), centroid)

    return runs.join(seeds, RUN_KEY, "left").withColumn(
        "centroids", transform("centroids", reseed)
    )


def refine_centroids(
    assigned: Ledgers, models: DataFrame, iterations: int = 20
) -> DataFrame:
    """Refine saved centroids on the rows now assigned to their model, using standardized features.

    Return one row per ledger and saved `cluster`, with its `n_rows` and their mean as `centroid`.
    """
    keys = list(assigned.keys)
    params = KMeansParams(iterations, reseed=False, tie=REFINE_TOLERANCE)
    width = models.where("usable").agg(F.max(F.size("slots"))).first()[0] or 1
    space = FeatureSpace(
        keys, expand_per_feature("feature{0}", width), n_regular=assigned.n_regular
    )

    def pad_vector(vector: Column | str) -> list[Column]:
        """Zero-pad a vector to the common width, since models use different feature sets."""
        return [coalesce(get(vector, axis), lit(0.0)) for axis in range(width)]

    centres = transform("centroids", lambda centroid: array(*pad_vector(centroid)))
    initial_centres = models.select(
        *keys, F.size("slots").alias("n_features"), centres.alias("centres")
    )

    def fit_ledger(points: np.ndarray, scale: np.ndarray, centres: list) -> tuple:
        values, _, weights = deduplicate_points(points)
        result, _ = run_lloyd(values, weights, scale, np.array(centres), params)
        return result.centroids, result.sizes

    def refine_regular(df: DataFrame) -> DataFrame:
        fit_schema = "struct<centroids: array<array<double>>, sizes: array<bigint>>"
        fit_col = kernels.apply_ledger_udf(fit_ledger, fit_schema, "centres")
        fitted = space.gather(df).join(initial_centres, keys).withColumn("fit", fit_col)
        return fitted.select(*keys, "n_features", "fit.*")

    def refine_oversized(df: DataFrame) -> DataFrame:
        points = space.scatter(materialize(df, "ledgers"))
        runs = points.ledgers.join(initial_centres, keys)
        keyed_runs = runs.withColumns({"k": F.size("centres"), "start": lit(0)})
        fitted = run_iterations(points, keyed_runs, params)
        fitted = fitted.join(runs.select("ledger", *keys, "n_features"), "ledger")
        return fitted.select(*keys, "n_features", "centroids", "sizes")

    feature_cols = named(dict(zip(space.features, pad_vector("vector"), strict=True)))
    ledgers = assigned.transform(where_derived, col("assigned")).select(*feature_cols)
    refined = ledgers.branch(refine_regular, refine_oversized).rows
    centroid = F.slice(col("centroids")[col("cluster")], 1, col("n_features"))
    return refined.select("*", posexplode("sizes").alias("cluster", "n_rows")).select(
        *keys, "cluster", "n_rows", when(col("n_rows") > 0, centroid).alias("centroid")
    )


def _scaled_squared_norm(vector: Column) -> Column:
    return array_sum(zip_with(vector, "scale", lambda x, factor: F.pow(x * factor, 2)))
