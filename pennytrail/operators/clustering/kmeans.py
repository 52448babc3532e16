"""One k-means model per ledger, with the number of clusters given or chosen by silhouette."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from pennytrail.functions import vectors
from pennytrail.functions.relational import spread
from pennytrail.operators.clustering import cells, kernels, lloyd
from pennytrail.operators.clustering.kernels import (
    KMeansParams,
    run_lloyd_batch,
    batch_silhouette_scores,
    stacks,
)
from pennytrail.operators.clustering.points import (
    DistributedPoints,
    FeatureSpace,
    expand_per_feature,
)
from pennytrail.operators.clustering.silhouette import (
    CLUSTERING,
    SILHOUETTE_ERROR,
    estimate_bounded_scores,
)
from pennytrail.operators.features import available_features
from pennytrail.operators.ledgers import DEFAULT_TASK_ROWS, Ledgers
from pennytrail.schema import FEATURES
from pennytrail.session import use_sorted_aggregation, use_small_batches
from pennytrail.sources.scratch import (
    LONG_ROW_OPTIONS,
    PLAIN_ENCODING_OPTIONS,
    distil,
    materialize,
)

TOO_FEW_ROWS = "Too few complete rows to cluster."
EMPTY_K_RANGE = "No k in the range is at least 2 and below the number of complete rows."
ALL_ALIKE = "All complete rows have the same features."

_CENTRES = "array<array<double>>"
_FITS = (
    f"array<struct<k: int, centres: {_CENTRES}, centroids: {_CENTRES}, sizes: array<bigint>, "
    "inertia: double, converged: boolean, silhouette: double>>"
)

# Columns of a ledger's best fit that are needed to assign its rows.
_MODEL = ("k", "silhouette", "centres", "centroids", "scale")

# Maximum clusters times features for which distance expressions are unrolled for codegen.
_SPELLED_TERMS = 64


@dataclass(frozen=True)
class Segmentation:
    """Fitted k-means models. `table` has one row per ledger and can be saved and reloaded.

    Its columns are the keys, `n_rows` (complete rows), `scale`, `message` (why nothing was
    fitted) and `fits`. Each fit has its `k`, the `centres` used for nearest-centre assignment,
    the cluster means as `centroids`, the cluster `sizes`, its `inertia` and `silhouette`, and
    whether it `converged`. Centres and centroids are in original units, and are equal once
    assignments stop changing. Setting `largest_k`, an upper bound on k, speeds up assignment.
    """

    table: DataFrame
    keys: tuple[str, ...]
    features: tuple[str, ...] = FEATURES
    largest_k: int | None = None

    def without_short_fits(self) -> Segmentation:
        """Drop fits that have fewer than k clusters because there are too few distinct rows."""
        full_fits = F.filter("fits", lambda fit: array_size(fit["centres"]) == fit["k"])
        return replace(self, table=self.table.withColumn("fits", full_fits))

    def best(self) -> DataFrame:
        """Return one row per ledger with all its `scores` and its best fit's fields, if any."""
        scores = transform(
            "fits",
            lambda fit: struct(
                fit["k"].alias("k"), fit["silhouette"].alias("silhouette")
            ),
        )
        best_df = self.table.withColumns({"scores": scores, "_best": _best_fit()})
        return best_df.select("*", "_best.*").drop("fits", "_best")

    def candidates(self) -> DataFrame:
        """Return one row per ledger and fit, with an `is_best` flag."""
        return (
            self.table.withColumn("_best_k", _best_fit()["k"])
            .select(*self.keys, "n_rows", "scale", "_best_k", inline("fits"))
            .withColumn("is_best", col("k") == col("_best_k"))
            .drop("_best_k")
        )

    def standardized_candidates(self) -> DataFrame:
        """Return `candidates` with the mean-centred, scaled centres as `centroids`."""
        weighted = zip_with(
            "centroids",
            "sizes",
            lambda centroid, size: transform(centroid, lambda x: x * size),
        )

        def feature_mean(_: Column, index: Column) -> Column:
            return vectors.array_sum(transform(weighted, lambda w: w[index])) / col(
                "n_rows"
            )

        def standardize(centre: Column) -> Column:
            return transform(
                centre, lambda x, i: (x - col("_mean")[i]) * col("scale")[i]
            )

        return (
            self.candidates()
            .withColumn("_mean", explode(array(transform("scale", feature_mean))))
            .withColumn("centroids", transform("centres", standardize))
            .drop("_mean", "centres")
        )

    def scores(self) -> DataFrame:
        """Return the silhouette score and convergence status for each ledger and k."""
        return self.candidates().select(
            *self.keys, "k", "silhouette", "is_best", "converged"
        )

    def centroid_table(self) -> DataFrame:
        """Return one row per cluster of each best fit, with `n_rows` and one column per feature."""
        cluster = col("cluster")
        return (
            self.best()
            .select(
                *self.keys,
                "sizes",
                posexplode("centroids").alias("cluster", "centroid"),
            )
            .select(
                *self.keys,
                cluster,
                get("sizes", cluster).alias("n_rows"),
                *self.feature_columns(col("centroid")),
            )
        )

    def unfitted(self) -> DataFrame:
        """Return ledgers with too little data, with `n_rows` (complete rows) and a `message`."""
        return self.table.where(isnotnull("message")).select(
            *self.keys, "n_rows", "message"
        )

    def assign(self, ledgers: Ledgers) -> Ledgers:
        """Add each row's `cluster` and `centroid`, and its ledger's best `k` and `silhouette`."""
        return ledgers.lookup(self.best().select(*self.keys, *_MODEL)).transform(
            self.with_best_fit
        )

    def with_best_fit(self, rows: DataFrame) -> DataFrame:
        """Like `assign`, but for rows that already have their ledger's columns from `best`."""
        centroid = get("centroids", col("cluster"))
        return (
            self.with_cluster(rows).withColumn("centroid", centroid).drop(*_MODEL[2:])
        )

    def with_cluster(self, rows: DataFrame) -> DataFrame:
        """Add `cluster` using each row's `centres` and `scale`; null if a feature is missing."""
        if self.largest_k and self.largest_k * len(self.features) <= _SPELLED_TERMS:
            cluster = vectors.assign_cluster(
                self.features, "centres", "scale", self.largest_k
            )
            return rows.withColumn("cluster", cluster)
        vector = when(vectors.is_complete(self.features), array(*self.features))
        distances = vectors.centroid_distances("_vector", "centres", "scale")
        return (
            rows.withColumn("_vector", vector.cast("array<double>"))
            .withColumn("_distances", when(isnotnull("_vector"), distances))
            .withColumn("cluster", vectors.nearest(col("_distances")))
            .drop("_vector", "_distances")
        )

    def feature_columns(self, centroid: Column) -> list[Column]:
        """Split a centroid array into one named column per feature."""
        return [centroid[index].alias(name) for index, name in enumerate(self.features)]


@dataclass(frozen=True)
class KMeans:
    """Estimator that fits a separate k-means model to each ledger.

    `k` is a number of clusters, the name of a column holding each ledger's k, or a range to
    search by mean Euclidean silhouette. If `features` is not set, all five features are used when
    available, and the three basic features otherwise.

    For each k, `starts` k-means++ runs iterate over all rows as described in `KMeansParams`, and
    the run with the lowest inertia is kept. Clusters are numbered roughly by their first feature.
    An oversized ledger is initialized from its distinct points, or from at most `summary_cells`
    grid cells if it has more points than that, and its silhouette scores are accurate to within
    `silhouette_error`. The result does not depend on row order or partitioning.
    """

    features: tuple[str, ...] | None = None
    k: int | str | range = range(2, 6)
    standardize: bool = True
    starts: int = 10
    seed: int = 42
    tolerance: float = 0.003
    max_iterations: int = 300
    summary_cells: int = DEFAULT_TASK_ROWS
    silhouette_error: float = SILHOUETTE_ERROR

    def __post_init__(self) -> None:
        if self.features is not None and not self.features:
            raise ValueError("The feature list is empty")
        if isinstance(self.k, int) and self.k < 1:
            raise ValueError("k must be at least 1")
        if min(self.starts, self.max_iterations, self.summary_cells) < 1:
            raise ValueError(
                "starts, max_iterations and summary_cells must be at least 1"
            )

    def fit(self, ledgers: Ledgers) -> Segmentation:
        """Fit each ledger on its rows with no missing features, and materialize the models."""
        return self._stored(ledgers)

    def cluster(self, ledgers: Ledgers) -> tuple[Segmentation, Ledgers]:
        """Combine `fit` and `Segmentation.assign`, computing the input rows only once.

        A regular ledger's rows are stored alongside its model, which avoids a join.
        """
        keys = ledgers.keys
        ledgers = ledgers.stored(oversized_only=True)
        members_agg = collect_list(struct(*ledgers.parts[0].drop(*keys).columns)).alias(
            "members"
        )
        with_members = self._stored(
            ledgers, members_agg, **LONG_ROW_OPTIONS, **PLAIN_ENCODING_OPTIONS
        )
        models = replace(with_members, table=with_members.table.drop("members"))
        clustered = models.assign(replace(ledgers, regular=None))
        if ledgers.regular is None:
            return models, clustered
        members_df = with_members.best().select(*keys, inline("members"), *_MODEL)
        return models, replace(clustered, regular=models.with_best_fit(members_df))

    def plan(self, ledgers: Ledgers, *extra_aggs: Column) -> DataFrame:
        """Build the `Segmentation` table, adding `extra_aggs` for regular ledgers."""
        features = self._features_of(ledgers)
        ledgers.require(*features)
        passthrough = [self.k] if isinstance(self.k, str) else []
        space = FeatureSpace(
            ledgers.keys,
            features,
            self.standardize,
            carry=passthrough,
            n_regular=ledgers.n_regular,
        )

        def fit_regular(rows: DataFrame) -> DataFrame:
            tasks = space.gather(rows, *extra_aggs).withColumns(self._task())
            fit_batch = partial(
                _short_fits, self._seeding, self._rules, isinstance(self.k, range)
            )
            return tasks.withColumn(
                "fits", kernels.apply_batch_udf(fit_batch, _FITS, "ks")
            )

        def fit_oversized(rows: DataFrame) -> DataFrame:
            points = space.scatter(materialize(rows, "ledgers"))
            tasks = points.ledgers.withColumns(self._task())
            fitted = tasks.join(self._long_fit(points, tasks), "ledger", "left")
            return fitted.withColumn("fits", coalesce("fits", array().cast(_FITS)))

        temp_columns = ("points", "ledger", "mean", "ks", *passthrough)
        fitted = ledgers.branch(fit_regular, fit_oversized).drop(*temp_columns)
        first, *others = fitted.parts
        return first.unionByName(*others, allowMissingColumns=True) if others else first

    def seeds(self, points: DistributedPoints, tasks: DataFrame) -> DataFrame:
        """Return the initial centres of each distinct start, per ledger and k in its `ks`."""
        table = points.table
        max_cells = self.summary_cells
        sizes = cells.grid_sizes(
            table, ["ledger"], points.width, max_cells, cells.COARSE_LEVELS
        )
        sizes = sizes.join(tasks.where(isnotnull("ks")), "ledger", "semi")
        sizes = sizes.withColumn("budget", lit(max_cells))
        grids = cells.choose_grids(table, sizes, ["ledger"], points.width, max_cells)
        cell = (
            array(*expand_per_feature("x{0}", points.width), "weight")
            .cast("array<double>")
            .alias("values")
        )
        summaries = (
            spread(
                cells.aggregate_cells(points.table, grids, ["ledger"], points.width),
                ["ledger"],
            )
            .groupBy(
                "ledger", (col("resolution") == cells.RESOLUTIONS[-1]).alias("is_exact")
            )
            .agg(vectors.collect_sorted("corner", "cell", cell).alias("cells"))
            .withColumn("points", flatten("cells.values"))
        )
        runs_schema = f"array<struct<k: int, start: int, centres: {_CENTRES}>>"
        runs = kernels.apply_ledger_udf(
            partial(_initialize_runs, self._seeding), runs_schema, "ks", "is_exact"
        )
        seeded = summaries.join(tasks, "ledger").withColumn("runs", runs)
        return seeded.select("ledger", "scale", inline("runs"))

    def _stored(
        self, ledgers: Ledgers, *extra_aggs: Column, **options: str
    ) -> Segmentation:
        """Materialize `plan`, passing `options` to the Parquet writer."""
        spark = ledgers.rows.sparkSession
        with use_small_batches(spark), use_sorted_aggregation(spark):
            table = distil(
                spark, "fits", lambda: self.plan(ledgers, *extra_aggs), **options
            )
        if isinstance(self.k, str):
            largest_k = table.agg(F.max(array_max("fits.k"))).first()[0]
        else:
            largest_k = (
                max(self.k, default=None) if isinstance(self.k, range) else self.k
            )
        return Segmentation(table, ledgers.keys, self._features_of(ledgers), largest_k)

    def _long_fit(self, points: DistributedPoints, tasks: DataFrame) -> DataFrame:
        """Compute `fits` for each oversized `ledger`. All ks and starts share the query plans."""
        runs = lloyd.run_iterations(points, self.seeds(points, tasks), self._rules)
        # Compare in single precision so that summation order cannot break ties between starts.
        sort_key = struct(col("inertia").cast("float"), "start")
        best_run = min_by(
            struct("start", "scale", *kernels.KMeansResult._fields), sort_key
        ).alias("winner")
        fits = runs.groupBy(*CLUSTERING).agg(best_run).select(*CLUSTERING, "winner.*")
        if isinstance(self.k, range):
            fits = materialize(fits, "winners")
            labelled = points.assigned(fits, max([*self.k, 1]))
            scores = estimate_bounded_scores(
                points, labelled, self.silhouette_error, fits
            )
            mean_score = (F.sum("score_sum") / F.sum("n_rows")).alias("silhouette")
            fits = fits.join(scores.groupBy(*CLUSTERING).agg(mean_score), CLUSTERING)
        else:
            fits = fits.withColumn("silhouette", lit(None).cast("double"))
        sorted_fits = vectors.collect_sorted(
            "k", *kernels.KMeansResult._fields, "silhouette"
        )
        return fits.groupBy("ledger").agg(sorted_fits.alias("fits"))

    @property
    def _seeding(self) -> Callable:
        options = {"starts": self.starts, "random_seed": self.seed}
        return partial(kernels.seed, iterations=self.max_iterations - 1, **options)

    @property
    def _rules(self) -> KMeansParams:
        return KMeansParams(self.max_iterations, self.tolerance)

    def _features_of(self, ledgers: Ledgers) -> tuple[str, ...]:
        return self.features or available_features(ledgers.parts[0].columns)

    def _task(self) -> dict[str, Column]:
        """Build per-ledger columns: the k values to fit (`ks`), or a `message` if none apply."""
        n_rows = col("n_rows")
        if isinstance(self.k, range):
            candidate_ks = lit(sorted(k for k in self.k if k >= 2)).cast("array<int>")
            ks = F.filter(candidate_ks, lambda k: k < n_rows)
            message = (
                when(n_rows < 3, TOO_FEW_ROWS)
                .when(array_size(ks) == 0, EMPTY_K_RANGE)
                .when(array_max("scale") == 0, ALL_ALIKE)
            )
        else:
            k = col(self.k) if isinstance(self.k, str) else lit(self.k)
            ks = array(k)
            message = when(k.isNull() | (n_rows < k), TOO_FEW_ROWS)
        return {"ks": when(message.isNull(), ks), "message": message}


# The five standardized features, with 2 to 5 clusters chosen by silhouette.
AUTO_K = KMeans(FEATURES)


def with_chosen_k(ledgers: Ledgers, estimator: KMeans = AUTO_K) -> Ledgers:
    """Add `chosen_k`, the number of clusters that `estimator` selects for each row's ledger."""
    best_k_df = (
        estimator.fit(ledgers).best().select(*ledgers.keys, col("k").alias("chosen_k"))
    )
    return ledgers.lookup(best_k_df)


def _best_fit() -> Column:
    """Select the fit with the highest silhouette score, breaking ties by smallest k."""
    max_score = array_max("fits.silhouette")
    return get(F.filter("fits", lambda fit: fit["silhouette"].eqNullSafe(max_score)), 0)


def _short_fits(
    seeding: Callable, rules: KMeansParams, scored: bool, ledgers: list[tuple]
) -> Iterator:
    """Fit regular `(points, scale, ks)` ledgers, yielding `(index, fits)` in arbitrary order."""
    yield from ((index, []) for index, (_, _, ks) in enumerate(ledgers) if not ks)
    for ks, indices, *batch in stacks(ledgers):
        (values, weights, scale), ledger_idx = batch, np.arange(len(indices))
        best_seeds = (
            centres[ledger_idx, costs.argmin(axis=1)]
            for centres, costs in seeding(*batch, ks)
        )
        fits, labellings = zip(
            *(run_lloyd_batch(*batch, centres, rules) for centres in best_seeds)
        )
        scores = np.full((len(indices), len(ks)), None)
        if scored:
            scores = batch_silhouette_scores(
                values * scale[:, None], weights, np.stack(labellings, 1)
            )
        for index, *results in zip(
            indices.tolist(), zip(*fits), scores.tolist(), strict=True
        ):
            yield index, [
                (k, *fit, score) for k, fit, score in zip(ks, *results, strict=True)
            ]


def _initialize_runs(
    seeding: Callable, summary: np.ndarray, scale: np.ndarray, ks: list, is_exact: bool
) -> list[tuple]:
    """Return the `(k, start, centres)` runs for one ledger's summary.

    An exact summary needs only its best start; a grid summary keeps every start with a distinct
    cost. If there are fewer than k cells, centres are duplicated and later reseeded by Lloyd's
    algorithm.
    """
    seeded = seeding(summary[None, :, :-1], summary[None, :, -1], scale[None], ks)
    rankings = (
        seeds[np.unique(costs, return_index=True)[1]] for (seeds,), (costs,) in seeded
    )
    return [
        (
            k,
            start,
            (centres if is_exact else np.resize(centres, (k, len(scale)))).tolist(),
        )
        for k, ranked in zip(ks, rankings, strict=True)
        for start, centres in enumerate(ranked[: 1 if is_exact else None])
    ]
