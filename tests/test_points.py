"""Test distributed grid cells, k-means and silhouettes against single-task and reference results."""

import re
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from pennytrail.operators.clustering import (
    KMeans,
    cells,
    kernels,
    kmeans,
    lloyd,
    silhouette,
)
from pennytrail.operators.clustering.kernels import KMeansParams
from pennytrail.operators.clustering.points import FeatureSpace, expand_per_feature
from pennytrail.operators.clustering.silhouette import silhouette_by_label
from pennytrail.operators.ledgers import TASK_ROWS_SETTING, Ledgers
from pennytrail.schema import BASIC_FEATURES, FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    is_close,
    to_pandas,
    records,
    settings,
)

NUM_POINTS = 6444


def generate_labeled_datasets():
    rng = np.random.default_rng(4)
    noise = rng.normal(size=(NUM_POINTS, 5))
    labels = np.arange(NUM_POINTS) % 3
    heavy_tailed = np.exp(2 * noise)
    mixed_density = np.where(
        labels[:, None] == 0, noise, noise * 1e-3 + labels[:, None] * 2e-3
    )
    return {
        "overlapping": (noise + labels[:, None] * 0.5, labels),
        "unrelated labels": (noise, labels),
        "heavy tails": (heavy_tailed, (heavy_tailed[:, 0] > 1).astype(int)),
        "one wild outlier": (
            np.vstack([noise[1:] + labels[1:, None], np.full(5, 1e12)]),
            labels,
        ),
        "dense specks in a cloud": (mixed_density, labels),
        "tiny clusters": (noise, np.minimum(np.arange(1, NUM_POINTS + 1) // 2, 3)),
        "400 clusters": (
            noise,
            brute_force.squared_distances(noise, noise[:400]).argmin(axis=1),
        ),
    }


def create_ledger(spark, values, labels):
    schema = ", ".join(
        ["account_id BIGINT", "label INT", *(f"{name} DOUBLE" for name in FEATURES)]
    )
    rows = (
        (1, label, *point) for label, point in zip(labels, values.tolist(), strict=True)
    )
    return Ledgers.of(create_df(spark, schema, rows))


@pytest.fixture(scope="module")
def every_shape(spark):
    """Return one oversized ledger per synthetic dataset, keyed by `shape`."""
    schema = ", ".join(
        ["shape STRING", "label INT", *(f"{name} DOUBLE" for name in FEATURES)]
    )
    rows = [
        (shape, label, *point)
        for shape, (values, labels) in generate_labeled_datasets().items()
        for label, point in zip(labels, values.tolist(), strict=True)
    ]
    return Ledgers.scattered(create_df(spark, schema, rows), ["shape"])


def fit_from_centres(spark, amounts, centres, params):
    """Return the distributed fit from the given centres, asserting it matches a single-task fit."""
    values, centres = (np.outer(scalars, np.ones(5)) for scalars in (amounts, centres))
    df = create_ledger(spark, values, [0] * len(values)).rows
    points = FeatureSpace(["account_id"], FEATURES, standardize=False).scatter(df)
    run_config = {"k": len(centres), "start": 0, "centres": centres.tolist()}
    runs_df = points.ledgers.withColumns(
        {name: lit(value) for name, value in run_config.items()}
    )
    plan = (
        lloyd.run_assignment_step(points, runs_df, params, len(centres))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan.toString())
    (fit,) = records(
        lloyd.run_iterations(points, runs_df, params).select(
            *kernels.KMeansResult._fields
        )
    )
    local_fit, _ = kernels.run_lloyd(
        values, np.ones(len(values)), np.ones(5), centres, params
    )
    assert is_close(fit, local_fit._asdict() | {"inertia": float(local_fit.inertia)})
    return fit


def test_cell_aggregation_limits_cell_count_and_preserves_weight_mean_and_variance(
    every_shape,
):
    points = FeatureSpace(["shape"], FEATURES).scatter(every_shape.rows)
    grids_df = cells.select_finest_grids(
        cells.grid_sizes(points.table, ["ledger"], 5, 500), ["ledger"], 500
    )
    cells_df = cells.aggregate_cells(points.table, grids_df, ["ledger"], 5).join(
        points.ledgers, "ledger"
    )
    for shape, group in to_pandas(cells_df).groupby("shape"):
        assert 1 < len(group) <= 1.5 * 500
        assert group["weight"].sum() == NUM_POINTS
        assert np.allclose(
            group["weight"] @ group[expand_per_feature("x{0}", 5)],
            generate_labeled_datasets()[shape][0].sum(axis=0),
        )
        between_variance = np.cov(
            group[expand_per_feature("z{0}", 5)].T, fweights=group["weight"], bias=True
        ).trace()
        assert between_variance + group["weight"] @ group[
            "variance"
        ] / NUM_POINTS == pytest.approx(5)


@pytest.mark.parametrize(
    "error", [0.01, pytest.param(0.0001, marks=pytest.mark.exhaustive)]
)
def test_silhouette_is_within_requested_error(every_shape, error):
    scores = to_pandas(silhouette_by_label(every_shape, col("label"), error=error))
    for shape, (values, labels) in generate_labeled_datasets().items():
        actual = scores[scores["shape"] == shape].sort_values("label")
        exact = brute_force.silhouettes(brute_force.standardized(values), labels)
        assert list(actual["n_rows"]) == list(np.bincount(labels))
        assert actual["score_sum"].sum() / NUM_POINTS == pytest.approx(
            exact.mean(), abs=error
        )
        assert all(
            abs(actual["score_sum"] - np.bincount(labels, exact))
            <= 2 * error * actual["n_rows"]
        )


@pytest.mark.parametrize("shape", generate_labeled_datasets())
def test_single_task_silhouette_is_exact(shape):
    values, labels = (
        array[-1500:] if "wild" in shape else array[:1500]
        for array in generate_labeled_datasets()[shape]
    )
    (sums,) = kernels.silhouette_sums(values, np.ones(1500), [labels])
    assert np.allclose(
        sums, np.bincount(labels, brute_force.silhouettes(values, labels))
    )


def test_silhouette_is_null_for_single_label(spark, layout):
    ledger = create_ledger(spark, np.eye(5), [7, 7, 7, 7, None])
    assert silhouette_by_label(ledger, col("label")).collect() == [(1, 7, 4, None)]


def test_distributed_fits_match_single_task_fits_for_large_ledger(spark):
    values, labels = generate_labeled_datasets()["overlapping"]
    single_task_df = (
        KMeans().fit(create_ledger(spark, values, labels)).candidates().sort("k")
    )
    assert all(row["converged"] for row in single_task_df.collect())
    with settings(spark, {TASK_ROWS_SETTING: 5000}):
        distributed_df = (
            KMeans().fit(create_ledger(spark, values, labels)).candidates().sort("k")
        )
    assert_same_rows(
        distributed_df.drop("silhouette"), single_task_df.drop("silhouette")
    )
    approximate, exact = (
        to_pandas(df)["silhouette"] for df in (distributed_df, single_task_df)
    )
    assert np.allclose(approximate, exact, rtol=0, atol=KMeans.silhouette_error)


def test_initializations_from_coarse_cells_are_evaluated_on_all_rows(spark):
    values, labels = generate_labeled_datasets()["dense specks in a cloud"]
    values = values + 6 * np.eye(5)[np.arange(NUM_POINTS) % 5]
    ledger = Ledgers.scattered(create_ledger(spark, values, labels).rows)
    clustered = to_pandas(KMeans(k=5, summary_cells=200).cluster(ledger)[1].rows)
    points = brute_force.standardized(clustered[list(FEATURES)].to_numpy())
    clusters = clustered["cluster"]
    reference_inertia = brute_force.inertia(
        points, brute_force.reference_kmeans(points, 5)
    )
    assert brute_force.inertia(points, clusters.to_numpy()) <= 1.001 * reference_inertia


def test_fit_reports_not_converged_at_max_iterations(spark, layout):
    ledger = create_ledger(
        spark, generate_labeled_datasets()["overlapping"][0][:30], [0] * 30
    )
    model = KMeans(k=2, max_iterations=1, summary_cells=4)
    assert model.fit(ledger).best().first()["converged"] is False


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    fit = fit_from_centres(
        spark, [0.0, 2.0, 9.0, 11.0, 30.0], [1.0, 10.0, 1000.0], KMeansParams(9)
    )
    assert [centre[0] for centre in fit["centres"]] == [1, 10, 30]


def test_ties_resolve_to_lowest_index_and_empty_clusters_keep_centroids(spark):
    params = KMeansParams(20, reseed=False, tie=1e-9)
    fit = fit_from_centres(spark, [0.0, 1.0, 2.0], [1.0 + 1e-12, 1.0, 50.0], params)
    assert fit["sizes"] == [3, 0, 0]
    assert [centroid[0] for centroid in fit["centroids"]] == [1, 1, 50]


def test_k_selection_falls_back_to_basic_features(spark):
    values = np.outer([0.0, 0.1, 5.0, 5.1, 20.0, 20.1], np.ones(5))
    segmentation = KMeans().fit(
        create_ledger(spark, values, [0] * 6).drop("budget_pct")
    )
    assert (segmentation.features, segmentation.best().first()["k"]) == (
        BASIC_FEATURES,
        3,
    )


@pytest.mark.parametrize("ks", [range(4, 3), range(0, 2), range(5, 9)])
def test_no_valid_k_returns_empty_range_message(spark, ks):
    unfitted_df = KMeans(k=ks).fit(create_ledger(spark, np.eye(5), [0] * 5)).unfitted()
    assert unfitted_df.first()["message"] == kmeans.EMPTY_K_RANGE


def generate_small_ledgers(count):
    """Generate ledgers of 12, 40 and 120 distinct points, each with a few duplicates."""
    rng, ledgers = np.random.default_rng(7), []
    for size in np.resize([12, 40, 120], count):
        values = np.exp(rng.normal(size=(size, 5)))[np.arange(size + 3) % size]
        points = np.column_stack([values, np.zeros(len(values))])
        ledgers.append((points, 1 / values.std(axis=0), [2, 3, 4, 5]))
    return ledgers


@pytest.mark.parametrize("model", [KMeans(), KMeans(max_iterations=2)])
def test_equal_size_ledgers_are_batched_and_match_individual_fits(model):
    ledgers = generate_small_ledgers(24)
    seeding_spy = mock.Mock(wraps=model._seeding)

    def fit_ledgers(batch):
        return dict(kmeans._short_fits(seeding_spy, model._rules, True, batch))

    batched_fits = fit_ledgers(ledgers)
    assert seeding_spy.call_count == 3
    for index, (points, scale, ks) in enumerate(ledgers):
        individual_fits = fit_ledgers([(points, scale, ks)])[0]
        assert is_close(
            list(map(list, batched_fits[index])), list(map(list, individual_fits))
        )
        for _, centres, _, sizes, _, _, score in batched_fits[index]:
            scaled = points[:, :-1] * scale
            labels = brute_force.squared_distances(scaled, centres * scale).argmin(
                axis=1
            )
            assert sizes == list(np.bincount(labels))
            assert score == pytest.approx(
                brute_force.silhouettes(scaled, labels).mean()
            )


def test_silhouette_bounds_prune_clusters_that_cannot_be_nearest():
    rng = np.random.default_rng(5)
    labels = np.arange(400) // 100
    means = rng.normal(size=(400, 5)) + 20 * labels[:, None]
    offsets = 0.05 * rng.normal(size=means.shape)
    summary = np.column_stack(
        [means, np.full(400, 2), (offsets**2).sum(axis=1), labels]
    )
    values = np.vstack([means - offsets, means + offsets])
    labels = np.tile(labels, 2)
    points = np.column_stack([values[labels == 0], np.ones(200)])
    with mock.patch.object(kernels, "_factors", wraps=kernels._factors) as factors_spy:
        n_rows, lower, estimate, upper = kernels.silhouette_bounds(
            points, np.ones(5), 0, summary.ravel()
        )
    assert (
        sum(len(left) * len(right) for (left, right), _ in factors_spy.call_args_list)
        == 200 * 200
    )
    exact = brute_force.silhouettes(values, labels)[labels == 0].sum()
    assert n_rows == 200
    assert lower <= min(exact, estimate) <= max(exact, estimate) <= upper <= lower + 0.1


def test_silhouette_points_are_materialized_once_for_all_k(spark):
    values = generate_labeled_datasets()["overlapping"][0][:300]
    materialize = silhouette.materialize
    value_counts = []

    def materialize_and_count(df, label, **options):
        df = materialize(df, label, **options)
        if label == "blocks":
            value_counts.append(df.agg(F.sum(F.size("points"))).first()[0])
        return df

    with mock.patch.object(silhouette, "materialize", materialize_and_count):
        pooled = KMeans().fit(
            Ledgers.of(create_ledger(spark, values, [0] * 300).rows, keys=())
        )
    assert value_counts == [300 * 6]
    fits = records(pooled.candidates().sort("k"))
    assert [fit["k"] for fit in fits] == [2, 3, 4, 5]
    for fit in fits:
        scaled = values * fit["scale"]
        centres = np.array(fit["centres"]) * fit["scale"]
        labels = brute_force.squared_distances(scaled, centres).argmin(axis=1)
        assert fit["silhouette"] == pytest.approx(
            brute_force.silhouettes(scaled, labels).mean()
        )


def test_ledger_udf_limits_peak_python_memory_per_batch(spark):
    def fit(points, _):
        return np.full(100, points[0, 0]).tolist()

    with mock.patch.object(F, "arrow_udf", wraps=arrow_udf) as arrow_udf_spy:
        kernels.apply_ledger_udf(fit, "array<double>")
    batch = pa.array([{"points": [float(n), 0.0], "scale": [1.0]} for n in range(5000)])
    tracemalloc.start()
    try:
        results = arrow_udf_spy.call_args.args[0](batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert results.to_pylist() == [[n] * 100 for n in range(5000)]
    # Holding all results as Python objects at once would take 16 MB.
    assert peak_bytes < 8e6
