"""Test the clustering jobs on the sample tables against reference k-means and silhouettes."""

from functools import cache

import numpy as np
import pytest

from pennytrail.plans import inputs_sql, segments
from pennytrail.schema import BASIC_FEATURES, FEATURES
from tests import brute_force
from tests.support import LAYOUTS, to_pandas, settings, query_to_pandas, stored

FIVE, THREE = list(FEATURES), list(BASIC_FEATURES)


@pytest.fixture(params=["regular", "few_split"])
def any_layout(request, spark):
    with settings(spark, LAYOUTS[request.param]):
        yield


@cache
def history(data_dir):
    rows = query_to_pandas(data_dir, inputs_sql.assigned(inputs_sql.CLASSIFIED_HISTORY))
    return rows.rename(columns={"cluster": "saved_cluster"})


def join_features(result_df, data_dir):
    rows = to_pandas(result_df).merge(
        history(data_dir), on=["line_id", "account_id"], validate="1:1"
    )
    assert len(rows) == len(history(data_dir))
    return rows


def check_and_iter_fitted_accounts(rows, features, can_fit):
    """Check `fitted` and `cluster`, and yield each fitted account's rows with non-null features."""
    for _, account in rows.groupby("account_id"):
        complete_rows = account.dropna(subset=features)
        should_fit = bool(len(complete_rows)) and can_fit(
            complete_rows[features].to_numpy()
        )
        assert set(account["fitted"]) == {should_fit}
        n_clustered = len(complete_rows) if should_fit else 0
        assert (
            account["cluster"].count()
            == complete_rows["cluster"].count()
            == n_clustered
        )
        if should_fit:
            assert complete_rows.groupby(features)["cluster"].nunique().max() == 1
            yield complete_rows, complete_rows[features].to_numpy(), complete_rows[
                "cluster"
            ].to_numpy(int)


def can_choose_k(points):
    return len(points) >= 3 and len(np.unique(points, axis=0)) > 1


def assert_fits_converged_near_best(fits, max_inertia_ratio, min_pass_rate):
    """Assert that all (points, labels, k) fits converged and most are near the reference inertia.

    The largest fit, and at least `min_pass_rate` of all fits, must have an inertia of at most
    `max_inertia_ratio` times that of the best of ten reference runs.
    """
    within_tolerance = {}
    for points, labels, k in fits:
        assert set(labels) == set(range(min(k, len(np.unique(points, axis=0)))))
        assert brute_force.count_misassigned(points, labels) <= 0.01 * len(points)
        reference_inertia = brute_force.inertia(
            points, brute_force.reference_kmeans(points, k)
        )
        within_tolerance[len(points), len(within_tolerance)] = (
            brute_force.inertia(points, labels)
            <= reference_inertia * max_inertia_ratio + 1e-9
        )
    assert np.mean(list(within_tolerance.values())) >= min_pass_rate
    assert within_tolerance[max(within_tolerance)]


def test_basic_segmentation_fits_two_clusters_and_flags_cheaper_as_micro(
    spark, sample_dir, any_layout, tmp_path
):
    rows = join_features(
        segments.basic_segmentation(spark, sample_dir, tmp_path), sample_dir
    )
    totals = to_pandas(stored(spark, tmp_path, "basic_segmentation/totals"))
    totals = totals.set_index("account_id")
    accounts = list(
        check_and_iter_fitted_accounts(rows, THREE, lambda points: len(points) >= 2)
    )
    assert_fits_converged_near_best(
        [(points, labels, 2) for _, points, labels in accounts], 1.05, 0.95
    )
    for account, _, labels in accounts:
        micro_cluster = account.groupby("cluster")["amount"].mean().round(9).idxmin()
        assert list(account["is_micro"]) == list(labels == micro_cluster)
        micro_spend = totals.loc[account["account_id"].iloc[0], "micro_spend"]
        assert micro_spend == pytest.approx(
            account["amount"][labels == micro_cluster].sum()
        )
    assert rows["is_micro"].isna().equals(rows["cluster"].isna())
    unfitted = to_pandas(stored(spark, tmp_path, "basic_segmentation/unfitted"))
    assert set(unfitted["account_id"]) == set(rows["account_id"][~rows["fitted"]])


def test_auto_segment_silhouettes_are_accurate_and_near_best_reference(
    spark, sample_dir, any_layout, tmp_path
):
    rows = join_features(segments.auto_segment(spark, sample_dir, tmp_path), sample_dir)
    centroids = to_pandas(
        stored(spark, tmp_path, "auto_segment/centroids").sort("cluster")
    )
    score_gaps = []
    for account, raw_points, labels in check_and_iter_fitted_accounts(
        rows, FIVE, can_choose_k
    ):
        points = brute_force.standardized(raw_points)
        account_summary = account[
            ["account_id", "best_k", "silhouette"]
        ].drop_duplicates()
        ((account_id, k, score),) = account_summary.itertuples(index=False)
        assert set(labels) == set(range(int(k)))
        assert brute_force.count_misassigned(points, labels) <= 0.01 * len(points)
        assert score == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=0.005
        )
        account_centroids = centroids[centroids["account_id"] == account_id][FIVE]
        assert np.allclose(
            account_centroids, brute_force.cluster_means(raw_points, labels)
        )
        reference_labels = (
            brute_force.reference_kmeans(points, k)
            for k in range(2, min(6, len(points)))
        )
        score_gaps.append(
            max(brute_force.silhouettes(points, r).mean() for r in reference_labels)
            - score
        )
    assert np.mean(score_gaps) < 0.005
    assert rows[~rows["fitted"]][["best_k", "silhouette"]].isna().all(axis=None)


def test_select_k_returns_consistent_fit_for_every_candidate(
    spark, sample_dir, any_layout
):
    candidates = to_pandas(segments.select_k(spark, sample_dir)).sort_values("k")
    within_tolerance = []
    for account_id, account in (
        history(sample_dir).dropna(subset=FIVE).groupby("account_id")
    ):
        points = brute_force.standardized(account[FIVE].to_numpy())
        fits = candidates[candidates["account_id"] == account_id]
        expected_ks = (
            list(range(2, min(6, len(points)))) if can_choose_k(points) else []
        )
        assert list(fits["k"]) == expected_ks
        assert list(fits.index[fits["is_best"]]) == (
            [fits["silhouette"].idxmax()] if len(fits) else []
        )
        for fit in fits.itertuples():
            centres = np.stack(fit.centroids)
            sq_distances = brute_force.squared_distances(points, centres)
            labels = sq_distances.argmin(axis=1)
            assert fit.n_rows == len(points)
            assert len(centres) == min(fit.k, len(np.unique(points, axis=0)))
            assert np.allclose(
                centres, brute_force.cluster_means(points, labels), atol=0.01
            )
            assert fit.inertia == pytest.approx(
                sq_distances.min(axis=1).sum(), rel=1e-9, abs=1e-9
            )
            exact = brute_force.silhouettes(points, labels).mean()
            assert fit.silhouette == pytest.approx(exact, abs=0.005)
            reference_inertia = brute_force.inertia(
                points, brute_force.reference_kmeans(points, fit.k)
            )
            within_tolerance.append(fit.inertia <= 1.1 * reference_inertia + 1e-9)
            assert within_tolerance[-1] or fit.n_rows < candidates["n_rows"].max()
    assert np.mean(within_tolerance) >= 0.95


def test_kmeans_auto_k_fits_unscaled_features_with_selected_k(
    spark, sample_dir, any_layout
):
    rows = join_features(segments.kmeans_auto_k(spark, sample_dir), sample_dir)
    best_fits = to_pandas(segments.select_k(spark, sample_dir).where("is_best"))
    k_by_account = rows.groupby("account_id")["k"].max().dropna()
    assert dict(k_by_account) == dict(best_fits.set_index("account_id")["k"])
    accounts = check_and_iter_fitted_accounts(rows, THREE, can_choose_k)
    assert_fits_converged_near_best(
        [(p, labels, int(a["k"].iloc[0])) for a, p, labels in accounts], 1.1, 0.9
    )


def test_kmeans_chosen_features_reports_centroids_in_original_units(
    spark, sample_dir, any_layout
):
    rows = join_features(segments.kmeans_chosen_features(spark, sample_dir), sample_dir)
    accounts = list(
        check_and_iter_fitted_accounts(
            rows, ["amount", "frequency"], lambda points: len(points) >= 3
        )
    )
    assert_fits_converged_near_best(
        [(brute_force.standardized(p), labels, 3) for _, p, labels in accounts],
        1.1,
        0.9,
    )
    for account, points, labels in accounts:
        centroids = account[["centroid_amount", "centroid_frequency"]]
        assert np.allclose(
            centroids, brute_force.cluster_means(points, labels)[labels], rtol=1e-9
        )


@pytest.mark.parametrize("columns", [[], ["amount", "mood"]])
def test_kmeans_chosen_features_rejects_invalid_feature_list(spark, small_dir, columns):
    with pytest.raises(ValueError, match="empty|mood"):
        segments.kmeans_chosen_features(spark, small_dir, columns)


def test_kmeans_pooled_fits_one_model_over_all_accounts(spark, sample_dir, tmp_path):
    rows = join_features(
        segments.kmeans_pooled(spark, sample_dir, tmp_path), sample_dir
    )
    assert rows["complete"].equals(rows[FIVE].notna().all(axis=1))
    assert rows["complete"].equals(rows["cluster"].notna())
    complete_rows = rows[rows["complete"]]
    raw_points = complete_rows[FIVE].to_numpy()
    labels = complete_rows["cluster"].to_numpy(int)
    assert_fits_converged_near_best(
        [(brute_force.standardized(raw_points), labels, 5)], 1.02, 1
    )
    centroids = to_pandas(
        stored(spark, tmp_path, "kmeans_pooled/centroids").sort("cluster")
    )
    assert np.allclose(centroids[FIVE], brute_force.cluster_means(raw_points, labels))


def test_refine_saved_centroids_matches_twenty_lloyd_iterations(
    spark, sample_dir, any_layout
):
    refined = to_pandas(segments.refine_saved_centroids(spark, sample_dir)).sort_values(
        "cluster"
    )
    assigned = history(sample_dir).dropna(subset="saved_cluster")
    assert set(refined["account_id"]) == set(assigned["account_id"])
    for account_id, account in assigned.groupby("account_id"):
        raw_points = np.stack(account["vector"])
        points = brute_force.standardized(raw_points)
        centres = brute_force.standardized(
            np.stack(account["model_centroids"].iloc[0]), like=raw_points
        )
        for _ in range(20):
            distances = np.sqrt(brute_force.squared_distances(points, centres))
            labels = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(
                axis=1
            )
            centres[np.unique(labels)] = brute_force.cluster_means(points, labels)
        actual = refined[refined["account_id"] == account_id]
        assert list(actual["n_rows"]) == list(
            np.bincount(labels, minlength=len(centres))
        )
        means = brute_force.cluster_means(raw_points, labels)
        assert np.allclose(np.stack(actual["centroid"].dropna()), means, rtol=1e-9)


def test_cluster_silhouette_is_exact_for_small_accounts_and_approximate_for_large(
    spark, sample_dir, any_layout
):
    scores = to_pandas(segments.cluster_silhouette(spark, sample_dir)).set_index(
        "account_id"
    )
    assigned = history(sample_dir).dropna(subset=["saved_cluster", *FIVE])
    assert set(scores.index) == set(assigned["account_id"])
    for account_id, account in assigned.groupby("account_id"):
        labels = account["saved_cluster"].to_numpy(int)
        actual = scores.loc[account_id]
        assert (actual["n_rows"], actual["n_clusters"]) == (
            len(labels),
            len(set(labels)),
        )
        if len(set(labels)) == 1:
            assert np.isnan(actual["silhouette"])
            continue
        exact = brute_force.silhouettes(
            brute_force.standardized(account[FIVE].to_numpy()), labels
        )
        tolerance = 1e-9 if len(labels) <= 2000 else 0.005
        assert actual["silhouette"] == pytest.approx(exact.mean(), abs=tolerance)


def test_pooled_silhouette_approximates_exact_pairwise_score(
    spark, sample_dir, any_layout
):
    scores = to_pandas(segments.approx_pooled_silhouette(spark, sample_dir)).set_index(
        "category"
    )
    rows = pooled_silhouettes(sample_dir)
    groups = {"all": rows, **dict(list(rows.groupby("category")))}
    assert dict(scores["n_rows"]) == {
        name: len(group) for name, group in groups.items()
    }
    for name, group in groups.items():
        assert scores.loc[name, "silhouette"] == pytest.approx(
            group["exact"].mean(), abs=0.005
        )


@cache
def pooled_silhouettes(data_dir):
    rows = history(data_dir).dropna(subset=FIVE)
    points = brute_force.standardized(rows[FIVE].to_numpy())
    return rows.assign(
        exact=brute_force.silhouettes(points, rows["category"].to_numpy())
    )
