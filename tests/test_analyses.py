"""Tests for the main analysis, its audit and the end-to-end pipeline."""

import numpy as np
import pyarrow as pa
import pytest

from pennytrail.operators.clustering import KMeans
from pennytrail.plans import (
    analyses,
    categories_sql,
    flows,
    inputs_sql,
    models_sql,
    upkeep_sql,
)
from pennytrail.schema import FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_input_files,
    to_pandas,
    run_sql,
    stop_before_writing,
    stored,
)

FEATURE_NAMES = list(FEATURES)

FIT_ELIGIBILITY_PREDICATE = f"""count(hour_decimal) >= 3
    AND count(DISTINCT ({inputs_sql.FEATURES})) FILTER (hour_decimal IS NOT NULL) > 1"""

ANALYZED_ACCOUNTS_PREDICATE = f"""account_id IN (SELECT account_id FROM {inputs_sql.CLASSIFIED_LEDGERS}
    GROUP BY account_id HAVING max(source) = 1 AND {FIT_ELIGIBILITY_PREDICATE})"""


@pytest.fixture(scope="module")
def analysis(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("analysis")
    return analyses.analyze_with_history(spark, small_dir, output_dir), output_dir


def test_features_and_categories_cover_both_ledgers(small_dir, analysis):
    expected_sql = f"""
    SELECT source, line_id, account_id, {inputs_sql.FEATURES}, {ANALYZED_ACCOUNTS_PREDICATE} AS analyzed,
        CASE WHEN {ANALYZED_ACCOUNTS_PREDICATE} THEN category END AS category
    FROM {inputs_sql.CLASSIFIED_LEDGERS}
    WHERE account_id IN (SELECT account_id FROM current_expenses)"""
    assert_same_rows(
        analysis[0].drop("cluster", "best_k", "silhouette"),
        run_sql(small_dir, expected_sql),
    )


def test_clusters_converge_and_silhouette_matches_brute_force(analysis):
    pdf = to_pandas(analysis[0])
    assert pdf["cluster"].notna().equals(pdf["analyzed"] & pdf["hour_decimal"].notna())
    for _, account in pdf.dropna(subset="cluster").groupby("account_id"):
        points = brute_force.standardized(account[FEATURE_NAMES].to_numpy())
        labels = account["cluster"].to_numpy(int)
        assert brute_force.count_misassigned(points, labels) == 0
        assert np.allclose(
            account["silhouette"], brute_force.silhouettes(points, labels).mean()
        )


def test_report_and_totals_are_published_for_analyzed_accounts(
    spark, small_dir, analysis
):
    queries_by_store = {
        "report": categories_sql.CLASSIFIED_REPORT,
        "totals": categories_sql.CURRENT_SPEND_SUMMARY,
    }
    for name, query in queries_by_store.items():
        actual_df = stored(spark, analysis[1], f"analysis/{name}").drop("n_expenses")
        assert_same_rows(
            actual_df,
            run_sql(small_dir, f"FROM ({query}) WHERE {ANALYZED_ACCOUNTS_PREDICATE}"),
        )


def test_audit_applies_new_budget_without_refitting(
    spark, small_dir, analysis, monkeypatch
):
    monkeypatch.delattr(KMeans, "plan")
    audit_df = analyses.audit_analysis(spark, small_dir, analysis[1])
    budget_override_sql = f"""(SELECT source, line_id, account_id, amount, frequency, 250 AS budget
        FROM {inputs_sql.CLASSIFIED_LEDGERS} WHERE {ANALYZED_ACCOUNTS_PREDICATE})"""
    classified_sql = inputs_sql.classify(inputs_sql.with_impact(budget_override_sql))
    assert_same_rows(
        audit_df.select("source", "line_id", "category"),
        run_sql(small_dir, f"SELECT source, line_id, category FROM {classified_sql}"),
    )
    pdf = to_pandas(audit_df).merge(to_pandas(analysis[0].drop("category")), how="left")
    audit_columns = ["cluster_name", "distance", "nearest_cluster", "zscore"]
    assert pdf[pdf["cluster"].isna()][audit_columns].isna().all(axis=None)
    for _, account in pdf.dropna(subset="cluster").groupby("account_id"):
        labels = account["cluster"].to_numpy(int)
        centroids = brute_force.cluster_means(account[FEATURE_NAMES].to_numpy(), labels)
        points = account.assign(budget_pct=account["monthly_impact"] / 2.5)[
            FEATURE_NAMES
        ].to_numpy()
        distances = np.sqrt(brute_force.squared_distances(points, centroids))
        assigned_distances = distances[np.arange(len(labels)), labels]
        assert np.allclose(account["distance"], assigned_distances)
        assert list(account["nearest_cluster"]) == list(distances.argmin(axis=1))
        assert np.allclose(
            account["zscore"],
            (assigned_distances - distances.mean(axis=1)) / distances.std(axis=1),
        )
        expected_names = account.groupby("cluster")["category"].transform(
            lambda c: c.mode().min()
        )
        assert list(account["cluster_name"]) == list(expected_names)


def test_end_to_end_resumes_after_failures_without_double_counting(
    spark, small_dir, tmp_path
):
    for store in ("ledger", "rows", "fits", "totals"):
        with stop_before_writing(store):
            flows.run_end_to_end(spark, small_dir, tmp_path)
    overview_df = flows.run_end_to_end(spark, small_dir, tmp_path)
    for store in ("ledger", "models", "scores", "analysis/fits", "analysis/rows"):
        assert len(list(tmp_path.glob(f"{store}/*/_SUCCESS"))) == 1

    history_sql = inputs_sql.conform("history_expenses")
    combined_features_sql = inputs_sql.features_from_conformed(
        f"({upkeep_sql.RECORD_EXPENSES} UNION ALL BY NAME FROM {history_sql})"
    )
    expected_sql = f"""
    SELECT account_id, coalesce(n_recorded, 0) AS n_recorded, coalesce(n_rejected, 0) AS n_rejected,
        coalesce(n_expenses, 0) AS n_expenses, total_spend IS NOT NULL AS analyzed, total_spend,
        micro_spend, primary_spend, extraordinary_spend, micro_pct,
        coalesce(trained, false) AS trained, coalesce(n_valid * trained::INT, 0) AS n_scored,
        coalesce(n_requests, 0) - n_scored AS n_refused
    FROM (SELECT account_id FROM accounts)
    FULL JOIN (SELECT account_id, count(amount) AS n_recorded, count(reject_reason) AS n_rejected
               FROM {upkeep_sql.VALIDATED_SUBMISSIONS} GROUP BY ALL) USING (account_id)
    FULL JOIN (SELECT account_id, count(origin) AS n_expenses FROM {combined_features_sql} GROUP BY ALL)
        USING (account_id)
    FULL JOIN (SELECT account_id, {inputs_sql.SPEND_TOTALS}
               FROM {upkeep_sql.CLASSIFIED_AFTER_RECORDING}
               WHERE account_id IN (SELECT account_id FROM {combined_features_sql} GROUP BY 1 HAVING {FIT_ELIGIBILITY_PREDICATE})
               GROUP BY account_id) USING (account_id)
    FULL JOIN (SELECT account_id, {FIT_ELIGIBILITY_PREDICATE} AS trained
               FROM {inputs_sql.features_from_conformed(history_sql)} GROUP BY ALL) USING (account_id)
    FULL JOIN (SELECT account_id, count(amount) AS n_valid, count(*) AS n_requests
               FROM ({models_sql.SCORING_FEATURES}) GROUP BY ALL) USING (account_id)"""
    assert_same_rows(overview_df.drop("best_k"), run_sql(small_dir, expected_sql))
    assert overview_df.where("trained <> (best_k IS NOT NULL)").isEmpty()


def test_end_to_end_validates_input_schema_before_writing(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in", history_expenses=pa.table({"line_id": [1]})
    )
    with pytest.raises(
        ValueError, match="history_expenses lacks required columns: account_id"
    ):
        flows.run_end_to_end(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
