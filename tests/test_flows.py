"""Tests for month-end close, upload analysis and file segmentation on the sample tables."""

from datetime import datetime

import numpy as np
import pytest

from pennytrail.plans import (
    flows,
    ingest_sql,
    inputs_sql,
    models_sql,
    segments,
    upkeep_sql,
)
from pennytrail.plans.analyses import ANALYSIS_INPUTS
from pennytrail.schema import BASIC_FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    append_input_files,
    to_pandas,
    records,
    run_sql,
    read_sample_table,
    query_to_pandas,
    stop_before_writing,
    stored,
    values,
)
from tests.test_analyses import FIT_ELIGIBILITY_PREDICATE

HISTORY_SQL = inputs_sql.conform("history_expenses")


def test_close_month_recovers_from_failures_and_counts_rows_exactly_once(
    spark, small_dir, tmp_path
):
    for store in ("archived_history", "scores"):
        with stop_before_writing(store):
            flows.close_month(spark, small_dir, tmp_path)
    result_df = flows.close_month(spark, small_dir, tmp_path)
    entries_sql = f"""(SELECT *, coalesce({inputs_sql.day("txn_date")} < '2025-04-01', false) AS moves
        FROM ({upkeep_sql.RECORD_EXPENSES}))"""
    updated_history_sql = (
        f"(FROM {entries_sql} WHERE moves UNION ALL BY NAME FROM {HISTORY_SQL})"
    )
    tables = [
        *ANALYSIS_INPUTS,
        "account_commands",
        "expense_submissions",
        "score_requests",
    ]
    expected_sql = f"""
    SELECT account_id, coalesce(budget, 500) AS budget, coalesce(recorded, 0) AS n_recorded,
        coalesce(moved, 0) AS n_archived, coalesce(trained, false) AS trained,
        coalesce(n, 0) AS n_rows, coalesce(budget, 500) + 0 * n AS model_budget,
        coalesce(valid * trained::INT, 0) AS n_scored, coalesce(staying, 0) AS n_expenses,
        coalesce(spend, 0) AS total_spend, n_expenses AS n_exported
    FROM ({" UNION ".join(f"SELECT account_id FROM {name}" for name in tables)})
    LEFT JOIN ({upkeep_sql.APPLY_BUDGET_CHANGES}) USING (account_id)
    LEFT JOIN (SELECT account_id, count(*) FILTER (origin = 'submission') AS recorded,
                   count(*) FILTER (moves) AS moved, count(*) FILTER (NOT moves) AS staying,
                   sum(amount) FILTER (NOT moves) AS spend
               FROM {entries_sql} GROUP BY ALL) USING (account_id)
    LEFT JOIN (SELECT account_id, count(*) AS n, {FIT_ELIGIBILITY_PREDICATE} AS trained
               FROM {inputs_sql.features_from_conformed(updated_history_sql)} GROUP BY ALL) USING (account_id)
    LEFT JOIN (SELECT account_id, count(amount) AS valid
               FROM ({models_sql.SCORING_FEATURES}) GROUP BY ALL) USING (account_id)"""
    model_columns = (
        "micro_pct",
        "centroids",
        "cluster_categories",
        "scored_by_cluster",
    )
    assert_same_rows(result_df.drop(*model_columns), run_sql(small_dir, expected_sql))
    for row in records(result_df):
        assert sum(row["scored_by_cluster"]) == row["n_scored"]
        assert (
            len(row["scored_by_cluster"])
            == len(row["centroids"])
            == len(row["cluster_categories"])
        )


def test_latest_upload_is_analyzed_with_history(spark, small_dir, tmp_path):
    tables = {
        name: read_sample_table(small_dir, name)
        for name in ("history_expenses", "accounts")
    }
    uploads = read_sample_table(small_dir, "ledger_files")
    data_dir = append_input_files(tmp_path / "in", ledger_files=uploads[:10], **tables)
    flows.analyze_uploaded_ledgers(spark, data_dir, tmp_path)
    append_input_files(data_dir, ledger_files=uploads[10:])
    latest_ts = datetime(2030, 1, 1)
    account_id = uploads["account_id"][0].as_py()
    append_input_files(
        data_dir,
        ledger_files=[
            (-1, account_id, latest_ts, None),
            (-2, -2, latest_ts, "nombre\ntea\n1,2"),
        ],
    )
    result_df = flows.analyze_uploaded_ledgers(spark, data_dir, tmp_path)

    latest_files_sql = """SELECT account_id, max_by(file_id, (uploaded_at, file_id)) AS file_id
        FROM ledger_files GROUP BY 1"""
    imported_sql = f"(FROM ({ingest_sql.IMPORT_LEDGER_FILES}) SEMI JOIN ({latest_files_sql}) USING (file_id))"
    combined_sql = f"(FROM {imported_sql} UNION ALL BY NAME FROM {HISTORY_SQL})"
    combined_sql = inputs_sql.features_from_conformed(combined_sql)
    expected_sql = f"""
    SELECT account_id, file_id, coalesce(good, 0) AS n_expenses, coalesce(bad, 0) AS n_malformed,
        CASE WHEN good IS NULL THEN 'empty' WHEN total_spend IS NULL THEN 'too_little_data'
             ELSE 'analyzed' END AS status,
        total_spend, micro_spend, primary_spend, extraordinary_spend, micro_pct
    FROM ({latest_files_sql})
    LEFT JOIN (SELECT file_id, count(*) AS good FROM {imported_sql} GROUP BY 1) USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS bad FROM ({ingest_sql.MALFORMED_RECORDS}) GROUP BY 1)
        USING (file_id)
    LEFT JOIN (SELECT account_id, {inputs_sql.SPEND_TOTALS} FROM {inputs_sql.classify(combined_sql)}
               WHERE file_id IS NOT NULL AND account_id IN (
                   SELECT account_id FROM {combined_sql} GROUP BY 1 HAVING {FIT_ELIGIBILITY_PREDICATE})
               GROUP BY account_id) USING (account_id)"""
    assert_same_rows(
        result_df.drop("best_k", "silhouette", "centroids"),
        run_sql(data_dir, expected_sql),
    )
    assert len(set(values(result_df, "status", "account_id"))) == 3
    assert result_df.where(
        "(status = 'analyzed') <> (array_size(centroids) = best_k IS TRUE)"
    ).isEmpty()


def test_each_file_is_segmented_on_its_basic_features(spark, sample_dir, tmp_path):
    files = records(segments.segment_ledger_files(spark, sample_dir, tmp_path))
    resolved_pdf = query_to_pandas(sample_dir, f"({ingest_sql.RESOLVE_FEATURES})")
    joined_pdf = resolved_pdf.merge(
        to_pandas(stored(spark, tmp_path, "file_segments/records"))
    )
    assert (len(joined_pdf), len(files)) == (
        len(resolved_pdf),
        len(read_sample_table(sample_dir, "ledger_files")),
    )
    for file in files:
        file_pdf = joined_pdf[
            (joined_pdf["file_id"] == file["file_id"])
            & (joined_pdf["status"] == "complete")
        ]
        raw_features = file_pdf[list(BASIC_FEATURES)].to_numpy()
        assert file["n_rows"] == len(file_pdf)
        if len(file_pdf) < 3 or len(np.unique(raw_features, axis=0)) == 1:
            assert (file["best_k"], file["scores"], file["centroids"]) == (None, [], [])
            continue
        labels = file_pdf["cluster"].to_numpy(int)
        scores = {s["k"]: s["silhouette"] for s in file["scores"]}
        assert list(scores) == list(range(2, min(6, len(file_pdf))))
        assert (file["status"], file["best_k"]) == (
            "fitted",
            max(scores, key=scores.get),
        )
        assert np.allclose(
            file["centroids"], brute_force.cluster_means(raw_features, labels)
        )
        exact_silhouette = brute_force.silhouettes(
            brute_force.standardized(raw_features), labels
        ).mean()
        assert scores[file["best_k"]] == pytest.approx(exact_silhouette, abs=0.01)


@pytest.mark.parametrize(
    ("k_min", "last_two"), [(2, ["no_valid_k", "fitted"]), (7, ["empty_k_range"] * 2)]
)
def test_segmentation_status_reports_failure_reason(spark, tmp_path, k_min, last_two):
    base_csv = "monto,hora,frecuencia\n1,8,1\n1,8,1\n"
    csv_texts = [
        None,
        "monto,hora\n1,8",
        f"{base_csv}x,8,1",
        f"{base_csv}1,8,1",
        f"{base_csv}9,8,1",
    ]
    uploads = [
        (file_id, 1, datetime(2025, 3, 1), text)
        for file_id, text in enumerate(csv_texts)
    ]
    result_df = segments.segment_ledger_files(
        spark, append_input_files(tmp_path, ledger_files=uploads), k_min=k_min
    )
    assert values(result_df, "status", "file_id") == [
        *["missing_column"] * 2,
        "too_few_rows",
        *last_two,
    ]
