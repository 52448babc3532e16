"""Tests for streaming jobs with out-of-order batches, redelivered messages and restarts."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

from pennytrail.cli import JOBS
from pennytrail.plans import inputs_sql, models_sql, upkeep_sql
from pennytrail.sources.store import BUCKET_BYTES_SETTING, Store
from pennytrail.sources.tables import SCHEMAS
from pennytrail.streaming import ledgers, ledgers_sql, models
from tests.examples import (
    command,
    make_expense,
    numbered,
    make_month_of_expenses,
    make_request,
    make_saved_model,
    submission,
)
from tests.support import (
    LAYOUTS,
    SMALL_BUCKETS,
    assert_same_rows,
    append_input_files,
    get_job_sql_definitions,
    records,
    run_sql,
    read_sample_table,
    settings,
    query_to_pandas,
    stop_before_writing,
    values,
)

SQL_DEFINITIONS = get_job_sql_definitions(JOBS)


def run_batches_with_restart(spark, small_dir, folder, job, streams, failing_store):
    """Run a job on half the messages, then on the rest with duplicates, a failure and a restart.

    Return the intermediate and final results.
    """
    tables = {name: read_sample_table(small_dir, name) for name in SCHEMAS}
    rng = np.random.default_rng(11)
    shuffled = {
        name: tables[name].take(rng.permutation(len(tables[name]))) for name in streams
    }
    data_dir = append_input_files(
        folder / "in", **(tables | {n: t[: len(t) // 2] for n, t in shuffled.items()})
    )
    with settings(spark, SMALL_BUCKETS):
        intermediate = job(spark, data_dir, folder / "out").toArrow()
        append_input_files(
            data_dir,
            **{name: table[len(table) // 3 :] for name, table in shuffled.items()},
        )
        with stop_before_writing(failing_store):
            job(spark, data_dir, folder / "out")
        return intermediate, job(spark, data_dir, folder / "out")


@pytest.mark.parametrize(
    ("name", "streams", "failing_store"),
    [
        ("stream_score_transactions", ["score_requests"], "live_scores"),
        ("stream_daily_category_spend", ["score_requests"], "daily_spend"),
        ("stream_monthly_frequency", ["expense_submissions"], "monthly_frequencies"),
        ("stream_spend_summary", ["expense_submissions"], "spend_summaries"),
        (
            "stream_ledger_summary",
            ["expense_submissions", "account_commands"],
            "ledger_summaries",
        ),
        ("stream_import_ledger_files", ["ledger_files"], "uploaded_ledgers"),
        ("stream_month_rollover", ["expense_submissions"], "archived_history"),
    ],
)
def test_batching_and_restarts_do_not_change_result(
    spark, small_dir, tmp_path, name, streams, failing_store
):
    _, final_df = run_batches_with_restart(
        spark, small_dir, tmp_path, JOBS[name], streams, failing_store
    )
    assert_same_rows(final_df, run_sql(small_dir, SQL_DEFINITIONS[name]))


def test_recorded_expenses_get_stable_consecutive_ids(spark, small_dir, tmp_path):
    job = ledgers.stream_record_expenses
    streams = ["expense_submissions"]
    intermediate, final_df = run_batches_with_restart(
        spark, small_dir, tmp_path, job, streams, "ledger"
    )
    expected = run_sql(small_dir, ledgers_sql.STREAM_RECORD_EXPENSES)
    assert_same_rows(final_df.drop("expense_id"), expected.drop("expense_id"))
    assert_same_rows(
        *(table.select(["account_id", "expense_id"]) for table in (final_df, expected))
    )
    ids = {row["submission_id"]: row["expense_id"] for row in records(final_df)}
    assert all(
        ids[row["submission_id"]] == row["expense_id"] for row in records(intermediate)
    )


def test_stream_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    data_dir = append_input_files(tmp_path / "in", score_requests=[make_request(1)])
    store = Store(spark, f"{tmp_path}/live_scores")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 180
        while not store.holds(f"score.{batch_id}"):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = models.stream_score_transactions
        future = pool.submit(job, spark, data_dir, tmp_path, interval="1 second")
        try:
            wait_for_batch(0)
            append_input_files(
                data_dir, score_requests=[make_request(1), make_request(2)]
            )
            wait_for_batch(1)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert values(future.result(), "request_id", "request_id") == [1, 2]


def test_reset_discards_earlier_submissions_regardless_of_arrival_order(
    spark, tmp_path
):
    data_dir = append_input_files(
        tmp_path / "in",
        current_expenses=numbered([make_expense(amount=1000)]),
        expense_submissions=[submission(1, day=5, amount=1)],
    )
    assert tuple(ledgers.stream_ledger_summary(spark, data_dir, tmp_path).first()) == (
        1,
        2,
        1001,
        500.5,
    )
    late_submissions = [submission(2, day=4, amount=10), submission(3, day=6, amount=3)]
    append_input_files(
        data_dir,
        account_commands=[command(1, "reset", day=5)],
        expense_submissions=late_submissions,
    )
    assert tuple(ledgers.stream_ledger_summary(spark, data_dir, tmp_path).first()) == (
        1,
        2,
        4,
        2,
    )


def test_requests_are_scored_with_model_active_when_received(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        history_expenses=make_month_of_expenses(),
        saved_models=[
            make_saved_model(account_id, ["amount"], [[0]], ["old"])
            for account_id in (1, 2)
        ],
        account_commands=[
            command(70, "train", day=2),
            command(71, "reset", account_id=2),
        ],
        score_requests=[
            make_request(1, day=1),
            make_request(2, day=3),
            make_request(3, day=3, account_id=2),
        ],
    )
    with stop_before_writing("live_models"):
        models.stream_retrain_and_score(spark, data_dir, tmp_path)
    append_input_files(
        data_dir, score_requests=[make_request(1, day=1), make_request(4, day=4)]
    )
    scores_df = models.stream_retrain_and_score(spark, data_dir, tmp_path)
    assert values(scores_df, "trained_by", "request_id") == [None, 70, None, 70]
    assert (
        values(scores_df, "category", "request_id") == ["old", "micro_occasional"] * 2
    )


@pytest.mark.parametrize(
    "batches", [[range(1, 7)], [[2, 3], [4, 1], [5, 6]]], ids=["one", "three"]
)
def test_two_train_commands_give_same_scores_regardless_of_batching(
    spark, tmp_path, batches
):
    saved_models = [make_saved_model(1, ["amount"], [[0]], ["old"])]
    data_dir = append_input_files(
        tmp_path / "in",
        history_expenses=make_month_of_expenses(),
        saved_models=saved_models,
    )
    for days in batches:
        commands = [command(70 + day, "train", day) for day in days if day in (2, 4)]
        append_input_files(
            data_dir,
            account_commands=commands,
            score_requests=[make_request(d, d) for d in days],
        )
        scores_df = models.stream_retrain_and_score(spark, data_dir, tmp_path)
    assert values(scores_df, "trained_by", "request_id") == [None, 72, 72, 74, 74, 74]
    assert values(scores_df, "category", "request_id") == [
        "old",
        *["micro_occasional"] * 5,
    ]


def test_single_account_batch_prunes_files_when_account_is_split(
    spark, sample_dir, tmp_path
):
    tables = {name: read_sample_table(sample_dir, name) for name in SCHEMAS}
    data_dir = append_input_files(tmp_path / "in", **tables)
    largest_account_id = tables["history_expenses"]["account_id"].to_pandas().mode()[0]
    with settings(spark, {BUCKET_BYTES_SETTING: 16_000}):
        ledgers.stream_spend_summary(spark, data_dir, tmp_path)
        Store(spark, f"{tmp_path}/ledger", ["account_id"]).lay_out()
        append_input_files(
            data_dir,
            expense_submissions=[submission(10**9, account_id=largest_account_id)],
        )
        for store in ("by_account/history_expenses", "ledger"):
            paths = list(tmp_path.glob(f"{store}/*/*/*.parquet"))
            unrelated_paths = [
                p
                for p in paths
                if largest_account_id not in pq.read_table(p)["account_id"].to_pylist()
            ]
            assert len(unrelated_paths) >= 0.9 * len(paths) > 0
            for path in unrelated_paths:
                # Corrupt the unrelated files so the batch fails if it reads any of them.
                path.write_text("unreadable")
        with settings(spark, LAYOUTS["few_split"]):
            summaries_df = ledgers.stream_spend_summary(spark, data_dir, tmp_path)
    assert_same_rows(summaries_df, run_sql(data_dir, ledgers_sql.STREAM_SPEND_SUMMARY))


def test_online_centroids_initialize_weights_from_valid_saved_cluster_sizes(
    spark, tmp_path
):
    data_dir = append_input_files(
        tmp_path,
        saved_models=[
            make_saved_model(n, ["amount"], [[0], [99]], n_rows=8) for n in (1, 2, 3)
        ],
        saved_cluster_sizes=[(1, [1, 7]), (2, [1, None]), (3, [1])],
        expense_submissions=[submission(n, amount=10, account_id=n) for n in (1, 2, 3)],
    )
    centroids_df = models.stream_online_centroids(spark, data_dir).where("cluster = 0")
    assert values(centroids_df, "centroid", "account_id") == [[5], [2], [2]]


def test_online_centroids_are_running_means_of_assigned_points(spark, tmp_path):
    model = make_saved_model(
        1, ["frequency", "amount"], [[1, 0], [1, 10], [1, 99]], ["a", "b"], n_rows=6
    )
    data_dir = append_input_files(
        tmp_path / "in",
        saved_models=[model, (2, None)],
        current_expenses=numbered([make_expense()]),
        expense_submissions=[
            submission(1, amount=4),
            submission(2, amount=4),
            submission(3, account_id=2),
        ],
    )
    first_run_df = models.stream_online_centroids(spark, data_dir, tmp_path)
    assert values(first_run_df, "centroid", "cluster") == [[2, 2], [1, 10], [1, 99]]
    # 5.5 is nearest to the second centroid in the saved model, but to the first after the update.
    next_batch = [submission(1, amount=4), submission(4, day=2, name="bus", amount=5.5)]
    append_input_files(data_dir, expense_submissions=next_batch)
    with stop_before_writing("online_models"):
        models.stream_online_centroids(spark, data_dir, tmp_path)
    final_df = models.stream_online_centroids(spark, data_dir, tmp_path)
    assert values(final_df, "n_new", "cluster") == [3, 0, 0]
    assert values(final_df, "centroid", "cluster")[0] == pytest.approx([1.8, 2.7])
    assert values(final_df, "weight", "cluster") == [5, 2, 2]


def test_day_split_across_batches_is_single_centroid_update(spark, layout, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in", saved_models=[make_saved_model(1, ["amount"], [[0], [10]])]
    )
    for batch_id, batch in enumerate(
        [[(1, 2), (1, 10), (2, 4)], [(2, 5.6), (3, 5), (3, 9)]]
    ):
        submissions = [
            submission(10 * batch_id + n, day, amount=a)
            for n, (day, a) in enumerate(batch)
        ]
        append_input_files(data_dir, expense_submissions=submissions)
        centroids_df = models.stream_online_centroids(spark, data_dir, tmp_path / "out")
    assert values(centroids_df, "n_new", "cluster") == [3, 3]
    assert np.allclose(
        values(centroids_df, "centroid", "cluster"), [[11 / 4], [34.6 / 4]]
    )


def test_online_centroids_match_daily_reference_replay(spark, small_dir, tmp_path):
    job = models.stream_online_centroids
    streams = ["expense_submissions"]
    _, final_df = run_batches_with_restart(
        spark, small_dir, tmp_path, job, streams, "online_expenses"
    )
    actual_by_key = {
        (row["account_id"], row["cluster"]): row for row in records(final_df)
    }
    expenses = f"""(SELECT *, expense_name || {inputs_sql.month("txn_date")} AS habit
        FROM {inputs_sql.features_from_conformed(f"({upkeep_sql.RECORD_EXPENSES})")}
        LEFT JOIN (SELECT DISTINCT 'submission' AS origin, submission_id AS origin_id,
            received_at::DATE AS day FROM expense_submissions) USING (origin, origin_id))"""
    expenses = query_to_pandas(small_dir, expenses)
    cluster_sizes = records(read_sample_table(small_dir, "saved_cluster_sizes"))
    for model in records(
        run_sql(small_dir, f"FROM ({models_sql.LOAD_MODEL}) WHERE usable")
    ):
        account_id, centroids = model["account_id"], np.array(model["centroids"])
        weights = (
            next(
                (
                    row["sizes"]
                    for row in cluster_sizes
                    if row["account_id"] == account_id
                ),
                None,
            )
            or []
        )
        if len(weights) != len(centroids) or not all(
            size and size > 0 for size in weights
        ):
            weights = [max(1, model["n_rows"] / len(centroids))] * len(centroids)
        account_pdf = expenses[expenses["account_id"] == account_id]
        purchase_counts = Counter(account_pdf["habit"][account_pdf["day"].isna()])
        for _, day_pdf in account_pdf.groupby("day"):
            purchase_counts.update(day_pdf["habit"])
            day_pdf = day_pdf.assign(frequency=day_pdf["habit"].map(purchase_counts))
            day_pdf["monthly_impact"] = impact = (
                day_pdf["amount"] * day_pdf["frequency"]
            )
            day_pdf["budget_pct"] = (impact / day_pdf["budget"] * 100).where(
                day_pdf["budget"] > 0, 0
            )
            points = day_pdf[model["features"]].to_numpy()
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            for point, cluster in zip(points, labels, strict=True):
                weights[cluster] += 1
                centroids[cluster] += (point - centroids[cluster]) / weights[cluster]
        for cluster, centroid in enumerate(centroids):
            row = actual_by_key.pop((account_id, cluster))
            assert [row["weight"], *row["centroid"]] == pytest.approx(
                [weights[cluster], *centroid]
            )
    assert not actual_by_key
