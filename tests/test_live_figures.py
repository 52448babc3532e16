"""Streaming aggregates stay in sync with the stored ledgers, and superseded data can be purged."""

from datetime import datetime

from pennytrail.plans import ledgers, models, retention, retention_sql, upkeep
from pennytrail.plans.workspace import Workspace
from pennytrail.streaming import ledgers as ledger_streams
from pennytrail.streaming.rollover import stream_month_rollover
from tests.examples import (
    command,
    make_expense,
    numbered,
    make_month_of_expenses,
    submission,
)
from tests.support import (
    assert_same_rows,
    append_input_files,
    run_sql,
    stop_before_writing,
    stored,
)

FEBRUARY_DATE = "2025-02-20"


def make_february_submission(submission_id, **fields):
    return submission(submission_id, **fields) | {"received_at": datetime(2025, 2, 28)}


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_rollover_archives_only_on_time_submissions_and_is_idempotent(spark, tmp_path):
    def run_rollover():
        summary_df = stream_month_rollover(
            spark, data_dir, tmp_path / "out", cutoff="2025-03-01"
        )
        return collect_sorted_rows(
            summary_df, "account_id", "txn_month", "n_expenses", "total_spend"
        )

    on_time = make_february_submission(1, date=FEBRUARY_DATE)
    late = submission(2, date=FEBRUARY_DATE, amount=5)
    data_dir = append_input_files(
        tmp_path / "in",
        current_expenses=numbered(
            [make_expense(), make_expense(date=FEBRUARY_DATE, account_id=2)]
        ),
        expense_submissions=[on_time, late],
    )
    with stop_before_writing("closed_months"):
        run_rollover()
    monthly_rows = [(1, "2025-02", 1, None), (1, "2025-03", 1, None)]
    expected = [*monthly_rows, (1, "all", 2, 7), (2, "all", 0, 0)]
    assert run_rollover() == expected
    append_input_files(
        data_dir,
        expense_submissions=[
            on_time,
            late,
            make_february_submission(3, date=FEBRUARY_DATE),
        ],
    )
    assert run_rollover() == expected
    archived_df = stored(spark, tmp_path / "out", "archived_history").where(
        "origin = 'submission'"
    )
    assert collect_sorted_rows(archived_df, "origin_id", "frequency") == [
        (1, 2),
        (3, 2),
    ]


def test_aggregates_reflect_resets_and_month_closes_from_other_jobs(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        current_expenses=numbered(
            [make_expense(date=FEBRUARY_DATE), make_expense(account_id=2)]
        ),
        expense_submissions=[submission(1, amount=3)],
        starter_expenses=numbered([make_expense("bus", 9)]),
        account_commands=[command(1, "reset", 2, 2), command(2, "load_starter", 2, 3)],
    )
    job_args = spark, data_dir, tmp_path / "out"

    def assert_aggregates_up_to_date(*expected_counts):
        totals_df = stored(spark, tmp_path / "out", "ledger_summaries")
        assert collect_sorted_rows(totals_df, "account_id", "n_expenses") == list(
            enumerate(expected_counts, 1)
        )
        assert_same_rows(
            totals_df.where("n_expenses > 0"), ledgers.ledger_summary(*job_args)
        )
        monthly_df = stored(spark, tmp_path / "out", "monthly_frequencies")
        assert sum(row["frequency"] for row in monthly_df.collect()) == sum(
            expected_counts
        )

    stream_month_rollover(*job_args, cutoff="2025-01-01")
    upkeep.replace_ledger(*job_args)
    assert_aggregates_up_to_date(2, 0, 1)
    with stop_before_writing("ledger_summaries"):
        upkeep.archive_closed_months(*job_args)
    frequency_df = ledger_streams.stream_monthly_frequency(*job_args)
    assert collect_sorted_rows(frequency_df, "account_id", "expense_name", "n_new") == [
        (1, "tea", 1),
        (3, "bus", 0),
    ]
    assert_aggregates_up_to_date(1, 0, 1)


def test_purge_recovers_from_failures_without_duplicate_rows(
    spark, small_dir, tmp_path
):
    for store in ("ledger", "applied_wipes"):
        with stop_before_writing(store):
            retention.purge_replaced_data(spark, small_dir, tmp_path)
    for _ in range(2):
        retained_df = retention.purge_replaced_data(spark, small_dir, tmp_path)
        assert_same_rows(
            retained_df, run_sql(small_dir, retention_sql.PURGE_REPLACED_DATA)
        )
    assert Workspace(spark, small_dir, tmp_path).superseded() == []


def test_purge_deletes_superseded_models_from_other_jobs_and_preserves_other_files(
    spark, tmp_path
):
    append_input_files(
        tmp_path,
        history_expenses=make_month_of_expenses(),
        account_commands=[command(1, "train")],
    )
    (tmp_path / "notes.txt").write_text("not ours")
    existing_files = [path for path in tmp_path.rglob("*") if path.is_file()]
    models.retrain_requested_models(spark, tmp_path, tmp_path)
    assert len(list(tmp_path.glob("models/write=*"))) == 2
    retention.purge_replaced_data(spark, tmp_path, tmp_path)
    assert len(list(tmp_path.glob("models/write=*"))) == 1
    assert models.load_model(spark, tmp_path, tmp_path).first()["trained"]
    assert all(path.exists() for path in existing_files)
    assert "expense_name" in stored(spark, tmp_path, "ledger").columns
