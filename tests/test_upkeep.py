"""Tests for jobs that update stores: idempotency, incremental batches and failure recovery."""

import csv
import io
from pathlib import Path

import pytest

from pennytrail.plans import upkeep, upkeep_sql
from pennytrail.sources.store import Store
from tests.examples import command, make_expense, numbered, submission
from tests.support import (
    assert_same_rows,
    append_input_files,
    run_sql,
    read_sample_table,
    settings,
    stop_before_writing,
    stored,
    values,
)


def test_recording_assigns_ids_after_max_and_recomputes_frequencies(
    spark, layout, tmp_path
):
    data_dir = append_input_files(
        tmp_path,
        current_expenses=numbered(
            [make_expense(expense_id="7.9"), make_expense("bus", expense_id="x")]
        ),
        expense_submissions=[
            submission(12, date=None, time=None),
            submission(10),
            submission(10),
            submission(11, amount=0),
            submission(13, account_id=2),
        ],
    )
    ledger_df = upkeep.record_expenses(spark, data_dir)
    assert values(ledger_df, "expense_id", "origin_id") == [7, None, 8, 9, 1]
    assert values(ledger_df, "frequency", "origin_id") == [3, 1, 3, 3, 1]


def test_incremental_recording_with_restart_matches_single_run(
    spark, small_dir, tmp_path
):
    submissions = read_sample_table(small_dir, "expense_submissions").sort_by(
        "submission_id"
    )
    data_dir = append_input_files(
        tmp_path / "in",
        current_expenses=read_sample_table(small_dir, "current_expenses"),
        expense_submissions=submissions[:200],
    )
    upkeep.record_expenses(spark, data_dir, tmp_path)
    append_input_files(tmp_path / "in", expense_submissions=submissions[150:])
    with stop_before_writing("ledger"):
        upkeep.record_expenses(spark, data_dir, tmp_path)
    for _ in range(2):
        ledger_df = upkeep.record_expenses(spark, data_dir, tmp_path)
        assert_same_rows(ledger_df, run_sql(small_dir, upkeep_sql.RECORD_EXPENSES))
    rejected_sql = (
        f"FROM {upkeep_sql.VALIDATED_SUBMISSIONS} WHERE reject_reason IS NOT NULL"
    )
    assert_same_rows(
        stored(spark, tmp_path, "rejected_submissions").select(
            "submission_id", "reject_reason"
        ),
        run_sql(small_dir, f"SELECT submission_id, reject_reason {rejected_sql}"),
    )


@pytest.mark.parametrize(
    ("job", "store"),
    [
        (upkeep.replace_ledger, "ledger"),
        (upkeep.replay_ledger_log, "ledger"),
        (upkeep.archive_closed_months, "archived_history"),
        (upkeep.archive_closed_months, "ledger"),
        (upkeep.apply_budget_changes, "budgets"),
        (upkeep.reclassify_after_append, "report_changes"),
    ],
)
def test_jobs_are_idempotent_across_restarts_and_reruns(
    spark, small_dir, tmp_path, job, store
):
    expected = run_sql(small_dir, getattr(upkeep_sql, job.__name__.upper()))
    with stop_before_writing(store):
        job(spark, small_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(job(spark, small_dir, tmp_path), expected)


def test_reset_applies_once_and_discarded_rows_are_not_reingested(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        expense_submissions=[submission(1, day=1)],
        account_commands=[command(1, "reset", day=2)],
    )
    upkeep.record_expenses(spark, data_dir, tmp_path)
    assert upkeep.replace_ledger(spark, data_dir, tmp_path).isEmpty()
    append_input_files(
        data_dir,
        expense_submissions=[submission(2, day=3)],
        account_commands=[command(2, "reset", day=4, account_id=2)],
    )
    upkeep.record_expenses(spark, data_dir, tmp_path)
    ledger_df = upkeep.replace_ledger(spark, data_dir, tmp_path)
    assert values(ledger_df, "origin_id", "origin_id") == [2]


def test_merged_report_matches_full_recomputation(spark, small_dir, tmp_path):
    upkeep.reclassify_after_append(spark, small_dir, tmp_path)
    columns = [*upkeep.ROW_KEY, "category", "frequency"]
    assert_same_rows(
        stored(spark, tmp_path, "ledger_report").select(columns),
        run_sql(
            small_dir,
            f"SELECT {', '.join(columns)} FROM {upkeep_sql.CLASSIFIED_AFTER_RECORDING}",
        ),
    )


def test_late_budget_command_does_not_override_newer_one(spark, tmp_path):
    commands = [
        command(1, "set_budget", 5, budget="70"),
        command(2, "set_budget", 5, 2, "junk"),
    ]
    data_dir = append_input_files(
        tmp_path / "in", accounts=[(1, "100"), (3, "-4")], account_commands=commands
    )
    upkeep.apply_budget_changes(spark, data_dir, tmp_path)
    next_batch = [
        command(3, "set_budget", 4, budget="60"),
        command(4, "set_budget", 6, 2, "0"),
    ]
    budgets_df = upkeep.apply_budget_changes(
        spark, append_input_files(data_dir, account_commands=next_batch), tmp_path
    )
    assert sorted(map(tuple, budgets_df.collect())) == [
        (1, 70, 1, "updated"),
        (2, 0, 4, "inserted"),
        (3, -4, None, "kept"),
    ]


def test_in_place_history_rewrite_recovers_from_interrupted_write(
    spark, small_dir, tmp_path
):
    expected = upkeep.save_history(spark, small_dir, tmp_path).toArrow()
    with stop_before_writing("history"):
        upkeep.save_history(spark, tmp_path, tmp_path)
    assert_same_rows(upkeep.save_history(spark, tmp_path, tmp_path), expected)


def test_csv_export_preserves_entry_order(spark, small_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exported_df = upkeep.export_ledger_csv(spark, small_dir, tmp_path)
    expected = run_sql(
        small_dir, f"{upkeep_sql.EXPORT_LEDGER_CSV} ORDER BY account_id, record_no"
    )
    assert_same_rows(exported_df, expected)
    (export_dir,) = Store(spark, f"{tmp_path}/ledger_export").folders()
    files = sorted(Path(export_dir).glob("*.csv"))
    names = []
    for path in files:
        header, *rows = csv.reader(io.StringIO(path.read_bytes().decode(), newline=""))
        assert header == [
            "account_id",
            "id",
            "nombre",
            "monto",
            "fecha",
            "hora",
            "frecuencia",
        ]
        names += [row[2] for row in rows]
    assert len(files) > 1
    assert names == expected["expense_name"].to_pylist()
