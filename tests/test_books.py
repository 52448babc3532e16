"""Tests that jobs sharing an output directory pick up upstream results and input changes."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from pennytrail.plans import (
    analyses,
    audits,
    categories,
    ingest,
    ledgers,
    models,
    upkeep,
)
from pennytrail.sources import scratch
from pennytrail.sources.tables import SCHEMAS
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
    create_arrow_table,
    append_input_files,
    settings,
    stop_before_writing,
    values,
)


def overwrite_input_files(data_dir, **tables):
    """Overwrite each named table's only file, keeping its filename."""
    for name, rows in tables.items():
        (path,) = Path(data_dir, f"{name}.parquet").iterdir()
        pq.write_table(create_arrow_table(SCHEMAS[name], rows), path)


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_monthly_jobs_read_upstream_results(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        accounts=[(1, "100")],
        account_commands=[command(1, "set_budget", budget="70")],
        history_expenses=numbered([make_expense(date="2025-02-01")]),
        current_expenses=numbered(
            [make_expense(amount=3, date="2025-02-02"), make_expense("bus", 5)]
        ),
        expense_submissions=[
            submission(1, name="taxi", amount=40, date="2025-02-03"),
            submission(2, name="gum"),
        ],
        score_requests=[make_request(1, amount=39, budget="70")],
    )
    job_args = spark, data_dir, tmp_path
    upkeep.apply_budget_changes(*job_args)
    upkeep.record_expenses(*job_args)
    assert collect_sorted_rows(
        ledgers.ledger_summary(*job_args), "n_expenses", "total_spend"
    ) == [(4, 50)]
    with stop_before_writing("ledger"):
        upkeep.archive_closed_months(*job_args)
    assert collect_sorted_rows(
        ledgers.ledger_summary(*job_args), "n_expenses", "total_spend"
    ) == [(2, 7)]
    upkeep.archive_closed_months(*job_args)
    assert collect_sorted_rows(
        models.train_model(*job_args), "trained", "n_rows", "budget"
    ) == [(True, 3, 70)]
    scores_df = models.score_transactions(*job_args)
    assert collect_sorted_rows(scores_df, "category", "model_budget") == [
        ("extraordinary", 70)
    ]
    assert values(ledgers.load_ledger(*job_args), "expense_name") == ["bus", "gum"]
    assert collect_sorted_rows(
        audits.latest_transaction(*job_args), "expense_name", "cluster"
    ) == [("gum", 0)]
    assert collect_sorted_rows(
        categories.spend_summary(*job_args), "budget", "total_spend"
    ) == [(70, 45)]
    assert values(upkeep.export_ledger_csv(*job_args), "expense_name", "record_no") == [
        "bus",
        "gum",
    ]
    analysis_df = analyses.analyze_with_history(*job_args)
    assert collect_sorted_rows(analysis_df, "source", "amount") == [
        (0, 2),
        (0, 3),
        (0, 40),
        (1, 2),
        (1, 5),
    ]

    append_input_files(data_dir, expense_submissions=[submission(3, name="pen")])
    assert collect_sorted_rows(upkeep.record_expenses(*job_args), "expense_name") == [
        ("bus",),
        ("gum",),
        ("pen",),
    ]


def test_record_expenses_upserts_ledger_rows(spark, tmp_path):
    tables = {
        "current_expenses": numbered([make_expense()]),
        "expense_submissions": [submission(9)],
    }
    data_dir = append_input_files(tmp_path / "in", **tables)
    upkeep.record_expenses(spark, data_dir, tmp_path)
    overwrite_input_files(
        data_dir,
        current_expenses=numbered(
            [make_expense(amount=7), make_expense(), make_expense(account_id=2)]
        ),
    )
    ledger_df = upkeep.record_expenses(spark, data_dir, tmp_path)
    assert collect_sorted_rows(ledger_df, "origin_id", "amount", "frequency") == [
        (1, 7, 3),
        (2, 2, 3),
        (3, 2, 1),
        (9, 2, 3),
    ]


def test_rerun_after_reset_ingests_only_new_rows(spark, tmp_path):
    tables = {
        "current_expenses": numbered([make_expense()]),
        "account_commands": [command(1, "reset")],
    }
    data_dir = append_input_files(tmp_path / "in", **tables)
    assert upkeep.replace_ledger(spark, data_dir, tmp_path).isEmpty()
    append_input_files(data_dir, current_expenses=[make_expense(line_id=2)])
    assert collect_sorted_rows(
        upkeep.replace_ledger(spark, data_dir, tmp_path), "origin_id"
    ) == [(2,)]


def test_reloaded_starter_rows_are_not_deduplicated_against_archive(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        starter_expenses=numbered(
            [make_expense("closed", date="2025-02-01"), make_expense("open")]
        ),
        account_commands=[command(1, "load_starter")],
    )
    job_args = spark, data_dir, tmp_path
    upkeep.replace_ledger(*job_args)
    upkeep.archive_closed_months(*job_args)
    append_input_files(data_dir, account_commands=[command(2, "load_starter", day=2)])
    upkeep.replace_ledger(*job_args)
    append_input_files(
        data_dir, current_expenses=[make_expense("other", line_id=1, account_id=2)]
    )
    for job in (ledgers.load_ledger, upkeep.replay_ledger_log):
        assert collect_sorted_rows(job(*job_args), "expense_name") == [
            ("closed",),
            ("open",),
            ("other",),
        ]

    history_df = upkeep.archive_closed_months(*job_args).where("target = 0")
    assert (
        collect_sorted_rows(history_df, "expense_name", "frequency")
        == [("closed", 2)] * 2
    )
    assert len(set(collect_sorted_rows(history_df, "line_id"))) == 2
    assert collect_sorted_rows(upkeep.replay_ledger_log(*job_args), "expense_name") == [
        ("open",),
        ("other",),
    ]


def test_archiving_upserts_rows_from_both_ledgers(spark, tmp_path):
    closed_expense = make_expense(date="2025-02-01")
    tables = {
        "history_expenses": numbered([closed_expense]),
        "current_expenses": numbered([closed_expense]),
    }
    data_dir = append_input_files(tmp_path / "in", **tables)
    upkeep.archive_closed_months(spark, data_dir, tmp_path)
    overwrite_input_files(
        data_dir,
        history_expenses=numbered([closed_expense] * 2),
        current_expenses=numbered(
            [closed_expense | {"amount": "9"}, closed_expense, make_expense()]
        ),
    )
    result_df = upkeep.archive_closed_months(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        result_df, "source", "line_id", "target", "amount", "frequency"
    ) == [
        (0, 1, 0, 2, 4),
        (0, 2, 0, 2, 4),
        (1, 1, 0, 9, 4),
        (1, 2, 0, 2, 4),
        (1, 3, 1, 2, 1),
    ]
    result_df = upkeep.archive_closed_months(spark, data_dir, tmp_path, "2025-04-01")
    assert collect_sorted_rows(result_df, "target") == [(0,)] * 5


def test_budgets_reflect_updated_accounts_table(spark, tmp_path):
    commands = [command(1, "set_budget", account_id=2, budget="70")]
    data_dir = append_input_files(
        tmp_path / "in", accounts=[(1, "100")], account_commands=commands
    )
    upkeep.apply_budget_changes(spark, data_dir, tmp_path)
    overwrite_input_files(data_dir, accounts=[(1, "150"), (2, "200"), (3, "300")])
    budgets_df = upkeep.apply_budget_changes(spark, data_dir, tmp_path)
    assert collect_sorted_rows(budgets_df, "*") == [
        (1, 150, None, "kept"),
        (2, 70, 1, "updated"),
        (3, 300, None, "kept"),
    ]


def test_retraining_picks_up_new_and_updated_saved_models(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        history_expenses=make_month_of_expenses(),
        saved_models=[(1, "old"), (2, "old")],
        account_commands=[command(1, "train")],
    )
    models.retrain_requested_models(spark, data_dir, tmp_path)
    overwrite_input_files(data_dir, saved_models=[(1, "new"), (2, "new"), (3, "new")])
    models_df = models.retrain_requested_models(spark, data_dir, tmp_path)
    assert values(models_df, "trained", "account_id") == [True, False, False]
    assert values(models_df, "model_json", "account_id")[1:] == ["new", "new"]


def test_scoring_detects_model_overwrite_with_same_file_size(spark, tmp_path):
    old_model, new_model = (
        make_saved_model(1, ["amount"], [[0]], [label]) for label in ("old", "new")
    )
    data_dir = append_input_files(
        tmp_path / "in", saved_models=[old_model], score_requests=[make_request(1)]
    )
    models.score_transactions(spark, data_dir, tmp_path)
    overwrite_input_files(data_dir, saved_models=[new_model])
    assert collect_sorted_rows(
        models.score_transactions(spark, data_dir, tmp_path), "category"
    ) == [("new",)]


def test_reclassify_reports_changes_for_already_recorded_expenses(spark, tmp_path):
    tables = {
        "current_expenses": numbered([make_expense()]),
        "expense_submissions": [submission(9)],
    }
    job_args = spark, append_input_files(tmp_path / "in", **tables), tmp_path
    upkeep.record_expenses(*job_args)
    columns = "origin_id", "old_frequency", "new_frequency"
    assert collect_sorted_rows(upkeep.reclassify_after_append(*job_args), *columns) == [
        (1, 1, 2),
        (9, None, 2),
    ]
    append_input_files(job_args[1], history_expenses=numbered([make_expense()]))
    assert collect_sorted_rows(upkeep.reclassify_after_append(*job_args), *columns) == [
        (1, 2, 3),
        (9, None, 3),
    ]


def test_import_appends_overwritten_file_but_upserts_changed_table_row(spark, tmp_path):
    (tmp_path / "files").mkdir()
    data_dir = append_input_files(tmp_path / "table", ledger_files=[])
    for text in ("nombre\ntea\n", "nombre\nbus\ngum\npen\n"):
        (tmp_path / "files" / "ledger.csv").write_text(text)
        overwrite_input_files(
            data_dir, ledger_files=[(1, 1, datetime(2025, 3, 1), text)]
        )
        file_import_df = ingest.import_ledger_files(
            spark, tmp_path / "files", tmp_path / "a"
        )
        table_import_df = ingest.import_ledger_files(spark, data_dir, tmp_path / "b")
    assert (file_import_df.count(), table_import_df.count()) == (4, 3)


def test_jobs_clean_up_scratch_tables_after_writing_results(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        history_expenses=make_month_of_expenses(),
        expense_submissions=map(submission, range(5)),
    )
    with settings(spark, LAYOUTS["oversized"]), scratch.scratch_scope(spark):
        for job in (
            upkeep.record_expenses,
            models.train_model,
            analyses.analyze_with_history,
        ):
            assert job(spark, data_dir, tmp_path).collect()
            assert not list(
                Path(scratch.new_scratch_path(spark, "any")).parent.rglob("*.parquet")
            )
