"""Test that jobs which modify stores scan their large tables a bounded number of times.

All expenses, submissions and commands here are synthetic test data.
"""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql.functions import udf

from pennytrail.plans import retention, upkeep
from pennytrail.plans.workspace import Workspace
from pennytrail.sources.store import Store
from pennytrail.streaming.rollover import stream_month_rollover
from tests.examples import command, make_expense, numbered, submission
from tests.support import LAYOUTS, append_input_files, settings, stored

FEBRUARY, APRIL = "2025-02-20", "2025-04-02"


@contextmanager
def rows_read(spark, *names):
    """Yield accumulators counting rows read from the named inputs, stores and intermediates."""
    accumulators = {name: spark.sparkContext.accumulator(0) for name in names}
    table = Workspace.table
    scan = Store._scan
    materialize = upkeep.materialize

    def count_reads(df, name):
        if (acc := accumulators.get(name)) is None:
            return df
        return df.where(
            udf(lambda: acc.add(1) or True, "boolean").asNondeterministic()()
        )

    def scan_and_count(store, *args):
        return count_reads(scan(store, *args), store.path.rpartition("/")[2])

    with (
        mock.patch.object(Store, "_scan", scan_and_count),
        mock.patch.object(
            Workspace,
            "table",
            lambda workspace, name: count_reads(table(workspace, name), name),
        ),
        mock.patch.object(
            upkeep,
            "materialize",
            lambda df, name: count_reads(materialize(df, name), name),
        ),
    ):
        yield accumulators


def collect_sorted_rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


def make_skewed_expenses():
    """Build expenses where the `oversized` layout splits account 1 but not account 2."""
    return numbered(
        make_expense(date=FEBRUARY, account_id=account_id)
        for account_id in (1, 1, 1, 2)
    )


def test_rollover_does_not_rescan_rows_for_account_ids(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        history_expenses=make_skewed_expenses(),
        current_expenses=make_skewed_expenses(),
        expense_submissions=[submission(1, date=APRIL)],
    )
    with (
        settings(spark, LAYOUTS["oversized"]),
        rows_read(spark, "history_expenses", "closing", "submissions") as read_counts,
    ):
        metrics_df = stream_month_rollover(spark, data_dir)
    assert collect_sorted_rows(metrics_df, "account_id", "txn_month", "n_expenses") == [
        (1, "2025-04", 1),
        (1, "all", 1),
        (2, "all", 0),
    ]
    assert read_counts["history_expenses"].value <= 4 * 4
    assert read_counts["closing"].value <= 7 * 4
    assert read_counts["submissions"].value <= 3 * 2


def test_rollover_with_null_keys_and_duplicate_ids(spark, layout, tmp_path):
    data_dir = append_input_files(
        tmp_path / "in",
        current_expenses=[
            make_expense(line_id=1),
            make_expense("bus", date=APRIL, line_id=1),
            make_expense("gum", line_id=None),
            make_expense("pen", line_id=2, account_id=None),
            make_expense(None, 5, date=None, line_id=3),
        ],
        expense_submissions=[
            submission(1),
            submission(1),
            submission(2, name=None, account_id=2),
        ],
    )
    metrics_df = stream_month_rollover(spark, data_dir, tmp_path / "out")
    # Closing a row removes all rows with its key. A row with a null key column also stays open.
    assert collect_sorted_rows(
        metrics_df, "account_id", "expense_name", "n_expenses", "total_spend"
    ) == [
        (1, "", 2, 7),
        (1, "gum", 1, None),
        (2, "", 0, 0),
        (None, "", 1, 2),
        (None, "pen", 1, None),
    ]
    archived_df = stored(spark, tmp_path / "out", "archived_history")
    assert collect_sorted_rows(archived_df, "expense_name", "frequency") == [
        ("gum", 1),
        ("pen", 1),
        ("tea", 2),
        ("tea", 2),
    ]


def test_reports_before_and_after_append_share_one_aggregation(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        history_expenses=make_skewed_expenses(),
        current_expenses=make_skewed_expenses(),
        expense_submissions=[submission(9, date=FEBRUARY)],
    )
    with (
        settings(spark, LAYOUTS["oversized"]),
        rows_read(spark, "history_expenses", "submissions") as read_counts,
    ):
        changes_df = upkeep.reclassify_after_append(spark, data_dir)
    assert collect_sorted_rows(
        changes_df, "origin_id", "old_frequency", "new_frequency"
    ) == [(1, 6, 7), (2, 6, 7), (3, 6, 7), (9, None, 7)]
    assert read_counts["history_expenses"].value <= 4 * 4
    # Four scans record the submission, two flag it as new and one lists its account.
    assert read_counts["submissions"].value <= 7


def test_reclassify_with_null_keys_and_duplicate_ids(spark, layout, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        history_expenses=[make_expense(line_id=1, time=None)],
        current_expenses=[
            *[make_expense(line_id=1)] * 2,
            make_expense(None, None, None, None, line_id=2),
            make_expense(line_id=3, account_id=None),
            make_expense(line_id=None, account_id=2),
        ],
        expense_submissions=[
            submission(8),
            submission(8),
            submission(9, account_id=None),
        ],
    )
    changes_df = upkeep.reclassify_after_append(spark, data_dir)
    # Duplicate join keys match many-to-many. A row with a null key column has no previous metrics.
    assert collect_sorted_rows(
        changes_df, "origin_id", "old_frequency", "new_frequency"
    ) == [*[(1, 3, 4)] * 4, (3, None, 2), (8, None, 4), (9, None, 2)]


def test_replace_ledger_scans_store_only_for_discarded_and_retained_rows(
    spark, tmp_path
):
    data_dir = append_input_files(
        tmp_path / "in",
        current_expenses=make_skewed_expenses(),
        starter_expenses=numbered([make_expense("bus")]),
        account_commands=[command(1, "load_starter")],
    )
    upkeep.record_expenses(spark, data_dir, tmp_path)
    with rows_read(spark, "ledger") as read_counts:
        ledger_df = upkeep.replace_ledger(spark, data_dir, tmp_path)
    assert read_counts["ledger"].value <= 2 * 4
    assert collect_sorted_rows(ledger_df, "account_id", "expense_name") == [
        (1, "bus"),
        (2, "tea"),
    ]


def test_purge_scans_archived_history_once_for_all_metrics(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        history_expenses=make_skewed_expenses(),
        current_expenses=make_skewed_expenses(),
    )
    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": 2000}),
        mock.patch.object(
            retention, "materialize", wraps=upkeep.materialize, create=True
        ) as materialize_spy,
    ):
        retention_df = retention.purge_replaced_data(spark, data_dir)
        queries = retention_df, *(
            call.args[0] for call in materialize_spy.call_args_list
        )
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in queries
        )
    assert plans.count("/archived_history") == 1
    assert collect_sorted_rows(
        retention_df, "account_id", "n_archived", "n_history"
    ) == [(1, 3, 6), (2, 1, 2)]


def test_unpurgeable_files_count_as_retained_but_not_archived(spark, tmp_path):
    rows = numbered([make_expense(date="2025-01-05"), make_expense(date=FEBRUARY)])
    job_args = (
        spark,
        append_input_files(tmp_path / "in", current_expenses=rows),
        tmp_path / "out",
    )
    with mock.patch.dict("pennytrail.sources.store._own_writes"):
        upkeep.archive_closed_months(*job_args, "2025-02-01")
    retention_df = retention.purge_replaced_data(*job_args)
    assert collect_sorted_rows(
        retention_df, "n_archived", "n_history", "history_spend"
    ) == [(2, 3, 6)]


def test_purge_with_null_keys_and_duplicate_ids(spark, layout, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        history_expenses=[make_expense(None, None, None, line_id=1, account_id=None)],
        current_expenses=[
            *[make_expense(line_id=1)] * 2,
            *[make_expense(date=FEBRUARY, line_id=2, account_id=2)] * 2,
            make_expense(date=FEBRUARY, line_id=3, account_id=None),
        ],
        starter_expenses=numbered([make_expense(None)]),
        account_commands=[command(1, "load_starter")] * 2,
    )
    retention_df = retention.purge_replaced_data(spark, data_dir)
    # Null account IDs never match in a join, so each of their metrics is on a separate row.
    assert collect_sorted_rows(
        retention_df, "account_id", "n_discarded", "n_archived", "n_open", "n_history"
    ) == [
        (1, 2, 0, 1, 0),
        (2, 0, 2, 0, 2),
        (None, 0, 0, 0, 0),
        (None, 0, 0, 0, 2),
        (None, 0, 0, 1, 0),
        (None, 0, 1, 0, 0),
    ]
