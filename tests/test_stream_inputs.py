"""Tests that streams copy their lookup tables at most once, and only when it saves work."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, get_json_object

from pennytrail.operators import cleaning
from pennytrail.plans.books import LedgerCatalog
from pennytrail.sources.store import Store
from pennytrail.streaming import models, runner
from tests.support import (
    SMALL_BUCKETS,
    assert_same_rows,
    append_input_files,
    create_df,
    settings,
    values,
)

HISTORY_COPY_PATH = "by_account/history_expenses"


@pytest.fixture
def books(spark, tmp_path):
    # Synthetic expense data.
    expense = {"expense_name": " tea", "txn_date": "2025-03-01", "txn_time": "10:00"}
    history = [
        expense | {"line_id": n, "account_id": n % 200, "amount": str(n * n)}
        for n in range(2000)
    ]
    return LedgerCatalog.at(
        spark, append_input_files(tmp_path / "in", history_expenses=history), tmp_path
    )


def test_large_history_is_bucketed_in_single_write(spark, books):
    with settings(spark, SMALL_BUCKETS):
        history_store = runner.history_by_account(books)
    assert history_store.version() == 1 < len(history_store.folders())
    assert_same_rows(history_store.read(), cleaning.conform(books.history()))


def test_history_copy_is_deferred_until_batch_can_prune_buckets(spark, books):
    with settings(spark, SMALL_BUCKETS):
        read_history = runner.make_history_reader(books)
        for n_accounts, expected_writes in [(0, 0), (150, 0), (1, 1), (150, 1)]:
            actual_df = read_history(spark.range(n_accounts).toDF("account_id"))
            expected_df = cleaning.conform(books.history()).where(
                f"account_id < {n_accounts}"
            )
            assert sorted(actual_df.collect()) == sorted(expected_df.collect())
            assert books.workspace.store(HISTORY_COPY_PATH).version() == expected_writes


def test_long_running_stream_copies_history_eagerly(books):
    runner.make_history_reader(books, "1 minute")
    assert books.workspace.store(HISTORY_COPY_PATH).exists()


def test_train_command_backlog_does_not_rewrite_history(spark, books, tmp_path):
    commands = [
        {"command_id": n, "account_id": n, "command": "train"} for n in range(3)
    ]
    data_dir = append_input_files(tmp_path / "in", account_commands=commands)
    with mock.patch.object(
        Store, "replace", autospec=True, side_effect=Store.replace
    ) as replace_spy:
        models.stream_retrain_and_score(spark, data_dir, tmp_path)
    assert not any(
        call.args[0].path.endswith(HISTORY_COPY_PATH)
        for call in replace_spy.call_args_list
    )
    models_df = books.workspace.store("live_models").read()
    models_df = models_df.withColumn(
        "n_rows", get_json_object("model_json", "$.n_rows")
    )
    assert values(models_df, "n_rows", "account_id") == ["10"] * 3


def test_conform_skips_parsing_typed_columns_and_matches_string_input(spark):
    integers = [None, 0, -7, 10**15 - 1, 10**15, -(2**63), 2**63 - 1]
    amounts = [None, 0.1 + 0.2, -1e-7, 1e15 - 0.125, 1e15, float("nan"), float("-inf")]
    schema = "line_id BIGINT, expense_id BIGINT, amount DOUBLE, frequency BIGINT"
    typed_df = create_df(spark, schema, zip(range(7), integers, amounts, integers))
    string_df = typed_df.withColumns(
        {name: col(name).cast("string") for name in typed_df.columns[1:]}
    )
    conformed_df = cleaning.conform(typed_df)
    assert sorted(conformed_df.collect()) == sorted(
        cleaning.conform(string_df).collect()
    )
    assert (
        "rlike" not in conformed_df._jdf.queryExecution().analyzed().toString().lower()
    )
