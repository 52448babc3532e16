"""Tests for stores, scratch tables and input validation."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from pennytrail.sources import scratch, tables
from pennytrail.sources.store import BUCKET_BYTES_SETTING, Store
from tests.support import append_input_files, create_df, settings, stop_before_writing


def pairs(spark, *rows):
    return create_df(spark, "key INT, value STRING", rows)


def collect_store_rows(store):
    return sorted(map(tuple, store.read().collect()))


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/table", ["key"])
    store.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c")))
    store.upsert(pairs(spark, (1, "d"), (3, "e")))
    store.upsert(pairs(spark, (3, "f"), (3, "g")))
    assert collect_store_rows(Store(spark, store.path, ["key"])) == [
        (1, "d"),
        (2, "c"),
        (3, "f"),
        (3, "g"),
    ]


def test_tagged_append_is_idempotent(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/table")
    for tag in ("batch.1", "batch.2", "batch.1"):
        store.append(pairs(spark, (1, tag)), tag)
    assert collect_store_rows(store) == [(1, "batch.1"), (1, "batch.2")]


@pytest.fixture
def bucketed(spark, tmp_path):
    """Yield a store of 20,000 accounts in roughly a dozen buckets."""
    with settings(spark, {BUCKET_BYTES_SETTING: 60_000}):
        store = Store(spark, f"{tmp_path}/table", ["account_id"])
        store.upsert(
            spark.range(20_000).selectExpr(
                "id AS account_id", "md5(string(id)) AS value"
            )
        )
        store.lay_out()
        assert 8 < len(store.folders()) < 20
        yield store


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, bucketed):
    original_dirs = bucketed.folders()
    accounts_df = spark.read.parquet(*original_dirs[:2]).sort("account_id").limit(1000)
    updates_df = scratch.materialize(
        accounts_df.selectExpr("account_id", "'new' AS value"), "changes"
    )
    unaffected_files = {
        path: path.read_bytes()
        for d in original_dirs[2:]
        for path in Path(d).glob("*.parquet")
    }
    for path in unaffected_files:
        # Corrupt the unaffected files so the upsert fails if it reads any of them.
        path.write_text("unreadable")
    bucketed.upsert(updates_df)
    updated_df = bucketed.read(updates_df)
    assert [row["value"] for row in updated_df.collect()] == ["new"] * 1000
    assert (
        "PartitionFilters: [bucket"
        in updated_df._jdf.queryExecution().executedPlan().toString()
    )
    assert set(original_dirs) - set(bucketed.folders()) == set(original_dirs[:2])
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert bucketed.read().count() == 20_000 < bucketed.read_all_files().count()
    bucketed.purge()
    assert spark.read.parquet(bucketed.path).count() == 20_000


def test_emptying_buckets_preserves_schema(spark, bucketed):
    first_bucket_df = spark.read.parquet(bucketed.folders()[0])
    empty_df = bucketed.read().limit(0)
    bucketed.upsert(empty_df, replacing=first_bucket_df)
    assert bucketed.read().count() == 20_000 - first_bucket_df.count()
    bucketed.upsert(empty_df, replacing=bucketed.read())
    assert (bucketed.read().collect(), bucketed.read().columns) == (
        [],
        ["account_id", "value"],
    )


def test_purge_preserves_files_written_by_other_processes(spark, tmp_path, monkeypatch):
    store = Store(spark, f"{tmp_path}/table")
    store.replace(pairs(spark, (1, "of an earlier process")))
    monkeypatch.setattr("pennytrail.sources.store._own_writes", {})
    store.replace(pairs(spark, (2, "superseded")))
    with stop_before_writing("table"):
        store.replace(pairs(spark, (3, "unfinished")))
    store.replace(pairs(spark, (4, "current")))
    other_process_write, *own_writes = store.superseded()
    store.purge()
    assert (len(own_writes), store.superseded(), collect_store_rows(store)) == (
        2,
        [other_process_write],
        [(4, "current")],
    )


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/table")
    store.replace(pairs(spark, (1, "old")))
    with stop_before_writing("table"):
        store.replace(pairs(spark, (1, "new")), "run")
    assert (collect_store_rows(store), store.holds("run")) == ([(1, "old")], False)
    store.replace(store.read().selectExpr("key + 1 AS key", "value"))
    assert collect_store_rows(store) == [(2, "old")]


def test_reading_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, f"{tmp_path}/table").read()


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "keep.txt").write_text("not ours")
    with (
        settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}),
        settings(spark, {scratch.CHECKPOINT_SETTING: tmp_path}),
        scratch.scratch_scope(spark),
    ):
        assert scratch.materialize(spark.range(3), "numbers").count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["keep.txt"]


def test_shared_root_falls_back_to_warehouse_without_checkpoint_dir():
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
    session.sparkContext = SimpleNamespace(getCheckpointDir=lambda: None)
    assert scratch.get_shared_root(session) == "hdfs:///warehouse"
    session.conf = {
        "spark.sql.warehouse.dir": "file:/home/warehouse",
        "spark.master": "yarn",
    }
    with pytest.raises(ValueError, match="all executors share"):
        scratch.get_shared_root(session)


def test_missing_accounts_table_raises_unless_default_budgets_enabled(spark, tmp_path):
    with settings(spark, {tables.DEFAULT_BUDGETS_SETTING: "true"}):
        assert tables.read_table(spark, tmp_path, "accounts").isEmpty()
        spark.conf.unset(tables.DEFAULT_BUDGETS_SETTING)
        with pytest.raises(FileNotFoundError, match="accounts"):
            tables.read_table(spark, tmp_path, "accounts")


def test_input_validation_reports_missing_columns_and_tables(spark, tmp_path):
    data_dir = append_input_files(tmp_path, accounts=pa.table({"account_id": [1]}))
    with pytest.raises(ValueError, match="accounts lacks required columns: budget"):
        tables.check_tables(spark, data_dir, ["accounts"])
    with pytest.raises(ValueError, match="saved_models does not exist"):
        tables.check_tables(spark, data_dir, ["saved_models"])
