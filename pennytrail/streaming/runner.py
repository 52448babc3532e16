"""Helpers for running streams with idempotent store writes, so batches can be replayed safely."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from pennytrail.functions.relational import of_accounts
from pennytrail.operators import cleaning
from pennytrail.plans.books import LedgerCatalog
from pennytrail.plans.workspace import CHECKPOINTS, Workspace
from pennytrail.schema import ACCOUNT_KEY, empty_table
from pennytrail.sources import files
from pennytrail.sources.scratch import materialize, scratch_scope
from pennytrail.sources.store import Store

_HISTORY_TABLE = "history_expenses"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def open_stream_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> LedgerCatalog:
    """Return a catalog with its open ledgers bucketed so a batch reads only affected buckets."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    catalog.ledger.lay_out()
    return catalog


def by_account(
    stage: Stage,
    name: str,
    build_df: Callable[[], DataFrame],
    expected_bytes: int | None = None,
) -> Store:
    """Store `build_df()` bucketed by account, rebuilding it at stream start if `stage` changed.

    Without `expected_bytes`, a large table is written a second time once its size is known.
    """
    store = _get_bucketed_store(stage, name)
    if not store.holds(stage.tag()):
        store.replace(build_df(), stage.tag(), expected_bytes=expected_bytes)
    store.lay_out()
    return store


def budgets_by_account(catalog: LedgerCatalog) -> Store:
    """Return the budgets bucketed by account."""
    return by_account(
        catalog.stage("accounts"), "accounts", catalog.budgets, catalog.size("accounts")
    )


def models_by_account(catalog: LedgerCatalog) -> Store:
    """Return the saved models bucketed by account."""
    name = "saved_models"
    return by_account(catalog.stage(name), name, catalog.models, catalog.size(name))


def history_by_account(catalog: LedgerCatalog) -> Store:
    """Return the conformed history bucketed by account."""
    stage = catalog.stage(_HISTORY_TABLE)
    size = catalog.size(_HISTORY_TABLE)
    return by_account(
        stage, _HISTORY_TABLE, lambda: cleaning.conform(catalog.history()), size
    )


def make_history_reader(
    catalog: LedgerCatalog, interval: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Return a reader like `history_by_account(catalog).read` that builds the bucketed copy lazily.

    A batch with at least as many accounts as there are buckets, such as a backlog, gains little
    from bucket pruning, so it reads the same rows from the source table. A stream with an
    `interval` may outlive the source files, so its copy is built eagerly.
    """
    stage = catalog.stage(_HISTORY_TABLE)
    store = _get_bucketed_store(stage, _HISTORY_TABLE)
    if interval or store.holds(stage.tag()):
        return history_by_account(catalog).read
    history = catalog.history()
    size = catalog.size(_HISTORY_TABLE)
    n_buckets = store.buckets_for(size)

    def read_history(filter_df: DataFrame) -> DataFrame:
        accounts = filter_df.select(*ACCOUNT_KEY).distinct()
        if store.holds(stage.tag()) or 0 < accounts.count() < n_buckets:
            return by_account(
                stage, _HISTORY_TABLE, lambda: cleaning.conform(history), size
            ).read(filter_df)
        return cleaning.conform(of_accounts(history, filter_df))

    return read_history


def run_stream(
    workspace: Workspace,
    name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> None:
    """Run the stream, calling `handler(batch, tag)` for each micro-batch of new or updated rows.

    A batch keeps its tag when Spark replays it after a restart, so passing the tag to every store
    write gives exactly-once semantics. If no data has ever arrived, `handler` is called with one
    empty batch to create its stores. Data superseded by a batch is purged when the next one starts.
    """
    spark = workspace.spark
    checkpoint = f"{workspace.output_dir}/{CHECKPOINTS}/{name}"
    batch_counter = count()

    def process_batch(batch: DataFrame, batch_id: int | str) -> None:
        if next(batch_counter):
            workspace.purge()
        with scratch_scope(spark):
            # Materializing the batch commits streaming state once, even if `handler` rereads it.
            # It also moves the work to the main session, where AQE splits skewed partitions.
            handler(materialize(batch, "batch", spark), f"{name}.{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(spark, f"{checkpoint}/commits"):
        process_batch(empty_table(spark, stream.schema), "empty")


def _get_bucketed_store(stage: Stage, name: str) -> Store:
    return stage.workspace.store(f"by_account/{name}", ACCOUNT_KEY)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store unless a provider is set, since state can outgrow the heap."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
