"""Streams that keep ledgers, counts and summaries up to date as expenses arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from pennytrail.operators import analysis, cleaning, recording
from pennytrail.plans import ingest, upkeep
from pennytrail.plans.workspace import Workspace
from pennytrail.schema import ACCOUNT_KEY, LEDGER_COLUMNS
from pennytrail.sources import ledger_csv
from pennytrail.sources.scratch import materialize, scratch_scope
from pennytrail.sources.store import Store
from pennytrail.streaming.runner import (
    budgets_by_account,
    history_by_account,
    run_stream,
    open_stream_catalog,
)

__all__ = [
    "stream_import_ledger_files",
    "stream_ledger_summary",
    "stream_monthly_frequency",
    "stream_record_expenses",
    "stream_spend_summary",
]


def stream_record_expenses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Validate each incoming expense, assign it an id and append it to `ledger` exactly once.

    Submissions are deduplicated against the ledger itself, so the stream is stateless. Returns the
    recorded submissions.
    """
    catalog = open_stream_catalog(spark, data_dir, output_dir)
    workspace = catalog.workspace
    process_batch = partial(upkeep.record, catalog)
    run_stream(
        workspace,
        "record",
        workspace.stream("expense_submissions"),
        process_batch,
        interval,
    )
    return (
        catalog.open_ledger()
        .where(col("origin") == recording.SUBMISSION)
        .select(col("origin_id").alias("submission_id"), *ACCOUNT_KEY, *LEDGER_COLUMNS)
    )


def stream_spend_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Record incoming expenses and recompute their accounts' categories and `spend_summaries`."""
    catalog = open_stream_catalog(spark, data_dir, output_dir)
    workspace = catalog.workspace
    store = workspace.store("spend_summaries", ACCOUNT_KEY)
    history, budgets = workspace.together(
        lambda: history_by_account(catalog), lambda: budgets_by_account(catalog)
    )
    inputs_tag = catalog.stage(
        "history_expenses", "accounts", ledger=catalog.ledger_tag()
    ).tag()

    def compute_totals(accounts: DataFrame | None) -> DataFrame:
        expenses = cleaning.union_ledgers(
            history.read(accounts), catalog.ledger.read(accounts)
        )
        return analysis.open_totals(
            analysis.classify_jointly(expenses, budgets.read(accounts))
        )

    def process_batch(batch: DataFrame, tag: str) -> None:
        upkeep.record(catalog, batch, tag)
        if store.exists():
            store.upsert(compute_totals(batch), tag, replacing=batch)
        else:
            # The first batch also backfills accounts that have no submissions.
            store.replace(compute_totals(None), tag, inputs_tag)

    if store.exists() and not store.holds(inputs_tag):
        upkeep.sync_open_ledger(catalog)
        with scratch_scope(spark):
            store.replace(compute_totals(None), inputs_tag)
    run_stream(
        workspace,
        "spend",
        workspace.stream("expense_submissions"),
        process_batch,
        interval,
    )
    return store.read()


def stream_monthly_frequency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Record incoming expenses and count purchases by name and month in `monthly_frequencies`.

    The counts stay in sync with the stored open ledgers, regardless of which job modifies them.
    `n_new` is the number of those purchases that came from submissions.
    """
    catalog = open_stream_catalog(spark, data_dir, output_dir)
    workspace = catalog.workspace
    process_batch = partial(upkeep.record, catalog)
    upkeep.sync_open_ledger(catalog)
    catalog.figures.keep(catalog.figures.counts)
    run_stream(
        workspace,
        "frequency",
        workspace.stream("expense_submissions"),
        process_batch,
        interval,
    )
    return catalog.figures.counts.read()


def stream_ledger_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Apply incoming expenses and resets to `ledger` and maintain its totals in `ledger_summaries`.

    The totals stay in sync with the stored open ledgers, regardless of which job modifies them. A
    late `reset` or `load_starter` must not delete expenses submitted after it was issued, so
    `submission_times` records when each expense was submitted.
    """
    catalog = open_stream_catalog(spark, data_dir, output_dir)
    workspace = catalog.workspace
    aggregates = catalog.figures
    submission_times = workspace.store("submission_times", recording.ROW_KEY)

    def process_batch(batch: DataFrame, tag: str) -> None:
        submissions = batch.where(isnotnull("submission_id"))
        accepted = recording.select_accepted(
            recording.validate_and_deduplicate(submissions)
        )
        submission_times.upsert(
            accepted.select(*recording.ROW_KEY, "submitted_at"), tag
        )
        upkeep.apply_reset_commands(catalog, batch, f"wipes-{tag}", submission_times)
        upkeep.record(catalog, submissions, tag)
        aggregates.announce(batch)

    upkeep.sync_open_ledger(catalog)
    aggregates.keep(aggregates.totals)
    aggregates.announce(catalog.budgets(), workspace.table("current_expenses"))
    submissions, commands = map(
        workspace.stream, ("expense_submissions", "account_commands")
    )
    messages = submissions.unionByName(commands, allowMissingColumns=True)
    run_stream(workspace, "summary", messages, process_batch, interval)
    return aggregates.totals.read()


def stream_import_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sync each account's rows in `uploaded_ledgers` with its latest uploaded file.

    Each account also has a marker row with a null `record_no` that identifies the source upload.
    This allows an empty file to clear the account, and a late-arriving older file to be ignored.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store = workspace.store("uploaded_ledgers", ACCOUNT_KEY)
    quarantine = workspace.store("malformed_uploads")

    def process_batch(uploads: DataFrame, tag: str) -> None:
        markers = materialize(_get_latest_uploads(uploads, store), "uploads")
        records = materialize(ingest.parse_upload_records(uploads), "records")
        updates = ingest.select_imported_rows(records).join(markers, "file_id", "semi")
        updates = updates.unionByName(markers, allowMissingColumns=True)
        workspace.together(
            lambda: quarantine.append(ledger_csv.select_malformed(records), tag),
            lambda: store.upsert(updates, tag, replacing=markers),
        )

    run_stream(
        workspace, "import", workspace.stream("ledger_files"), process_batch, interval
    )
    records = store.read().where(isnotnull("record_no"))
    return records.select(*ACCOUNT_KEY, "record_no", "file_id", *LEDGER_COLUMNS)


def _get_latest_uploads(uploads: DataFrame, store: Store) -> DataFrame:
    """Return each account's latest `upload` in the batch, if it is newer than the stored one."""
    upload = F.max(struct("uploaded_at", "file_id")).alias("upload")
    latest = uploads.groupBy(*ACCOUNT_KEY).agg(upload)
    if store.exists():
        markers = store.read(uploads).where(isnull("record_no"))
        existing = markers.select(*ACCOUNT_KEY, col("upload").alias("_held"))
        is_newer = isnull("_held") | (col("upload") > col("_held"))
        latest = latest.join(existing, list(ACCOUNT_KEY), "left").where(is_newer)
    return latest.select(*ACCOUNT_KEY, "upload", "upload.file_id")
