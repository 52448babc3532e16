"""Jobs that update stored ledgers and budgets.

Each job starts from the `LedgerCatalog` for its directories and is idempotent: it can be
interrupted and rerun without losing or duplicating a change.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from pennytrail.functions.clock import valid_date
from pennytrail.functions.money import usable_budget
from pennytrail.functions.relational import of_accounts
from pennytrail.operators import analysis, cleaning, recording, summaries
from pennytrail.operators.ledgers import Ledgers, materialize_account_ids
from pennytrail.operators.recording import ROW_KEY
from pennytrail.plans.books import LedgerCatalog, upsert_rows, read_history_csv
from pennytrail.plans.workspace import Workspace
from pennytrail.schema import (
    ACCOUNT_KEY,
    CURRENT,
    HISTORY,
    LEDGER_COLUMNS,
    ensure_columns,
)
from pennytrail.sources import ledger_csv
from pennytrail.sources.scratch import materialize, scratch_scope
from pennytrail.sources.store import Store
from pennytrail.sources.tables import find_table_path

__all__ = [
    "apply_budget_changes",
    "archive_closed_months",
    "export_ledger_csv",
    "reclassify_after_append",
    "record_expenses",
    "replace_ledger",
    "replay_ledger_log",
    "save_history",
]


def record(books: LedgerCatalog, submissions: DataFrame, tag: str) -> DataFrame:
    """Merge raw submissions into `ledger` and `rejected_submissions`, each at most once.

    If the stored ledger is in sync with its inputs, only the buckets of the accounts with new
    expenses are read and rewritten. Expenses that were archived, or submitted before an applied
    reset, are excluded. Returns the remaining accepted submissions, whether new or not.
    """
    workspace = books.workspace
    ledger = books.ledger
    is_synced = books.is_ledger_in_step()
    rejected_store = workspace.store(
        "rejected_submissions", (*ACCOUNT_KEY, "submission_id")
    )
    validated = materialize(
        recording.validate_and_deduplicate(submissions), "submissions"
    )
    submitting_accounts = materialize_account_ids(validated) if is_synced else validated
    accepted = books.without_retired(
        recording.select_accepted(validated), submitting_accounts
    )
    if (applied_resets := workspace.store("applied_wipes", ACCOUNT_KEY)).exists():
        accepted = recording.filter_sent_since_reset(
            accepted, applied_resets.read(submitting_accounts)
        )

    def append_accepted() -> None:
        if is_synced and ledger.holds(tag):
            books.figures.follow()
            return
        affected_accounts = submitting_accounts if is_synced else None
        existing_rows = (
            materialize(ledger.read(affected_accounts), "touched")
            if is_synced
            else books.open_ledger()
        )
        new_rows = accepted
        if ledger.exists():
            new_rows = materialize(
                accepted.join(existing_rows, list(ROW_KEY), "anti"), "new"
            )
        books.write_ledger(
            recording.append(existing_rows, new_rows), tag, accounts=affected_accounts
        )

    workspace.together(
        lambda: rejected_store.upsert(recording.select_rejected(validated), tag),
        append_accepted,
    )
    return accepted


def apply_reset_commands(
    books: LedgerCatalog,
    commands: DataFrame,
    tag: str,
    submission_times: Store | None = None,
) -> None:
    """Apply each account's latest `reset` or `load_starter`, unless a later one has been applied.

    `applied_wipes` tracks the commands so that none is applied twice, and `wiped_rows` stores
    tombstones for the discarded input rows so that they are not reingested. If `submission_times`
    (a store of each recorded expense's `submitted_at`) is given, expenses that were not submitted
    before the reset are retained.
    """
    applied_resets = books.workspace.store("applied_wipes", ACCOUNT_KEY)
    resets = recording.get_latest_resets(commands)
    if applied_resets.exists():
        resets = recording.filter_newer_commands(resets, applied_resets.read(resets))
    resets = materialize(books.past_archived_examples(resets), "wipes")
    is_synced = books.is_ledger_in_step()
    needs_update = not (applied_resets.exists() and resets.isEmpty())
    if needs_update and not books.ledger.holds(tag):
        rows = books.ledger.read(resets) if is_synced else books.open_ledger()
        input_row_keys = rows.where(col("origin") == recording.LEDGER).select(*ROW_KEY)
        books.wiped_rows.upsert(of_accounts(input_row_keys, resets), tag)
        # A synced ledger was read only for the accounts being reset, so all those rows are dropped.
        base_rows = rows.limit(0) if is_synced else rows
        updated_rows = recording.apply_resets(
            base_rows, resets, books.workspace.table("starter_expenses")
        )
        if submission_times:
            retained_submissions = recording.filter_sent_since_reset(
                submission_times.read(resets), resets
            )
            updated_rows = updated_rows.unionByName(
                rows.join(retained_submissions, list(ROW_KEY), "semi")
            )
        books.write_ledger(
            _recount_frequencies(updated_rows),
            tag,
            accounts=resets if is_synced else None,
        )
    sync_open_ledger(books)
    if needs_update:
        applied_resets.upsert(resets, tag)


def archive(
    books: LedgerCatalog, is_closed: Column, among: DataFrame | None = None
) -> None:
    """Move open rows matching `is_closed` to the history, optionally limited to keys in `among`.

    The history is written first, after which `LedgerCatalog` excludes its rows from the open
    ledger, so an interruption cannot lose or duplicate a row. If both stores are in sync with their
    inputs, only the buckets of the affected accounts are rewritten.
    """
    inputs_tag = books.workspace.stage("history_expenses", "current_expenses").tag(
        "ledgers"
    )
    is_synced = books.archive.holds(inputs_tag) and books.is_ledger_in_step()
    rows = books.ledger.read(among) if is_synced else books.open_ledger()
    closed_rows = rows.where(is_closed)
    closed_rows = (
        closed_rows if among is None else closed_rows.join(among, list(ROW_KEY), "semi")
    )
    with scratch_scope(rows.sparkSession):
        closed_rows, affected_accounts = materialize(closed_rows, "closing"), None
        if not books.archive.holds(inputs_tag):
            full_history = books.enlarged_history(closed_rows)
            books.archive.replace(
                full_history, inputs_tag, books.source_tag("history_expenses")
            )
        elif not closed_rows.isEmpty():
            affected_accounts = materialize_account_ids(closed_rows)
            books.archive.upsert(
                books.enlarged_accounts(closed_rows, affected_accounts),
                replacing=affected_accounts,
            )
        if not books.is_ledger_in_step():
            rows = books.ledger.read(affected_accounts) if is_synced else rows
            if among is None:
                # `closed_rows` has every closed row, so pre-filter matches to avoid shuffling them.
                has_key = isnotnull("account_id") & isnotnull("origin_id")
                rows = rows.where(~(is_closed & has_key).eqNullSafe(True))
            remaining_rows = rows.join(closed_rows, list(ROW_KEY), "anti")
            if is_synced:
                books.write_ledger(
                    _recount_frequencies(materialize(remaining_rows, "staying")),
                    accounts=affected_accounts,
                )
            else:
                books.write_ledger(_recount_frequencies(remaining_rows))
    books.figures.follow()


def is_dated_before(cutoff: str) -> Column:
    """Return a predicate for rows with a valid date before the ISO date `cutoff`."""
    return valid_date("txn_date") < date.fromisoformat(cutoff)


def sync_open_ledger(books: LedgerCatalog) -> None:
    """Sync `ledger` with its inputs, then refresh the live metrics."""
    if not books.is_ledger_in_step():
        with scratch_scope(books.workspace.spark):
            books.write_ledger(_recount_frequencies(books.open_ledger()))
    books.figures.follow()


def sync_ledger_and_archive(books: LedgerCatalog) -> None:
    """Sync `ledger` and `archived_history` with their inputs, without archiving any rows."""
    archive(books, lit(False))


def record_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate new expenses, assign IDs, append them to `ledger` and recompute its frequencies."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    with scratch_scope(spark):
        _record_submissions(catalog)
    return catalog.ledger.read().select(
        "origin", "origin_id", *ACCOUNT_KEY, *LEDGER_COLUMNS
    )


def replace_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each account's latest `reset` or `load_starter` command to `ledger`.

    See `apply_reset_commands`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    tag = catalog.workspace.stage("account_commands").tag("commands")
    with scratch_scope(spark):
        apply_reset_commands(catalog, catalog.workspace.table("account_commands"), tag)
    return catalog.ledger.read()


def replay_ledger_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild `ledger` from its snapshot and the submission and command logs, in event-time order.

    Only an account's latest reset matters, so the logs are replayed with a join, not sequentially.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    applied_resets = catalog.workspace.store("applied_wipes", ACCOUNT_KEY)
    resets = catalog.past_archived_examples(
        recording.get_latest_resets(workspace.table("account_commands"))
    )
    if applied_resets.exists():
        # Reuse the keys of an already applied `load_starter` so its archived rows remain excluded.
        previous_shifts = applied_resets.read().select(
            *ACCOUNT_KEY, "command_id", "id_shift"
        )
        resets = recording.with_id_shifts(resets, previous_shifts)
    base_rows = recording.apply_resets(
        catalog.entered(), resets, workspace.table("starter_expenses")
    )
    validated = recording.validate_and_deduplicate(
        workspace.table("expense_submissions")
    )
    new_rows = recording.filter_sent_since_reset(
        recording.select_accepted(validated), resets
    )
    with scratch_scope(spark):
        base_rows, new_rows = catalog.without_retired(
            base_rows
        ), catalog.without_retired(new_rows)
        order_by = ("submitted_at", "origin_id")
        rebuilt = recording.append(
            base_rows, materialize(new_rows, "submissions"), order_by
        )
        discarded_keys = of_accounts(catalog.entered().select(*ROW_KEY), resets)
        catalog.wiped_rows.upsert(catalog.without_retired(discarded_keys))
        catalog.write_ledger(rebuilt)
    applied_resets.replace(resets)
    return catalog.ledger.read()


def reclassify_after_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record new expenses, update `ledger_report`, and return the rows that changed.

    The baseline is the ledger excluding all `expense_submissions`, even if another job has already
    recorded them. Only the accounts with such expenses are reclassified.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    with scratch_scope(spark):
        accepted = _record_submissions(catalog)
        stage = catalog.stage(
            "history_expenses", "current_expenses", "accounts", "expense_submissions"
        )
        history = catalog.history()
        ledger = catalog.open_ledger()

        def classify(ledgers: Ledgers) -> DataFrame:
            rows = analysis.classify_jointly(ledgers, catalog.budgets())
            return summaries.report(analysis.open_rows(rows).rows, ROW_KEY)

        def compute_changes() -> DataFrame:
            compared_fields = struct("frequency", "category")
            flagged = _with_new_flag(ledger, accepted)
            # The report has no line or expense IDs, and only needs `txn_time` for open rows.
            combined = cleaning.union_ledgers(history.drop("txn_time"), flagged).drop(
                "line_id", "expense_id"
            )
            ledgers = Ledgers.of(combined).stored(oversized_only=True)
            baseline = classify(ledgers.where(isnull("_is_new")))
            baseline = report.replace(baseline, "changes.none")
            reclassified = classify(
                ledgers.transform(of_accounts, materialize_account_ids(accepted))
            )
            joined = reclassified.join(
                baseline.select(*ROW_KEY, compared_fields.alias("before")),
                list(ROW_KEY),
                "left",
            )
            return joined.where(~col("before").eqNullSafe(compared_fields))

        report = catalog.workspace.store("ledger_report", ROW_KEY)
        changes = stage.publish("report_changes", compute_changes)
        report.upsert(changes.drop("before"), stage.tag("changes"))
    return changes.select(
        "origin",
        "origin_id",
        *ACCOUNT_KEY,
        col("before.frequency").cast("bigint").alias("old_frequency"),
        col("frequency").cast("bigint").alias("new_frequency"),
        col("before.category").alias("old_category"),
        col("category").alias("new_category"),
    )


def save_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform and recount `history_expenses`, then write it to `history` as CSV with a header.

    If `data_dir` contains a `history` store instead, that is the input, and it may be rewritten in
    place.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    history_dirs = Workspace(spark, data_dir, data_dir).store("history").folders()
    if history_dirs and not find_table_path(spark, data_dir, "history_expenses"):
        history = read_history_csv(spark, history_dirs[-1])
    else:
        history = catalog.workspace.table("history_expenses")
    with scratch_scope(spark):
        rows = cleaning.conform_and_recount(Ledgers.of(history)).rows.select(
            "line_id", *ACCOUNT_KEY, *LEDGER_COLUMNS
        )
        writer = ledger_csv.csv_writer(rows)
        tag = catalog.source_tag("history_expenses")
        return read_history_csv(
            spark, catalog.workspace.store("history").replace_with(writer, tag)
        )


def export_ledger_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the open ledgers to `ledger_export` as CSV with a header, and read the records back.

    Sorted by name, the files list each account's rows in entry order, with recorded expenses last.
    A large account spans multiple files.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    headers = {column: name for name, column in ledger_csv.HEADER_NAMES.items()}
    rows = ensure_columns(catalog.open_rows(), ["origin"])
    submission_order = when(col("origin") == recording.SUBMISSION, col("expense_id"))
    export = cleaning.conform(
        rows.orderBy(*ACCOUNT_KEY, submission_order, "line_id")
    ).select(
        *ACCOUNT_KEY, *(col(column).alias(headers[column]) for column in LEDGER_COLUMNS)
    )
    export_dir = catalog.workspace.store("ledger_export").replace_with(
        ledger_csv.csv_writer(export)
    )
    # Each file is read sequentially by a single task, so the increasing ID reflects its row order.
    records = (
        ledger_csv.read_written_csv(spark, export_dir, export.schema)
        .select(
            "*", "_metadata.file_name", monotonically_increasing_id().alias("position")
        )
        .withColumnsRenamed(ledger_csv.HEADER_NAMES)
    )
    numbered = Ledgers.of(records).numbered("record_no", ["file_name", "position"])
    return numbered.rows.select(*ACCOUNT_KEY, "record_no", *LEDGER_COLUMNS).fillna("")


def archive_closed_months(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-03-01",
) -> DataFrame:
    """Move open rows dated before `cutoff` from `ledger` to `archived_history`; see `archive`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    archive(catalog, is_dated_before(cutoff))
    history = catalog.archive.read().withColumn("target", lit(HISTORY))
    current = catalog.open_rows().withColumns(
        dict.fromkeys(("source", "target"), lit(CURRENT))
    )
    return history.unionByName(current).select(
        "source", "line_id", "target", *ACCOUNT_KEY, *LEDGER_COLUMNS
    )


def apply_budget_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each account's latest `set_budget` command into `budgets`.

    The store tracks which command set each budget, so a late-arriving older command cannot
    overwrite it. All other budgets are synced from `accounts`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    store = catalog.workspace.store("budgets", ACCOUNT_KEY)
    accounts = workspace.table("accounts")
    budget = usable_budget("budget").alias("budget")
    commands = recording.get_latest_commands(
        workspace.table("account_commands"), recording.SET_BUDGET
    )
    commands = commands.select(*ACCOUNT_KEY, budget, "issued_at", "command_id")

    def with_outcome(overrides: DataFrame) -> DataFrame:
        existing_accounts = accounts.select(
            *ACCOUNT_KEY, lit("updated").alias("outcome")
        )
        return overrides.join(existing_accounts, list(ACCOUNT_KEY), "left").fillna(
            "inserted", ["outcome"]
        )

    if not catalog.is_in_step(store, "accounts"):
        previous_overrides = (
            store.read().drop("outcome") if store.exists() else commands.limit(0)
        )
        previous_overrides = with_outcome(
            previous_overrides.where(isnotnull("command_id"))
        )
        base_budgets = accounts.select(
            *ACCOUNT_KEY, budget, lit("kept").alias("outcome")
        )
        base_budgets = previous_overrides.limit(0).unionByName(
            base_budgets, allowMissingColumns=True
        )
        store.replace(
            upsert_rows(base_budgets, previous_overrides),
            catalog.source_tag("accounts"),
        )
    changes = with_outcome(
        recording.filter_newer_commands(commands, store.read(commands))
    )
    store.upsert(changes, workspace.stage("account_commands").tag("commands"))
    return store.read().drop("issued_at")


def _record_submissions(books: LedgerCatalog) -> DataFrame:
    workspace = books.workspace
    tag = workspace.stage("expense_submissions").tag("submissions")
    return record(books, workspace.table("expense_submissions"), tag)


def _with_new_flag(ledger: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add `_is_new`, which is true for the accepted submissions and null otherwise.

    The join keys are distinct, so Spark eliminates the join in queries that do not use the flag.
    """
    new_keys = accepted.select(*ACCOUNT_KEY, "origin_id").distinct()
    new_keys = new_keys.withColumns(
        {"origin": lit(recording.SUBMISSION), "_is_new": lit(True)}
    )
    return ledger.join(new_keys, list(ROW_KEY), "left")


def _recount_frequencies(rows: DataFrame) -> DataFrame:
    return cleaning.recompute_frequencies(
        Ledgers.of(rows).stored(oversized_only=True)
    ).rows
