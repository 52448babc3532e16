"""Current account state: the input tables merged with the outputs of earlier jobs.

Every job with an output directory reads budgets, ledgers and models through `LedgerCatalog`, so it
sees both earlier jobs' changes and the latest inputs. With a new output directory, reads return
the input tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, isnotnull, lit, try_add

from pennytrail.functions.relational import aggregate_by_account
from pennytrail.operators import cleaning, recording
from pennytrail.operators.ledgers import Ledgers
from pennytrail.operators.recording import ROW_KEY, STORED_COLUMNS
from pennytrail.plans.figures import LiveAggregates
from pennytrail.plans.workspace import Stage, Workspace
from pennytrail.schema import ACCOUNT_KEY, CURRENT, LINE_KEY
from pennytrail.sources import files, ledger_csv, tables
from pennytrail.sources.store import Store

# Maps each input table to the stores that override it.
OVERRIDE_STORES = {
    "accounts": ("budgets",),
    "history_expenses": ("archived_history",),
    "current_expenses": ("ledger", "archived_history", "wiped_rows"),
    "saved_models": ("models",),
}

HISTORY_CSV = (
    "line_id BIGINT, account_id BIGINT, expense_id BIGINT, expense_name STRING, amount DOUBLE, "
    "txn_date STRING, txn_time STRING, frequency BIGINT"
)

# Rows added by jobs get line IDs in ranges of this size, after the ledger's existing rows.
_LINE_ID_RANGE_SIZE = 1 << 60


@dataclass(frozen=True)
class LedgerCatalog:
    """Access to the current budgets, open ledgers, history and models in a workspace."""

    workspace: Workspace

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> LedgerCatalog:
        """Create a catalog for the given input and output directories."""
        return cls(Workspace(spark, data_dir, output_dir))

    def stage(self, *inputs: str, **settings: object) -> Stage:
        """Return a stage keyed on the inputs, their override store versions and the settings."""
        store_names = sorted(
            {store for name in inputs for store in OVERRIDE_STORES.get(name, ())}
        )
        versions = [self.workspace.store(name).version() for name in store_names]
        return self.workspace.stage(*inputs, versions=versions, **settings)

    def size(self, table: str) -> int:
        """Estimate a table's size in bytes. Uses the maximum, as overrides may copy input rows."""
        spark = self.workspace.spark
        path = tables.find_table_path(spark, self.workspace.data_dir, table)
        store_sizes = (
            self.workspace.store(name).size() for name in OVERRIDE_STORES.get(table, ())
        )
        return max([files.size(spark, path) if path else 0, *store_sizes])

    def source_tag(self, table: str) -> str:
        """Return the tag for a write that fully ingests the current version of an input table."""
        return self.workspace.stage(table).tag()

    def is_in_step(self, store: Store, table: str) -> bool:
        """Return whether the store has ingested the current version of the input table."""
        return store.exists() and store.holds(self.source_tag(table))

    def budgets(self) -> DataFrame:
        """Return each account's `budget` from its last applied command, or else from `accounts`."""
        accounts_df = self.workspace.table("accounts")
        store = self.workspace.store("budgets", ACCOUNT_KEY)
        if not store.exists():
            return accounts_df
        overrides_df = store.read().where(isnotnull("command_id"))
        return upsert_rows(
            accounts_df, overrides_df.select(*ACCOUNT_KEY, col("budget").cast("string"))
        )

    def models(self) -> DataFrame:
        """Return each account's `model_json`, preferring `trained_here` models to saved ones."""
        saved_df = self.workspace.table("saved_models").withColumn(
            "trained_here", lit(False)
        )
        store = self.workspace.store("models", ACCOUNT_KEY)
        return (
            upsert_rows(saved_df, store.read().where("trained_here"))
            if store.exists()
            else saved_df
        )

    def history(self) -> DataFrame:
        """Return `history_expenses` plus any rows archived since, which get higher line IDs."""
        archive = self.archive
        history_store = self.workspace.store("history")
        if self.is_in_step(history_store, "history_expenses"):
            df = read_history_csv(self.workspace.spark, history_store.folders()[-1])
        else:
            df = self.workspace.table("history_expenses")
        if not archive.exists():
            return df
        is_up_to_date = self.is_in_step(archive, "history_expenses")
        df = (
            archive.read()
            if is_up_to_date
            else cleaning.union_ledgers(df, self._archived())
        )
        return df.withColumn("line_id", _offset_id("line_id", col("source"))).drop(
            "source"
        )

    @cached_property
    def ledger(self) -> Store:
        """The store for the open ledgers."""
        return self.workspace.store("ledger", ROW_KEY)

    @cached_property
    def archive(self) -> Store:
        """The store for the history and the rows archived from open ledgers."""
        return self.workspace.store("archived_history", ACCOUNT_KEY)

    @cached_property
    def wiped_rows(self) -> Store:
        """The tombstone store, holding the keys of input rows deleted by wipes."""
        return self.workspace.store("wiped_rows", ROW_KEY)

    @cached_property
    def figures(self) -> LiveAggregates:
        """The totals and counts kept in sync with the stored open ledgers."""
        return LiveAggregates(self.workspace, self.ledger)

    def write_ledger(
        self, df: DataFrame, *tags: str, accounts: DataFrame | None = None
    ) -> None:
        """Overwrite all open ledgers, or only those of `accounts`, and refresh the aggregates."""
        previous_version = self.ledger.version()
        df = df.select(*STORED_COLUMNS)
        if accounts is None:
            self.ledger.replace(df, *tags, self.ledger_tag())
        else:
            self.ledger.upsert(df, *tags, self.ledger_tag(), replacing=accounts)
        self.figures.follow(accounts, previous_version)

    def ledger_tag(self) -> str:
        """Return the tag that marks the stored open ledgers as up to date."""
        versions = [
            self.workspace.store(name).version()
            for name in OVERRIDE_STORES["current_expenses"]
        ]
        return self._entries.then(retired=versions[1:]).tag()

    def is_ledger_in_step(self) -> bool:
        """Return whether the stored open ledgers are up to date, allowing incremental updates."""
        return self.ledger.exists() and self.ledger.holds(self.ledger_tag())

    def open_ledger(self) -> DataFrame:
        """Return the open ledgers with the `STORED_COLUMNS` schema.

        Includes the latest `current_expenses` rows and rows added by jobs, excluding archived or
        wiped rows. Frequencies may be stale if the ledger store is not up to date.
        """
        if self.is_ledger_in_step():
            return self.ledger.read()
        df = self.entered()
        if self.ledger.exists():
            df = df.unionByName(
                self.ledger.read().where(col("origin") != recording.LEDGER)
            )
        return self.without_retired(df)

    def open_rows(self) -> DataFrame:
        """Return `open_ledger` with a `line_id` that orders added rows after input rows.

        If no job has modified the ledgers, returns the raw input rows, without `origin`.
        """
        if any(
            self.workspace.store(name).exists()
            for name in OVERRIDE_STORES["current_expenses"]
        ):
            return _with_line_id(self.open_ledger())
        return self.workspace.table("current_expenses")

    def entered(self) -> DataFrame:
        """Return `current_expenses` with the `STORED_COLUMNS` schema."""
        return recording.to_stored_rows(
            self.workspace.table("current_expenses")
        ).select(*STORED_COLUMNS)

    def without_retired(
        self, df: DataFrame, accounts: DataFrame | None = None
    ) -> DataFrame:
        """Filter out rows that have already been archived or wiped."""
        exclusion_dfs = []
        if self.archive.exists():
            exclusion_dfs.append(self._archived(accounts))
        if self.wiped_rows.exists():
            exclusion_dfs.append(self.wiped_rows.read(accounts))
        return reduce(
            lambda left, right: left.join(right, list(ROW_KEY), "anti"),
            exclusion_dfs,
            df,
        )

    def past_archived_examples(self, wipes_df: DataFrame) -> DataFrame:
        """Add ID offsets to wipes so new starter rows follow each account's archived ones.

        Otherwise a second load would reuse the keys of the first and be treated as archived.
        """
        if not self.archive.exists():
            return wipes_df
        min_line_id = (
            self.workspace.table("starter_expenses").agg(F.min("line_id")).first()[0]
            or 0
        )
        starter_df = self._archived(wipes_df).where(col("origin") == recording.STARTER)
        offsets_df = aggregate_by_account(
            starter_df, id_shift=F.max("origin_id") + 1 - min_line_id
        )
        return recording.with_id_shifts(wipes_df, offsets_df)

    def enlarged_history(self, to_archive_df: DataFrame) -> DataFrame:
        """Build the full contents of `archived_history` with `to_archive_df` appended."""
        archived_df = to_archive_df
        if self.archive.exists():
            existing_df = self._archived().select(*STORED_COLUMNS)
            corrected_df = self.entered().join(existing_df, list(ROW_KEY), "semi")
            archived_df = archived_df.unionByName(
                upsert_rows(existing_df, corrected_df, ROW_KEY)
            )
        df = cleaning.union_ledgers(
            self.workspace.table("history_expenses"), _with_line_id(archived_df)
        )
        ledgers = Ledgers.of(df).stored(oversized_only=True)
        return cleaning.conform_and_recount(ledgers).rows.select(
            "source", "line_id", *STORED_COLUMNS
        )

    def enlarged_accounts(
        self, to_archive_df: DataFrame, accounts: DataFrame
    ) -> DataFrame:
        """Build `enlarged_history` for the affected `accounts`. Requires an up-to-date archive."""
        new_df = _with_line_id(to_archive_df).withColumn("source", lit(CURRENT))
        return cleaning.recompute_frequencies(
            Ledgers.of(self.archive.read(accounts).unionByName(new_df))
        ).rows

    @cached_property
    def _entries(self) -> Stage:
        return self.workspace.stage("current_expenses")

    def _archived(self, accounts: DataFrame | None = None) -> DataFrame:
        df = self.archive.read(accounts)
        return df.where(col("source") == CURRENT)


def get_row_key(df: DataFrame) -> tuple[str, ...]:
    """Return the key columns for `LedgerCatalog.history` or `LedgerCatalog.open_rows` output."""
    return (*LINE_KEY, "origin", "origin_id") if "origin" in df.columns else LINE_KEY


def upsert_rows(
    df: DataFrame, updates_df: DataFrame, key: tuple[str, ...] = ACCOUNT_KEY
) -> DataFrame:
    """Return `df` with `updates_df` upserted on `key`."""
    return df.join(updates_df, list(key), "anti").unionByName(updates_df)


def read_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history CSV written by `save_history`."""
    return ledger_csv.read_written_csv(spark, folder, HISTORY_CSV).fillna("")


def _with_line_id(stored_df: DataFrame) -> DataFrame:
    origins = lit([recording.LEDGER, recording.STARTER, recording.SUBMISSION])
    range_index = 2 * (array_position(origins, col("origin")) - 1)
    return stored_df.withColumn("line_id", _offset_id("origin_id", range_index))


def _offset_id(id_column: str, range_index: Column) -> Column:
    return coalesce(try_add(id_column, range_index * _LINE_ID_RANGE_SIZE), id_column)
