"""Aggregate tables kept in sync with the stored open ledgers, whichever job modifies them.

Each table is tagged with the ledger version it reflects. A write to a subset of accounts
recomputes only their aggregates. Tables that are further behind, such as after an interrupted job,
are fully rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pennytrail.operators import cleaning, recording, summaries
from pennytrail.operators.ledgers import materialize_account_ids
from pennytrail.plans.workspace import Workspace
from pennytrail.schema import ACCOUNT_KEY
from pennytrail.sources.scratch import materialize, scratch_scope
from pennytrail.sources.store import Store


class LiveAggregates:
    """Per-account `totals`, and `counts` by name and month, maintained once a job calls `keep`."""

    def __init__(self, workspace: Workspace, ledger: Store) -> None:
        self.workspace, self.ledger = workspace, ledger
        self.totals = workspace.store("ledger_summaries", ACCOUNT_KEY)
        self.counts = workspace.store("monthly_frequencies", ACCOUNT_KEY)

    def keep(self, *stores: Store) -> None:
        """Initialize the given aggregate stores, or refresh them if stale."""
        self._refresh(stores, None, None)

    def follow(
        self, changed_df: DataFrame | None = None, since_version: int | None = None
    ) -> None:
        """Refresh existing aggregates; `changed_df` lists the accounts changed after `since_version`."""
        existing_stores = [
            store for store in (self.totals, self.counts) if store.exists()
        ]
        self._refresh(existing_stores, changed_df, since_version)

    def announce(self, *dfs: DataFrame) -> None:
        """Insert a row of zeros into `totals` for each account in `dfs` that has no row yet."""
        accounts_df = dfs[0].select(*ACCOUNT_KEY)
        for df in dfs[1:]:
            accounts_df = accounts_df.union(df.select(*ACCOUNT_KEY))
        with scratch_scope(self.workspace.spark):
            accounts_df = materialize_account_ids(accounts_df)
            missing_df = accounts_df.join(
                self.totals.read(accounts_df), list(ACCOUNT_KEY), "anti"
            )
            missing_df = materialize(missing_df, "accounts")
            if not missing_df.isEmpty():
                null_amount = lit(None).cast("double")
                self.totals.upsert(
                    summaries.ledger_totals(
                        missing_df.withColumn("amount", null_amount)
                    )
                )

    def _refresh(
        self,
        stores: list[Store],
        changed_df: DataFrame | None,
        since_version: int | None,
    ) -> None:
        tag = f"ledger.v{self.ledger.version()}"

        def refresh_store(store: Store) -> None:
            if changed_df is not None and store.holds(f"ledger.v{since_version}"):
                store.upsert(self._derive(store, changed_df), tag, replacing=changed_df)
            else:
                store.replace(self._derive(store, None), tag)

        stale_stores = (store for store in stores if not store.holds(tag))
        self.workspace.together(
            *(lambda store=store: refresh_store(store) for store in stale_stores)
        )

    def _derive(self, store: Store, accounts_df: DataFrame | None) -> DataFrame:
        df = self.ledger.read(accounts_df)
        if store is self.counts:
            return cleaning.monthly_counts(
                df, n_new=col("origin") == recording.SUBMISSION
            )
        known_accounts_df = (
            store.read() if accounts_df is None and store.exists() else accounts_df
        )
        if known_accounts_df is not None:
            df = df.unionByName(
                known_accounts_df.select(*ACCOUNT_KEY), allowMissingColumns=True
            )
        return summaries.ledger_totals(df)
