"""Retention job that purges superseded data and reports on the remaining files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pennytrail.functions.relational import aggregate_by_account, combine_account_tables
from pennytrail.plans import upkeep
from pennytrail.plans.books import LedgerCatalog
from pennytrail.schema import ACCOUNT_KEY, CURRENT
from pennytrail.sources.scratch import materialize
from pennytrail.sources.store import Store

__all__ = ["purge_replaced_data"]

logger = logging.getLogger(__name__)


def purge_replaced_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-03-01",
) -> DataFrame:
    """Apply budget changes and resets, archive closed months, then purge the superseded data.

    Deletes the superseded directories and incomplete writes that this process created, in any job,
    from every store in `output_dir`. Those from earlier processes are never deleted; they are
    logged for the directory's owner and listed by `Workspace.superseded`.

    Returns, per account, the number of input rows discarded by resets (`n_discarded`) and of
    archived rows, along with the counts, sums and budget read from all remaining files, including
    superseded ones.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    job_args = spark, data_dir, workspace.output_dir

    def update_ledgers() -> None:
        upkeep.sync_ledger_and_archive(catalog)
        upkeep.replace_ledger(*job_args)
        upkeep.archive_closed_months(*job_args, cutoff)

    budgets, _ = workspace.together(
        lambda: upkeep.apply_budget_changes(*job_args), update_ledgers
    )
    workspace.purge()
    for path in workspace.superseded():
        logger.warning(
            "%s is superseded, but was left because another process wrote it", path
        )

    row_count = count("*")
    total_spend = F.sum("amount")
    input_tables = ("account_commands", "current_expenses")
    account_stats = combine_account_tables(
        *(
            workspace.table(name).select(*ACCOUNT_KEY).distinct()
            for name in input_tables
        ),
        aggregate_by_account(catalog.wiped_rows.read(), n_discarded=row_count),
        aggregate_by_account(
            catalog.ledger.read_all_files(), n_open=row_count, open_spend=total_spend
        ),
        *_compute_archive_stats(catalog.archive),
        aggregate_by_account(
            workspace.store("budgets").read_all_files(), n_budgets=row_count
        ),
        budgets.select(*ACCOUNT_KEY, "budget"),
    )
    count_columns = ("n_discarded", "n_archived", "n_open", "n_history", "n_budgets")
    metric_columns = [*count_columns, "open_spend", "history_spend"]
    return account_stats.fillna(0, metric_columns).select(
        *ACCOUNT_KEY, *metric_columns, "budget"
    )


def _compute_archive_stats(archive: Store) -> tuple[DataFrame, DataFrame]:
    """Return each account's archived row count in the current history, and totals over all files.

    Unless the purge left superseded files behind, both use the same files and share a single scan.
    """
    current_rows = archive.read()
    all_rows = archive.read_all_files()
    archived_aggs = {"n_archived": count_if(col("source") == CURRENT)}
    total_aggs = {"n_history": count("*"), "history_spend": F.sum("amount")}
    if set(all_rows.inputFiles()) != set(current_rows.inputFiles()):
        return aggregate_by_account(
            current_rows, **archived_aggs
        ), aggregate_by_account(all_rows, **total_aggs)
    stats = materialize(
        aggregate_by_account(all_rows, **archived_aggs, **total_aggs), "figures"
    )
    return stats.drop(*total_aggs), stats.drop(*archived_aggs)
