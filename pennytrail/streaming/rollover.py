"""Record expenses across a month-end close, keeping aggregates in sync with the stored ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pennytrail.operators import recording
from pennytrail.plans import upkeep
from pennytrail.schema import ACCOUNT_KEY
from pennytrail.sources.scratch import materialize
from pennytrail.streaming.runner import run_stream, open_stream_catalog

__all__ = ["stream_month_rollover"]


def stream_month_rollover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    cutoff: str = "2025-04-01",
) -> DataFrame:
    """Record expenses and close the months before `cutoff`, keeping totals and counts up to date.

    Records the expenses received before the cutoff, runs `archive_closed_months` once, then resumes
    recording. Expenses received later stay in the open ledger regardless of transaction date. An
    expense for a closed month that was received before the cutoff but delivered after the close is
    archived on arrival, so the result does not depend on batch boundaries.

    Returns each account's totals under the month `all`, and its purchase counts by name and month.
    """
    catalog = open_stream_catalog(spark, data_dir, output_dir)
    workspace = catalog.workspace
    aggregates = catalog.figures
    close_log = workspace.store("closed_months")
    submissions = workspace.stream("expense_submissions")
    cutoff_date = lit(cutoff).cast("date")
    is_on_time = col("received_at") < cutoff_date

    def record_batch(batch: DataFrame, tag: str) -> None:
        upkeep.record(catalog, batch, tag)
        aggregates.announce(batch)

    def record_batch_after_close(batch: DataFrame, tag: str) -> None:
        record_batch(batch, tag)
        delayed = recording.select_accepted(
            recording.validate_and_deduplicate(batch.where(is_on_time))
        )
        delayed = materialize(delayed.select(*recording.ROW_KEY), "late")
        upkeep.archive(catalog, upkeep.is_dated_before(cutoff), among=delayed)

    upkeep.sync_ledger_and_archive(catalog)
    aggregates.keep(aggregates.totals, aggregates.counts)
    aggregates.announce(
        *map(workspace.table, ("accounts", "current_expenses", "history_expenses"))
    )
    if (
        not close_log.exists()
        or close_log.read().where(col("cutoff") == cutoff_date).isEmpty()
    ):
        run_stream(
            workspace, f"before-{cutoff}", submissions.where(is_on_time), record_batch
        )
        upkeep.archive_closed_months(spark, data_dir, workspace.output_dir, cutoff)
        close_log.append(spark.range(1).select(cutoff_date.alias("cutoff")))
    run_stream(workspace, "rollover", submissions, record_batch_after_close, interval)

    total_labels = lit("").alias("expense_name"), lit("all").alias("txn_month")
    metric_columns = "n_expenses", "total_spend", "mean_spend"
    totals = aggregates.totals.read().select(
        *ACCOUNT_KEY, *total_labels, *metric_columns
    )
    month = col("txn_month").cast("string").substr(1, 7).alias("txn_month")
    counts = aggregates.counts.read().withColumnRenamed("frequency", "n_expenses")
    counts = counts.select(*ACCOUNT_KEY, "expense_name", month, "n_expenses")
    return totals.unionByName(counts, allowMissingColumns=True)
