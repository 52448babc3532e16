"""End-to-end pipelines that chain several jobs through a shared output directory.

Every step persists its result, so a restart resumes after the last completed step, and later runs
pick up newly added input data. Each pipeline returns one row per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from pennytrail.functions.relational import aggregate_by_account, combine_account_tables
from pennytrail.operators import recording, scoring
from pennytrail.plans import ingest, ledgers, models, upkeep
from pennytrail.plans.analyses import ANALYSIS_INPUTS, Analysis, analyze_open_ledgers
from pennytrail.plans.books import LedgerCatalog
from pennytrail.schema import ACCOUNT_KEY, CURRENT, DEFAULT_BUDGET, SPEND_COLUMNS
from pennytrail.sources import ledger_csv
from pennytrail.sources.tables import check_tables

__all__ = ["analyze_uploaded_ledgers", "close_month", "run_end_to_end"]

_MESSAGES = ("expense_submissions", "score_requests")


def run_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record expenses and analyze them with the history; train models and score the requests."""
    check_tables(spark, data_dir, (*ANALYSIS_INPUTS, *_MESSAGES))
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace

    def record_and_analyze() -> DataFrame:
        upkeep.record_expenses(spark, data_dir, workspace.output_dir)
        return analyze_open_ledgers(catalog).publish_findings()["totals"]

    # Training reads only the history, which recording does not modify, so they run concurrently.
    totals, (models_df, scores) = workspace.together(
        record_and_analyze, lambda: _train_and_score(catalog)
    )
    is_scored = col("status") == scoring.SCORED
    summary = combine_account_tables(
        aggregate_by_account(
            catalog.ledger.read(),
            n_recorded=_count_submissions(),
            n_expenses=count("*"),
        ),
        aggregate_by_account(
            workspace.store("rejected_submissions").read(), n_rejected=count("*")
        ),
        totals.select(
            *ACCOUNT_KEY, lit(True).alias("analyzed"), *SPEND_COLUMNS, "micro_pct"
        ),
        models_df.select(*ACCOUNT_KEY, "trained", "best_k"),
        aggregate_by_account(
            scores, n_scored=count_if(is_scored), n_refused=count_if(~is_scored)
        ),
    )
    count_defaults = dict.fromkeys(
        ("n_recorded", "n_rejected", "n_expenses", "n_scored", "n_refused"), 0
    )
    return summary.fillna(
        {**count_defaults, "analyzed": False, "trained": False}
    ).select(
        *ACCOUNT_KEY,
        "n_recorded",
        "n_rejected",
        "n_expenses",
        "analyzed",
        *SPEND_COLUMNS,
        "micro_pct",
        "trained",
        "best_k",
        "n_scored",
        "n_refused",
    )


def close_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-04-01",
) -> DataFrame:
    """Run the month-end close.

    Applies budget changes, records expenses and archives rows before `cutoff`, then retrains
    models, scores requests, and summarizes and exports the ledgers.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace
    job_args = spark, data_dir, workspace.output_dir
    budgets, _ = workspace.together(
        lambda: upkeep.apply_budget_changes(*job_args),
        lambda: upkeep.record_expenses(*job_args),
    )
    upkeep.archive_closed_months(*job_args, cutoff)
    (models_df, scores), exported = workspace.together(
        lambda: _train_and_score(catalog), lambda: upkeep.export_ledger_csv(*job_args)
    )
    archived = catalog.archive.read().where(col("source") == CURRENT)
    entries = archived.unionByName(catalog.ledger.read(), allowMissingColumns=True)
    scored_cluster = when(col("status") == scoring.SCORED, col("cluster")).alias(
        "cluster"
    )
    cluster_counts = scores.groupBy(*ACCOUNT_KEY, scored_cluster).agg(
        count(scored_cluster).alias("n")
    )
    has_cluster = isnotnull("cluster")
    summary = combine_account_tables(
        workspace.table("account_commands").select(*ACCOUNT_KEY).distinct(),
        workspace.table("expense_submissions").select(*ACCOUNT_KEY).distinct(),
        budgets.select(*ACCOUNT_KEY, "budget"),
        aggregate_by_account(
            entries, n_recorded=_count_submissions(), n_archived=count("source")
        ),
        models_df.withColumnRenamed("budget", "model_budget").drop(*SPEND_COLUMNS),
        aggregate_by_account(
            cluster_counts,
            n_scored=F.sum("n"),
            _scored=map_from_entries(
                collect_list(when(has_cluster, struct("cluster", "n")))
            ),
        ),
        ledgers.ledger_summary(*job_args),
        aggregate_by_account(exported, n_exported=count("*")),
    )
    count_cols = (
        "n_recorded",
        "n_archived",
        "n_rows",
        "n_scored",
        "n_expenses",
        "n_exported",
    )
    defaults = {**dict.fromkeys(count_cols, 0), "total_spend": 0, "trained": False}
    array_cols = {
        name: coalesce(name, array()) for name in ("centroids", "cluster_categories")
    }

    def get_scored_count(_: Column, cluster: Column) -> Column:
        return coalesce(try_element_at("_scored", cluster), lit(0))

    return (
        summary.fillna({**defaults, "budget": DEFAULT_BUDGET})
        .withColumns(array_cols)
        .select(
            *ACCOUNT_KEY,
            "budget",
            "n_recorded",
            "n_archived",
            "trained",
            "n_rows",
            "model_budget",
            "micro_pct",
            *array_cols,
            "n_scored",
            transform("centroids", get_scored_count).alias("scored_by_cluster"),
            "n_expenses",
            "total_spend",
            "n_exported",
        )
    )


def analyze_uploaded_ledgers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the uploads and analyze each account's latest upload with its stored history.

    Writes the same outputs as `analyze_with_history`, under `upload_analysis/`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    workspace = catalog.workspace

    def save_history_if_stale() -> None:
        if not catalog.is_in_step(workspace.store("history"), "history_expenses"):
            upkeep.save_history(spark, data_dir, workspace.output_dir)

    imported, _ = workspace.together(
        lambda: ingest.import_uploads(workspace), save_history_if_stale
    )
    latest_file_id = F.max(struct("uploaded_at", "file_id"))["file_id"]
    latest_df = aggregate_by_account(
        imported.where(isnull("record_no")), file_id=latest_file_id
    )
    latest_df = imported.join(latest_df.select("file_id"), "file_id", "semi")
    version = workspace.store("imported_ledgers").version()
    stage = catalog.stage("history_expenses", "accounts", imported=version).under(
        "upload_analysis"
    )
    result = Analysis.run(
        catalog, stage, ingest.select_imported_rows(latest_df), ledger_csv.RECORD_KEY
    )
    totals = result.publish_findings()["totals"]
    n_malformed = count("problem")
    file_stats = aggregate_by_account(
        latest_df,
        file_id=F.max("file_id"),
        n_expenses=count("record_no") - n_malformed,
        n_malformed=n_malformed,
    )
    best_fits = result.segmentation.best().select(
        *ACCOUNT_KEY, "k", "silhouette", "centroids"
    )
    status = when(col("n_expenses") == 0, "empty").when(isnull("k"), "too_little_data")
    return combine_account_tables(
        file_stats, totals.drop("n_expenses"), best_fits
    ).select(
        *file_stats.columns,
        status.otherwise("analyzed").alias("status"),
        *SPEND_COLUMNS,
        "micro_pct",
        col("k").alias("best_k"),
        "silhouette",
        "centroids",
    )


def _train_and_score(catalog: LedgerCatalog) -> tuple[DataFrame, DataFrame]:
    models_df = models.load_or_train_models(catalog)
    stage = catalog.stage(*models.TRAINING_INPUTS, "score_requests")
    return models_df, models.publish_scores(stage, models_df)


def _count_submissions() -> Column:
    return count_if(col("origin") == recording.SUBMISSION)
