"""Analyze open ledgers together with their history, and audit the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from pennytrail.operators import analysis, audit, cleaning, summaries
from pennytrail.operators.clustering import AUTO_K, Segmentation
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans.books import LedgerCatalog, get_row_key
from pennytrail.plans.workspace import Stage
from pennytrail.schema import ACCOUNT_KEY, FEATURES, LINE_KEY
from pennytrail.sources.scratch import scratch_scope

__all__ = ["analyze_with_history", "audit_analysis"]

ANALYSIS_INPUTS = ("history_expenses", "current_expenses", "accounts")


@dataclass(frozen=True)
class Analysis:
    """Persisted classification and clustering results for open ledgers and their history.

    `rows` includes `cluster`, `best_k` and `silhouette`. `category` is null unless `analyzed`.
    """

    stage: Stage
    identity: Sequence[str]
    rows: DataFrame
    segmentation: Segmentation

    @classmethod
    def run(
        cls,
        catalog: LedgerCatalog,
        stage: Stage,
        current_df: DataFrame,
        key_columns: Sequence[str],
    ) -> Analysis:
        """Publish `rows` and `fits` for the accounts in `current_df`, unless already published."""
        columns = [
            "source",
            "line_id",
            *key_columns,
            *summaries.REPORT_COLUMNS,
            *FEATURES,
            "budget",
        ]
        columns = [name for name in dict.fromkeys(columns) if name not in ACCOUNT_KEY]
        is_analyzed = isnotnull("k")
        result_columns = {
            "analyzed": is_analyzed,
            "category": when(is_analyzed, col("category")),
        }
        if not stage.has_published("rows", "fits"):
            with scratch_scope(current_df.sparkSession):
                combined_df = cleaning.union_ledgers(catalog.history(), current_df)
                classified = analysis.classify_jointly(
                    combined_df, catalog.budgets(), only_open=True
                )
                models, clustered = AUTO_K.cluster(classified.select(*columns))
                result_df = clustered.rows.withColumns(
                    result_columns
                ).withColumnRenamed("k", "best_k")
                stage.publish("rows", lambda: result_df.drop("centroid"))
                stage.publish("fits", lambda: models.table)
        rows_df, fits_df = (
            stage.workspace.store(name).read() for name in ("rows", "fits")
        )
        return cls(stage, key_columns, rows_df, Segmentation(fits_df, ACCOUNT_KEY))

    def publish_findings(self) -> dict[str, DataFrame]:
        """Publish the `report` and `totals` for the open rows, and the model diagnostics."""
        analyzed = Ledgers.scattered(self.rows.where("analyzed"))
        return self.stage.publish_all(
            report=lambda: summaries.report(
                analysis.open_rows(analyzed).rows, self.identity
            ),
            totals=lambda: analysis.open_totals(analyzed),
            centroids=self.segmentation.centroid_table,
            scores=self.segmentation.scores,
            unfitted=self.segmentation.unfitted,
        )


def analyze_with_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster and classify each account's open ledger together with its history.

    Writes `fits`, `rows`, `report`, `totals`, `centroids`, `scores` and `unfitted` under
    `analysis/`.
    """
    result = analyze_open_ledgers(LedgerCatalog.at(spark, data_dir, output_dir))
    result.publish_findings()
    key_columns = dict.fromkeys(["source", *LINE_KEY, *result.identity])
    result_columns = ("analyzed", "category", "cluster", "best_k", "silhouette")
    return result.rows.select(*key_columns, *FEATURES, *result_columns)


def audit_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: float = 250.0,
) -> DataFrame:
    """Rescore each analyzed row with a different budget, without refitting the models.

    Reuses the results of `analyze_with_history` in `output_dir` if available, and otherwise runs
    the analysis. Writes `rows`, `centroids` and `scores` under `audit/`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    stage = catalog.stage(*ANALYSIS_INPUTS)
    result = analyze_open_ledgers(catalog)
    result_columns = (
        "category",
        "cluster",
        "cluster_name",
        "distance",
        "nearest_cluster",
        "zscore",
    )

    def build_audit_rows() -> DataFrame:
        clustered = Ledgers.of(result.rows.where("analyzed"))
        df = audit.rescore_with_budget(clustered, result.segmentation.best(), budget)
        return df.select(
            "source", *LINE_KEY, "expense_name", "txn_time", *FEATURES, *result_columns
        )

    published = (
        stage.then(budget=budget)
        .under("audit")
        .publish_all(
            rows=build_audit_rows,
            centroids=result.segmentation.centroid_table,
            scores=result.segmentation.scores,
        )
    )
    return published["rows"].select("source", *LINE_KEY, *result_columns)


def analyze_open_ledgers(catalog: LedgerCatalog) -> Analysis:
    """Return the open ledger analysis stored under `analysis/`, running it if needed."""
    current_df = catalog.open_rows()
    stage = catalog.stage(*ANALYSIS_INPUTS).under("analysis")
    return Analysis.run(catalog, stage, current_df, get_row_key(current_df))
