"""Jobs that audit ledgers against each account's saved model, without fitting new models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, count_distinct, lit

from pennytrail.operators import audit, profiles, scoring, summaries
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans import inputs
from pennytrail.plans.books import LedgerCatalog
from pennytrail.schema import ACCOUNT_KEY, FEATURES, LINE_KEY, NO_CLUSTER
from pennytrail.sources.scratch import materialize

__all__ = [
    "assignment_zscore",
    "centroid_drift",
    "cluster_category_counts",
    "cluster_names",
    "dominant_category",
    "feature_trace",
    "first_per_name",
    "latest_transaction",
    "model_rule_agreement",
    "nearest_centroid",
    "two_way_summary",
]


def nearest_centroid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each historical expense to the nearest cluster of its account's saved model."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return _assign_history(catalog).rows.select(
        *LINE_KEY, "cluster", "distance", "model_category"
    )


def assignment_zscore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the z-score of each row's assigned distance among its distances to all centroids."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    scored_df = audit.with_zscore(_assign_history(catalog).rows)
    return scored_df.select(*LINE_KEY, "cluster", "distance", "zscore")


def feature_trace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each historical expense's feature values with those of its centroid."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return audit.feature_trace(_assign_history(catalog).rows, LINE_KEY).select(
        "line_id",
        "feature_no",
        *ACCOUNT_KEY,
        "cluster",
        "feature",
        "row_value",
        "centroid_value",
    )


def centroid_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure each saved centroid's drift from the mean of its expenses to detect stale models."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return profiles.centroid_drift(
        _assign_history(catalog), inputs.saved_models(catalog)
    )


def two_way_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum spend in each account's micro (lowest mean amount) and primary (highest) clusters."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return profiles.two_way_summary(_assign_history(catalog))


def cluster_category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate each account's clusters and categories; unassigned rows are cluster -1."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    assigned = _assign_classified_history(catalog).with_columns(
        cluster=coalesce("cluster", lit(NO_CLUSTER))
    )
    return summaries.category_counts(assigned, ["cluster"])


def dominant_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Relabel each cluster with its most frequent category, flagging changes to the saved label."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    assigned = _assign_classified_history(catalog)
    return (
        profiles.dominant_categories(assigned, carry=["model_category"])
        .withColumn("label_changed", col("category") != col("model_category"))
        .drop("model_category")
    )


def cluster_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Name each saved cluster after its role, its most frequent category or its ID."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    centroids_df = profiles.saved_centroids(inputs.saved_models(catalog))
    return profiles.cluster_names(_assign_classified_history(catalog), centroids_df)


def model_rule_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare saved model labels with rule-based categories over the full history."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    label_pairs_df = (
        _assign_classified_history(catalog)
        .rows.groupBy(col("category").alias("rule_category"), "model_category")
        .agg(
            count("model_category").alias("n_rows"),
            count_distinct("account_id").alias("n_accounts"),
            coalesce(F.sum("amount"), lit(0.0)).alias("spend"),
        )
        .where(col("n_rows") > 0)
    )
    label_pairs_df = materialize(label_pairs_df, "label-pairs")
    # Small enough to broadcast: one row for each of the four categories.
    totals_df = label_pairs_df.groupBy("rule_category").agg(
        F.sum("n_rows").alias("_category_rows")
    )
    return (
        label_pairs_df.join(broadcast(totals_df), "rule_category")
        .withColumn("row_share", col("n_rows") / col("_category_rows"))
        .drop("_category_rows")
    )


def latest_transaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit each account's most recently entered expense against its saved model."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return audit.get_latest_entries(_assign_combined_ledgers(catalog)).select(
        *ACCOUNT_KEY,
        *audit.POSITION_COLUMNS,
        "expense_name",
        *FEATURES,
        *audit.AUDIT_COLUMNS,
    )


def first_per_name(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Audit the first entry per account and expense name, optionally filtered to `names`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    return audit.get_first_entries_by_name(
        _assign_combined_ledgers(catalog), names
    ).select(
        *ACCOUNT_KEY,
        "expense_name",
        *audit.POSITION_COLUMNS,
        *FEATURES,
        *audit.AUDIT_COLUMNS,
    )


def _assign_history(catalog: LedgerCatalog) -> Ledgers:
    ledgers = inputs.history_features(catalog)
    return scoring.assign_to_models(ledgers, inputs.saved_models(catalog))


def _assign_classified_history(catalog: LedgerCatalog) -> Ledgers:
    ledgers = inputs.classified_history(catalog)
    return scoring.assign_to_models(ledgers, inputs.saved_models(catalog))


def _assign_combined_ledgers(catalog: LedgerCatalog) -> Ledgers:
    ledgers = inputs.classified_ledgers(catalog)
    return scoring.assign_to_models(ledgers, inputs.saved_models(catalog))
