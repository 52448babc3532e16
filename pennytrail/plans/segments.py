"""Jobs that cluster expenses. Accounts with insufficient data are reported and never fail a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    explode,
    get,
    isnotnull,
    lit,
    when,
)

from pennytrail.functions.vectors import is_complete
from pennytrail.operators import cleaning, features, profiles, scoring
from pennytrail.operators.clustering import (
    AUTO_K,
    KMeans,
    refine_centroids,
    silhouette_by_label,
    with_chosen_k,
)
from pennytrail.operators.clustering.kmeans import ALL_ALIKE, EMPTY_K_RANGE
from pennytrail.operators.ledgers import Ledgers
from pennytrail.plans import ingest, inputs
from pennytrail.plans.books import LedgerCatalog
from pennytrail.plans.workspace import Stage, Workspace
from pennytrail.schema import (
    ACCOUNT_KEY,
    BASIC_FEATURES,
    CATEGORIES,
    FEATURES,
    LINE_KEY,
)
from pennytrail.sources.scratch import distil, materialize, scratch_scope
from pennytrail.sources.tables import read_uploads

__all__ = [
    "approx_pooled_silhouette",
    "auto_segment",
    "basic_segmentation",
    "cluster_silhouette",
    "kmeans_auto_k",
    "kmeans_chosen_features",
    "kmeans_pooled",
    "refine_saved_centroids",
    "segment_ledger_files",
    "select_k",
]

HISTORY_INPUTS = ("history_expenses", "accounts")


def basic_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each account's history with k=2 on unscaled features.

    Flags the cheaper cluster as micro-spending. Writes `centroids`, `totals` and `unfitted` under
    `basic_segmentation/`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    rows = inputs.history_features(catalog).select("line_id", "budget", *BASIC_FEATURES)
    segmentation, clustered = KMeans(BASIC_FEATURES, k=2, standardize=False).cluster(
        rows
    )
    outputs = _get_stage(catalog, "basic_segmentation").publish_all(
        centroids=segmentation.centroid_table,
        totals=lambda: profiles.two_way_summary(clustered),
        unfitted=segmentation.unfitted,
    )
    return clustered.lookup(
        outputs["totals"].select(*ACCOUNT_KEY, "micro_cluster")
    ).rows.select(
        *LINE_KEY,
        isnotnull("k").alias("fitted"),
        "cluster",
        (col("cluster") == col("micro_cluster")).alias("is_micro"),
    )


def auto_segment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kmeans: KMeans = AUTO_K,
) -> DataFrame:
    """Segment each account's history on standardized features, choosing k by silhouette score.

    Writes `centroids`, `scores` and `unfitted` under `auto_segment/`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    segmentation, clustered = kmeans.cluster(_load_features(catalog))
    _get_stage(catalog, "auto_segment", kmeans).publish_all(
        centroids=segmentation.centroid_table,
        scores=segmentation.scores,
        unfitted=segmentation.unfitted,
    )
    return clustered.rows.select(
        *LINE_KEY,
        isnotnull("k").alias("fitted"),
        "cluster",
        col("k").alias("best_k"),
        "silhouette",
    )


def select_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    kmeans: KMeans = AUTO_K,
) -> DataFrame:
    """Fit and score each candidate k per account on standardized features, and flag the best.

    Writes `unfitted` under `select_k/`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    segmentation = kmeans.fit(inputs.history_features(catalog))
    stage = _get_stage(catalog, "select_k", kmeans)
    stage.publish("unfitted", segmentation.unfitted)
    return segmentation.standardized_candidates().select(
        *ACCOUNT_KEY, "k", "n_rows", "centroids", "inertia", "silhouette", "is_best"
    )


def segment_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_min: int = 2,
    k_max: int = 5,
) -> DataFrame:
    """Segment each uploaded file on the basic features, or report why it cannot be segmented.

    Writes this result as `files`, and every well-formed record with its cluster as `records`, under
    `file_segments/`.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    file_key = list(ingest.FILE_KEY)
    uploads = read_uploads(spark, data_dir)
    files = ingest.with_feature_headers(uploads)
    status = (
        when(col("is_refused"), "missing_column")
        .when(isnotnull("k"), "fitted")
        .when(col("message") == EMPTY_K_RANGE, "empty_k_range")
        .when(col("message") == ALL_ALIKE, "no_valid_k")
        .otherwise("too_few_rows")
    )
    with scratch_scope(spark):
        records = Ledgers.of(
            materialize(ingest.parse_upload_features(uploads), "records"), file_key
        )
        segmentation, clustered = KMeans(k=range(k_min, k_max + 1)).cluster(records)
        clustered = clustered.select("record_no", *BASIC_FEATURES, "cluster")
        file_summary = files.select(*file_key, "is_refused").join(
            segmentation.best(), file_key, "left"
        )
        file_summary = file_summary.select(
            *file_key,
            status.alias("status"),
            coalesce("n_rows", lit(0)).alias("n_rows"),
            col("k").alias("best_k"),
            *(coalesce(name, array()).alias(name) for name in ("scores", "centroids")),
        )
        return workspace.together(
            lambda: workspace.store("file_segments/files").replace(file_summary),
            lambda: workspace.store("file_segments/records").replace(clustered.rows),
        )[0]


def kmeans_auto_k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster each account on the unscaled basic features, with k from `select_k`."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    rows = with_chosen_k(_load_features(catalog).stored())
    _, clustered = KMeans(BASIC_FEATURES, "chosen_k", standardize=False).cluster(rows)
    return clustered.rows.select(
        *LINE_KEY, isnotnull("k").alias("fitted"), "k", "cluster"
    )


def kmeans_chosen_features(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("amount", "frequency"),
    k: int = 3,
    standardize: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster each account's prepared history on `columns`, and include each row's centroid."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    kmeans = KMeans(tuple(columns), k, standardize)
    rows = cleaning.add_basic_features(inputs.history(catalog))
    if raw_columns := [name for name in columns if name not in BASIC_FEATURES]:
        rows = rows.transform(features.coerce_features, raw_columns)
    _, clustered = kmeans.cluster(rows.select("line_id", *columns))
    return clustered.rows.select(
        *LINE_KEY,
        isnotnull("k").alias("fitted"),
        "cluster",
        *(
            get("centroid", i).alias(f"centroid_{name}")
            for i, name in enumerate(columns)
        ),
    )


def kmeans_pooled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Segment all accounts' expenses together into shared spending profiles.

    Writes `centroids` under `kmeans_pooled/`.
    """
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    kmeans = KMeans(k=k)
    rows = inputs.history_features(catalog).pooled(*LINE_KEY, *FEATURES)
    segmentation = kmeans.fit(rows)
    stage = _get_stage(catalog, "kmeans_pooled", kmeans)
    stage.publish("centroids", segmentation.centroid_table)
    has_all_features = is_complete(FEATURES).alias("complete")
    return segmentation.assign(rows).rows.select(*LINE_KEY, has_all_features, "cluster")


def refine_saved_centroids(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 20,
    output_dir: str | None = None,
) -> DataFrame:
    """Refine each saved model's centroids on its account's history, preserving cluster labels."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)

    def refine() -> DataFrame:
        models = materialize(
            scoring.select_scoring_fields(inputs.saved_models(catalog)), "models"
        )
        assigned = scoring.assign_to_models(inputs.history_features(catalog), models)
        return refine_centroids(assigned, models, iterations)

    return distil(spark, "refined", refine)


def cluster_silhouette(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the silhouette score of each account's saved clusters on its history."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    assigned = scoring.assign_to_models(
        inputs.history_features(catalog), inputs.saved_models(catalog)
    )
    rows = assigned.select("cluster", *FEATURES).stored(oversized_only=True)
    return (
        silhouette_by_label(rows, col("cluster"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").cast("int").alias("n_clusters"),
            (F.sum("score_sum") / F.sum("n_rows")).alias("silhouette"),
        )
    )


def approx_pooled_silhouette(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the silhouette score across all accounts, per category and overall (`all`)."""
    catalog = LedgerCatalog.at(spark, data_dir, output_dir)
    rows = inputs.classified_history(catalog).pooled("category", *FEATURES)
    categories = lit(list(CATEGORIES))
    groups = explode(array(element_at(categories, col("label")), lit("all")))
    return (
        silhouette_by_label(rows, array_position(categories, col("category")))
        .withColumn("category", groups)
        .groupBy("category")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("score_sum") / F.sum("n_rows")).alias("silhouette"),
        )
    )


def _load_features(catalog: LedgerCatalog) -> Ledgers:
    return inputs.history_features(catalog).select("line_id", *FEATURES)


def _get_stage(catalog: LedgerCatalog, job: str, kmeans: KMeans | None = None) -> Stage:
    return catalog.stage(*HISTORY_INPUTS, kmeans=kmeans).under(job)
