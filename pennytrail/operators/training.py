"""Model training: cluster expenses, label clusters by most frequent category, and summarize."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from pennytrail.functions.money import spend_aggregates
from pennytrail.operators import cleaning, features, patterns
from pennytrail.operators.clustering import AUTO_K, KMeans, Segmentation
from pennytrail.operators.ledgers import Ledgers
from pennytrail.operators.summaries import with_micro_pct
from pennytrail.schema import (
    CATEGORIES,
    DEFAULT_BUDGET,
    FEATURES,
    NO_CLUSTER,
    SPEND_COLUMNS,
)
from pennytrail.sources.model_json import model_json

TRAINED = "Training succeeded."
NO_HISTORY = "There is no history to train on."


def train(
    history: Ledgers,
    budget: features.Budget = DEFAULT_BUDGET,
    expected: DataFrame | None = None,
    kmeans: KMeans = AUTO_K,
) -> DataFrame:
    """Train one model per ledger of raw rows, and return the keys with `model_json`.

    Ledgers with insufficient data get an untrained model with an explanatory message, as do
    keys in `expected` (a table of distinct keys) that have no history.
    """
    rows = _classify_history(history, budget).select("budget", "category", *FEATURES)
    models = _build_model_fields(*kmeans.cluster(rows))
    if expected is not None:
        models = models.join(expected.select(*history.keys), list(history.keys), "full")
    return _serialize_models(models, history.keys)


@dataclass(frozen=True)
class PooledTraining:
    """A segmentation shared by all accounts, with its materialized training `rows`."""

    segmentation: Segmentation
    rows: Ledgers

    @classmethod
    def run(
        cls,
        history: Ledgers,
        budget: features.Budget = DEFAULT_BUDGET,
        kmeans: KMeans = AUTO_K,
    ) -> PooledTraining:
        """Fit on the raw history. Frequencies, budgets and categories are computed per account."""
        rows = _classify_history(history, budget).pooled("category", *FEATURES)
        return cls(kmeans.fit(rows).without_short_fits(), rows)

    def clusters(self) -> DataFrame:
        """Return the centroid, `n_rows` and `category` per k and cluster, with k's silhouette."""
        rows_per_fit = self.rows.lookup(self.segmentation.table).select(
            "*", inline("fits")
        )
        cluster_counts = _tallies(
            rows_per_fit.transform(self.segmentation.with_cluster), ["k"]
        ).rows
        return (
            self.segmentation.candidates()
            .select("*", posexplode("centroids").alias("cluster", "mean"))
            .drop("n_rows")
            .join(cluster_counts, ["k", "cluster"])
            .select(
                "k",
                "cluster",
                *self.segmentation.feature_columns(col("mean")),
                "n_rows",
                _commonest(col("by_category")).alias("category"),
                "silhouette",
                "is_best",
            )
        )

    def model(self) -> DataFrame:
        """Return the best fit as a single `model_json` row with a null budget."""
        rows = self.segmentation.assign(self.rows).with_columns(
            budget=lit(None).cast("double")
        )
        return _serialize_models(_build_model_fields(self.segmentation, rows), keys=())


def _classify_history(history: Ledgers, budget: features.Budget) -> Ledgers:
    rows = features.build_from_conformed(history.transform(cleaning.conform), budget)
    # Classification materializes oversized ledgers, so prune unused columns first.
    return patterns.classify(rows.select("budget", *FEATURES))


def _tallies(clustered: Ledgers, within: Sequence[str], *extra_aggs: Column) -> Ledgers:
    """Compute `n_rows`, `by_category` counts and `extra_aggs` per cluster.

    Unassigned rows are grouped under `NO_CLUSTER`.
    """
    by_category = array(*(count_if(col("category") == name) for name in CATEGORIES))
    return clustered.with_columns(
        cluster=coalesce("cluster", lit(NO_CLUSTER))
    ).aggregate(
        [*within, "cluster"],
        count("*").alias("n_rows"),
        by_category.alias("by_category"),
        *extra_aggs,
    )


def _commonest(category_counts: Column) -> Column:
    """Return the category with the highest count, breaking ties alphabetically."""
    position = array_position(category_counts, array_max(category_counts))
    return element_at(lit(list(CATEGORIES)), position.cast("int"))


def _category_counts() -> Column:
    """Return an array of the non-zero category counts, sorted by descending count."""

    def build_entry(category: Column, n: Column) -> Column:
        return struct((-n).alias("_order"), category.alias("category"), n.alias("n"))

    sorted_counts = sort_array(
        zip_with(lit(list(CATEGORIES)), "by_category", build_entry)
    )
    nonzero_counts = F.filter(sorted_counts, lambda entry: entry["n"] > 0)
    return transform(nonzero_counts, lambda entry: entry.dropFields("_order"))


def _build_model_fields(segmentation: Segmentation, clustered: Ledgers) -> DataFrame:
    """Build each ledger's model fields from its best fit and per-cluster aggregates."""
    label = struct("cluster", _commonest(col("by_category")).alias("category"))
    labels = sort_array(collect_list(when(col("cluster") != NO_CLUSTER, label)))
    by_category = (F.sum(col("by_category")[index]) for index in range(len(CATEGORIES)))
    ledgers = _tallies(
        clustered, [], F.max("budget").alias("budget"), *spend_aggregates()
    ).aggregate(
        [],
        F.sum("n_rows").alias("all_rows"),
        F.max("budget").alias("budget"),
        array(*by_category).alias("by_category"),
        labels["category"].alias("cluster_categories"),
        *(F.sum(name).alias(name) for name in SPEND_COLUMNS),
    )
    fits = (
        Ledgers.scattered(ledgers.rows, ledgers.keys).lookup(segmentation.best()).rows
    )
    is_trained = isnotnull("k")
    return with_micro_pct(fits).withColumns(
        {
            "n_rows": col("all_rows"),
            "best_k": col("k"),
            "trained_at": lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S")),
            "features": lit(list(segmentation.features)),
            "category_counts": when(is_trained, _category_counts()),
            "message": when(is_trained, TRAINED).otherwise(col("message")),
            **{
                name: when(is_trained, col(name))
                for name in (*SPEND_COLUMNS, "micro_pct")
            },
        }
    )


def _serialize_models(models: DataFrame, keys: Sequence[str]) -> DataFrame:
    array_columns = (
        "features",
        "scores",
        "centroids",
        "cluster_categories",
        "category_counts",
    )
    return models.withColumns(
        {
            "trained": isnotnull("best_k"),
            "n_rows": coalesce("n_rows", lit(0)),
            "message": coalesce("message", lit(NO_HISTORY)),
            **{name: coalesce(name, array()) for name in array_columns},
        }
    ).select(*keys, model_json())
