"""Explain cluster assignments at the row level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    get,
    isnotnull,
    max_by,
    min_by,
    mode,
    posexplode,
    struct,
    when,
)

from pennytrail.functions import vectors
from pennytrail.operators import features, patterns
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import FEATURES

POSITION_COLUMNS = ("source", "line_id")
AUDIT_COLUMNS = ("cluster", "cluster_name", "distance", "zscore", "centroid")


def with_zscore(assigned: DataFrame) -> DataFrame:
    """Add `zscore`: the row's `distance` standardized against its `distances` to all centroids."""
    return assigned.withColumn(
        "zscore", vectors.population_zscore("distance", "distances")
    )


def with_cluster_name(ledgers: Ledgers) -> Ledgers:
    """Add `cluster_name`: the cluster's most frequent category, with ties broken alphabetically."""
    return (
        ledgers.annotate(["cluster"], _commonest=mode("category", deterministic=True))
        .with_columns(cluster_name=when(isnotnull("cluster"), col("_commonest")))
        .drop("_commonest")
    )


def feature_trace(assigned: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode each assigned row into one row per model feature, with row and centroid values."""
    pairs = posexplode(arrays_zip("model_features", "vector", "centroid"))
    return assigned.select(
        *id_columns, "cluster", pairs.alias("feature_no", "_pair")
    ).select(
        *id_columns,
        "cluster",
        "feature_no",
        col("_pair.model_features").alias("feature"),
        col("_pair.vector").alias("row_value"),
        col("_pair.centroid").alias("centroid_value"),
    )


def get_latest_entries(ledgers: Ledgers) -> DataFrame:
    """Return each ledger's last row by `POSITION_COLUMNS`, with its `AUDIT_COLUMNS`."""
    return _entries(ledgers, max_by, within=[])


def get_first_entries_by_name(
    ledgers: Ledgers, names: Sequence[str] | None = None
) -> DataFrame:
    """Return the first row per ledger and name with `AUDIT_COLUMNS`, limited to `names` if set."""
    entries = _entries(ledgers, min_by, within=["expense_name"])
    return (
        entries
        if names is None
        else entries.where(col("expense_name").isin(list(names)))
    )


def rescore_with_budget(
    clustered: Ledgers, centroids: DataFrame, budget: float
) -> DataFrame:
    """Rescore clustered rows under a different budget, keeping clusters and centroids fixed.

    `centroids` has one array per ledger. The budget share is recomputed for rows but not for
    centroids, so a row's `nearest_cluster` may differ from its `cluster`.
    """
    distances = col("distances")
    reclassified = patterns.classify(features.with_impact(clustered, budget))
    new_distances = vectors.centroid_distances("vector", "centroids")
    return (
        with_cluster_name(reclassified)
        .lookup(centroids.select(*clustered.keys, "centroids"))
        .with_columns(vector=array(*FEATURES))
        .with_columns(distances=when(isnotnull("cluster"), new_distances))
        .with_columns(
            distance=get(distances, col("cluster")),
            nearest_cluster=vectors.nearest(distances),
        )
        .transform(with_zscore)
        .rows
    )


def _entries(ledgers: Ledgers, agg_func, within: Sequence[str]) -> DataFrame:
    columns = [
        "expense_name",
        *POSITION_COLUMNS,
        *FEATURES,
        *AUDIT_COLUMNS,
        "distances",
    ]
    entry = struct(*(name for name in columns if name not in (*within, "zscore")))
    selected = with_cluster_name(ledgers).aggregate(
        within, agg_func(entry, struct(*POSITION_COLUMNS)).alias("_entry")
    )
    return with_zscore(selected.rows.select(*ledgers.keys, *within, "_entry.*"))
