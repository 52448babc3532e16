"""Cluster profiles: centroids, most frequent categories, roles and names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    format_string,
    get,
    greatest,
    isnotnull,
    lit,
    mode,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from pennytrail.functions import vectors
from pennytrail.operators.ledgers import Ledgers
from pennytrail.operators.summaries import with_micro_pct
from pennytrail.schema import ACCOUNT_KEY, FEATURES, MICRO, NO_CLUSTER, PRIMARY

# Mean amounts within this relative tolerance are treated as tied when assigning cluster roles.
TIE_TOLERANCE = 1e-9


def saved_centroids(models: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Return `centroid`, `category` and `slots` for each `cluster` of each usable parsed model."""
    centroids = when(col("usable"), col("centroids"))
    return models.select(
        *keys,
        "slots",
        "cluster_categories",
        posexplode(centroids).alias("cluster", "centroid"),
    ).select(
        *keys,
        "cluster",
        "centroid",
        "slots",
        get("cluster_categories", col("cluster")).alias("category"),
    )


def centroid_table(models: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Return `saved_centroids` with one column per feature, null if the model does not use it."""
    feature_columns = (
        get("centroid", array_position("slots", index).cast("int") - 1).alias(feature)
        for index, feature in enumerate(FEATURES)
    )
    return saved_centroids(models, keys).select(
        *keys, "cluster", *feature_columns, "category"
    )


def most_frequent_category() -> Column:
    """Aggregate (category, n_rows) rows to the most frequent category; ties sort alphabetically."""
    return F.min(struct((-col("n_rows")).alias("_order"), "category"))["category"]


def dominant_categories(rows: Ledgers, carry: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's `n_rows`, most frequent `category` and its count, `n_category`.

    `carry` lists pass-through columns, which must be constant within a cluster.
    """
    rows.require("cluster", "category")
    clusters = (
        rows.aggregate(
            ["cluster", *carry, "category"], count("cluster").alias("n_rows")
        )
        .aggregate(
            ["cluster", *carry],
            most_frequent_category().alias("category"),
            F.max("n_rows").alias("n_category"),
            F.sum("n_rows").alias("n_rows"),
        )
        .rows
    )
    return clusters.where(col("n_rows") > 0)


def two_way_summary(rows: Ledgers) -> DataFrame:
    """Summarize each ledger's micro (lowest mean amount) and primary (highest) clusters.

    Other clusters are excluded from `total_spend`. A cluster with both roles is counted twice.
    """
    rows.require("cluster", "amount", "budget")
    amount = when(isnotnull("cluster"), col("amount"))
    clusters = rows.aggregate(
        ["budget", "cluster"],
        count(amount).alias("n_rows"),
        F.sum(amount).alias("spend"),
    )
    roles = _with_cluster_roles(
        clusters.aggregate(["budget"], _collect_clusters_with_amounts()).rows
    )
    totals = roles.where(array_size("_clusters") > 0).select(
        *rows.keys,
        "budget",
        col("_micro.cluster").alias("micro_cluster"),
        col("_primary.cluster").alias("primary_cluster"),
        col("_micro.spend").alias("micro_spend"),
        col("_primary.spend").alias("primary_spend"),
        (col("_micro.spend") + col("_primary.spend")).alias("total_spend"),
        col("_micro.n_rows").alias("n_micro"),
    )
    return with_micro_pct(totals).drop("budget")


def cluster_names(rows: Ledgers, clusters: DataFrame) -> DataFrame:
    """Name each cluster by its role, falling back to its most frequent category, then its id.

    `audit_name` follows the same logic but ignores roles.
    """
    keys = list(rows.keys)
    amount = when(isnotnull("cluster"), col("amount"))
    ledger_stats = (
        rows.aggregate(
            ["cluster"],
            count(amount).alias("n_rows"),
            F.sum(amount).alias("spend"),
            mode("category", deterministic=True).alias("category"),
        )
        .aggregate(
            [],
            _collect_clusters_with_amounts(),
            vectors.collect_sorted("cluster", "category").alias("_labels"),
        )
        .rows
    )
    cluster = col("cluster")
    cluster_label = get(
        F.filter("_labels", lambda label: label["cluster"] == cluster), 0
    )
    audit_name = coalesce(
        cluster_label["category"], format_string("profile %d", cluster)
    )
    cluster_name = (
        when(cluster == col("_micro.cluster"), MICRO)
        .when(cluster == col("_primary.cluster"), PRIMARY)
        .otherwise(audit_name)
    )
    return (
        clusters.select(*keys, "cluster")
        .join(_with_cluster_roles(ledger_stats), keys, "left")
        .select(
            *keys,
            cluster,
            cluster_name.alias("cluster_name"),
            audit_name.alias("audit_name"),
        )
    )


def centroid_drift(assigned: Ledgers, models: DataFrame) -> DataFrame:
    """Return each saved centroid's `n_rows`, `mean_distance` and `drift` from its rows' mean."""
    join_keys = [*assigned.keys, "cluster"]
    # A nullable join key would make Spark recompute `cluster` just to filter out nulls.
    assigned = assigned.with_columns(cluster=coalesce("cluster", lit(NO_CLUSTER)))
    cluster_stats = assigned.aggregate(
        ["cluster"],
        count("*").alias("n_rows"),
        avg("distance").alias("mean_distance"),
        array(*map(avg, FEATURES)).alias("_means"),
    ).rows
    drift = vectors.euclidean_distance(
        col("centroid"), vectors.select_elements(col("_means"), col("slots"))
    )
    return (
        saved_centroids(models, assigned.keys)
        .join(cluster_stats, join_keys, "left")
        .select(*join_keys, "n_rows", "mean_distance", drift.alias("drift"))
        .fillna(0, ["n_rows"])
    )


def _collect_clusters_with_amounts() -> Column:
    """Collect a ledger's clusters with non-null amounts into `_clusters`, sorted by cluster id."""
    entry = struct(
        "cluster", "n_rows", "spend", try_divide("spend", "n_rows").alias("mean")
    )
    return sort_array(collect_list(when(col("n_rows") > 0, entry))).alias("_clusters")


def _with_cluster_roles(ledgers: DataFrame) -> DataFrame:
    """Select `_micro` and `_primary` from `_clusters`, breaking ties by lowest cluster id."""

    def find_cluster_by_mean(mean: Column) -> Column:
        def is_close(entry: Column) -> Column:
            magnitude = greatest(F.abs(entry["mean"]), F.abs(mean))
            return F.abs(entry["mean"] - mean) <= TIE_TOLERANCE * magnitude

        return get(F.filter("_clusters", is_close), 0)

    return ledgers.withColumns(
        {
            "_micro": find_cluster_by_mean(array_min("_clusters.mean")),
            "_primary": find_cluster_by_mean(array_max("_clusters.mean")),
        }
    )
