"""Mini-batch k-means (Sculley, 2010), where centroids are running means of their assigned expenses.

Each of a model's `clusters` has a `centroid`, a `weight` (the number of rows it represents) and
`n_new` (rows added since the model was saved). Each day is one mini-batch, whose expenses are all
assigned using the centroids from the start of that day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    greatest,
    inline,
    lit,
    map_from_entries,
    nvl2,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from pennytrail.functions import vectors
from pennytrail.functions.relational import skew_aware_join, where_derived
from pennytrail.operators.cleaning import FREQUENCY_KEYS, frequency_key_columns
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import ACCOUNT_KEY, FEATURES
from pennytrail.sources.scratch import materialize, release

# Distances within this tolerance of the minimum count as ties.
TIE_TOLERANCE = 1e-9


def start(models: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each usable model's `slots` and initial `clusters`, weighted by training `sizes`.

    Unless every cluster has a positive size, the training row count is split evenly among them.
    """
    k = array_size("centroids")
    has_valid_sizes = (array_size("sizes") == k) & forall(
        "sizes", lambda size: size > 0
    )
    uniform_weights = array_repeat(greatest(try_divide("n_rows", k), lit(1.0)), k)
    weights = when(has_valid_sizes, col("sizes").cast("array<double>")).otherwise(
        uniform_weights
    )
    clusters = zip_with(
        "centroids",
        weights,
        lambda centroid, weight: _cluster_struct(centroid, weight, lit(0)),
    )
    usable_models = where_derived(models, col("usable")).join(
        sizes, list(ACCOUNT_KEY), "left"
    )
    return usable_models.select(*ACCOUNT_KEY, "slots", clusters.alias("clusters"))


def with_running_frequency(expenses: DataFrame, initial_counts: DataFrame) -> DataFrame:
    """Add each expense's cumulative monthly `frequency` as of the end of its `day`.

    `initial_counts` holds the monthly counts before any of these expenses.
    """
    group_keys = [*ACCOUNT_KEY, *FREQUENCY_KEYS]
    expenses = expenses.withColumns(frequency_key_columns())
    running_count = F.sum("count").over(Window.partitionBy(*group_keys).orderBy("day"))
    frequency = (coalesce("frequency", lit(0)) + running_count).alias("frequency")
    daily_counts = (
        expenses.groupBy(*group_keys, "day")
        .count()
        .join(initial_counts, group_keys, "left")
    )
    daily_frequencies = daily_counts.select(*group_keys, "day", frequency)
    return skew_aware_join(expenses, daily_frequencies, [*group_keys, "day"], "inner")


def apply_daily_updates(models: DataFrame, expenses: Ledgers) -> DataFrame:
    """Update each account's model day by day from its expenses, which must have the five features.

    For each model with expenses, return its last `day` and the clusters `before` and `after` it.
    """
    initial = models.selectExpr(
        *ACCOUNT_KEY, "slots", "clusters AS before", "clusters AS after"
    )
    updated = expenses.branch(
        lambda df: _update_regular_accounts(initial, df),
        lambda df: _update_oversized_accounts(initial, df),
    )
    return updated.select("day", "before", "after").rows


def _update_regular_accounts(models: DataFrame, expenses: DataFrame) -> DataFrame:
    """Collect each regular account's daily batches into one row and apply them in date order."""
    zero_vector = array_repeat(lit(0.0), len(FEATURES))

    def summarize_points(members: Column) -> Column:
        sums = aggregate(
            members["point"],
            zero_vector,
            lambda acc, point: zip_with(acc, point, lambda x, y: x + y),
        )
        return struct(F.size(members).alias("n"), sums.alias("sums"))

    def apply_batch(state: Column, points: Column) -> Column:
        def assign_point(point: Column) -> Column:
            return struct(
                _nearest_cluster(point, state["after"]).alias("label"),
                point.alias("point"),
            )

        def apply_assignments(assignments: Column) -> Column:
            def get_cluster_stats(cluster: Column) -> Column:
                return summarize_points(
                    F.filter(assignments, lambda point: point["label"] == cluster)
                )

            return _update_clusters(state["after"], get_cluster_stats)

        updated_clusters = _evaluate_once(
            transform(points, assign_point), apply_assignments
        )
        return struct(state["after"].alias("before"), updated_clusters.alias("after"))

    return (
        expenses.groupBy(*ACCOUNT_KEY, "day")
        .agg(sort_array(collect_list(array(*FEATURES))).alias("points"))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.max("day").alias("day"),
            vectors.collect_sorted("day", "points").alias("days"),
        )
        .join(models, list(ACCOUNT_KEY))
        .withColumn(
            "state", aggregate("days.points", struct("before", "after"), apply_batch)
        )
        .select(*ACCOUNT_KEY, "day", inline(array("state")))
    )


def _update_oversized_accounts(models: DataFrame, expenses: DataFrame) -> DataFrame:
    """Update all oversized accounts together, with one distributed aggregation per day."""
    expenses = materialize(
        expenses.select(*ACCOUNT_KEY, "day", *FEATURES).sortWithinPartitions("day"),
        "days",
    )
    last_days = expenses.groupBy(*ACCOUNT_KEY).agg(F.max("day").alias("day"))
    models = materialize(models.join(last_days, list(ACCOUNT_KEY)), "models")
    cluster_stats = struct(
        count("*").alias("n"), array(*map(F.sum, FEATURES)).alias("sums")
    )
    updated_clusters = _update_clusters(
        col("after"), lambda cluster: try_element_at("gains", cluster)
    )
    column_updates = {
        "before": nvl2("gains", "after", "before"),
        "after": updated_clusters,
    }
    for (day,) in sorted(expenses.select("day").distinct().collect()):
        batch_stats = (
            skew_aware_join(
                expenses.where(col("day") == day),
                models.drop("day"),
                ACCOUNT_KEY,
                "inner",
            )
            .groupBy(
                *ACCOUNT_KEY,
                _nearest_cluster(array(*FEATURES), col("after")).alias("cluster"),
            )
            .agg(cluster_stats.alias("gain"))
            .groupBy(*ACCOUNT_KEY)
            .agg(
                map_from_entries(collect_list(struct("cluster", "gain"))).alias("gains")
            )
        )
        updated_models = models.join(batch_stats, list(ACCOUNT_KEY), "left")
        updated_models = updated_models.withColumns(column_updates)
        previous = models
        models = materialize(updated_models.drop("gains"), "models")
        release(previous)
    return models


def _cluster_struct(centroid: Column, weight: Column, n_new: Column) -> Column:
    fields = (
        centroid.alias("centroid"),
        weight.alias("weight"),
        n_new.cast("bigint").alias("n_new"),
    )
    return struct(*fields)


def _nearest_cluster(point: Column, clusters: Column) -> Column:
    """Return the index of the cluster nearest a five-feature point; ties go to the lowest index."""

    def find_nearest_index(distances: Column) -> Column:
        is_nearest = transform(
            distances, lambda distance: distance <= array_min(distances) + TIE_TOLERANCE
        )
        return greatest(array_position(is_nearest, True).cast("int") - 1, lit(0))

    vector = vectors.select_elements(point, col("slots"))
    distances = transform(
        clusters,
        lambda cluster: vectors.euclidean_distance(vector, cluster["centroid"]),
    )
    return _evaluate_once(distances, find_nearest_index)


def _update_clusters(
    clusters: Column, get_cluster_stats: Callable[[Column], Column]
) -> Column:
    """Update each cluster's running mean from its new expenses' count `n` and feature `sums`."""

    def update_cluster(cluster: Column, stats: Column) -> Column:
        weight = cluster["weight"]
        n = stats["n"]
        sums = vectors.select_elements(stats["sums"], col("slots"))
        new_weight = weight + n
        centroid = zip_with(
            cluster["centroid"], sums, lambda x, s: (weight * x + s) / new_weight
        )
        return when(
            n > 0, _cluster_struct(centroid, new_weight, cluster["n_new"] + n)
        ).otherwise(cluster)

    return transform(
        clusters,
        lambda cluster, i: _evaluate_once(
            get_cluster_stats(i), lambda stats: update_cluster(cluster, stats)
        ),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]
