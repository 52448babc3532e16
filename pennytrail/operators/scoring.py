"""Classify expenses with saved models, without retraining.

Models are fitted on standardized features but do not persist the scaler, so all distances here
are in the features' original units. Once a row is joined to its model, every step is a projection
and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from pennytrail.functions import vectors
from pennytrail.functions.clock import decimal_hour, time_of_day
from pennytrail.functions.money import budget_percentage, usable_budget
from pennytrail.functions.relational import where_derived
from pennytrail.functions.text import cast_to_string, clean_name, number
from pennytrail.operators.ledgers import Ledgers
from pennytrail.schema import ACCOUNT_KEY, FEATURES, ensure_columns

SCORED = "scored"
UNNAMED_EXPENSE = "New expense"

RESULT_COLUMNS = (
    "request_id",
    "account_id",
    "status",
    "cluster",
    "distance",
    "category",
    "budget",
    "model_budget",
)

_MODEL_COLUMNS = {
    "usable": "model_usable",
    "flaw": "model_flaw",
    "features": "model_features",
    "slots": "model_slots",
    "centroids": "model_centroids",
    "cluster_categories": "model_labels",
    "budget": "model_budget",
}


def select_scoring_fields(
    models: DataFrame, keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Select the keys and the parsed model fields required for scoring."""
    return models.select(*keys, *_MODEL_COLUMNS)


def select_prefixed_model_columns(
    models: DataFrame, keys: Sequence[str] = ACCOUNT_KEY
) -> DataFrame:
    """Select the scoring fields as `model_*` columns to avoid collisions with expense columns."""
    return select_scoring_fields(models, keys).withColumnsRenamed(_MODEL_COLUMNS)


def deduplicate_requests(requests: DataFrame) -> Ledgers:
    """Key requests by account and deduplicate them by `request_id` within each account."""
    dedup_keys = [*ACCOUNT_KEY, "request_id"]
    return Ledgers.of(requests).transform(lambda rows: rows.dropDuplicates(dedup_keys))


def with_request_features(
    requests: DataFrame, now: Column | str = "requested_at"
) -> DataFrame:
    """Add `reject_reason` and derive the five features for each valid request.

    Frequency is read from the request (default 1), not recomputed. A missing time defaults to
    `now`.
    """
    name = clean_name("expense_name")
    frequency = number("frequency")
    optional_columns = ("expense_name", "txn_time", "frequency", "budget")
    parsed = ensure_columns(requests, optional_columns).withColumns(
        {
            "expense_name": when(name == "", UNNAMED_EXPENSE).otherwise(name),
            "budget": usable_budget("budget"),
            "amount": number("amount"),
            "hour_decimal": decimal_hour(
                coalesce(cast_to_string("txn_time"), time_of_day(now))
            ),
            "frequency": when(frequency > 0, frequency).otherwise(1.0),
        }
    )
    amount = col("amount")
    impact = amount * col("frequency")
    bad_amount = amount.isNull() | (amount <= 0)
    bad_time = isnull("hour_decimal")
    derived = parsed.withColumns(
        {
            "reject_reason": when(bad_amount, "bad_amount").when(bad_time, "bad_time"),
            "monthly_impact": impact,
            "budget_pct": budget_percentage(impact, col("budget")),
        }
    )
    is_accepted = isnull("reject_reason")
    return derived.withColumns(
        {
            name: when(is_accepted, col(name))
            for name in ("expense_name", "budget", *FEATURES)
        }
    )


def assign(rows: DataFrame) -> DataFrame:
    """Assign each row to its nearest cluster.

    Requires the five features and the columns from `select_prefixed_model_columns`.
    `assigned` is true if the model is usable and none of the features it uses are null. Only
    then are `distances`, `cluster`, `distance`, `centroid` and `model_category` populated.
    """
    distances = col("distances")
    cluster = col("cluster")
    feature_vector = vectors.select_column_values(FEATURES, "model_slots")
    # Nulls sort first, so checking the first element detects any missing feature.
    is_complete = get(sort_array("vector"), 0).isNotNull()
    distances_expr = vectors.centroid_distances("vector", "model_centroids")
    return (
        rows.withColumn("vector", when(col("model_usable"), feature_vector))
        .withColumns(
            {"assigned": is_complete, "distances": when(is_complete, distances_expr)}
        )
        .withColumn("cluster", vectors.nearest(distances))
        .withColumns(
            {
                "distance": get(distances, cluster),
                "centroid": get("model_centroids", cluster),
                "model_category": get("model_labels", cluster),
            }
        )
    )


def assign_to_models(features: Ledgers, models: DataFrame) -> Ledgers:
    """Join each row to its ledger's parsed model and assign it to the nearest cluster."""
    return features.lookup(
        select_prefixed_model_columns(models, features.keys)
    ).transform(assign)


def score(rows: DataFrame, now: Column | str = "requested_at") -> DataFrame:
    """Score raw requests, adding `status` and, on success, the prediction columns.

    Requires the columns from `select_prefixed_model_columns`.
    """
    model_error = col("model_flaw")
    status = (
        when(isnull("model_usable"), "no_model")
        .when(model_error.isin("no_model", "no_features"), model_error)
        .otherwise(coalesce("reject_reason", model_error, lit(SCORED)))
    )
    return assign(with_request_features(rows, now)).withColumns(
        {
            "status": status,
            "category": col("model_category"),
            **{
                name: when(col("assigned"), col(name))
                for name in ("budget", "model_budget", "model_centroids")
            },
        }
    )


def score_requests(
    requests: Ledgers, models: DataFrame, now: Column | str = "requested_at"
) -> DataFrame:
    """Join each request to its ledger's parsed model and score it."""
    return score(
        requests.lookup(select_prefixed_model_columns(models, requests.keys)).rows, now
    )


def score_with_fallback(
    requests: Ledgers, models: DataFrame, pooled_model: DataFrame
) -> DataFrame:
    """Score each valid request with its ledger's parsed model if usable, else `pooled_model`."""
    fallback = select_prefixed_model_columns(pooled_model, keys=())
    has_model = coalesce("model_usable", lit(False))
    model_columns = {
        name: when(has_model, col(name)).otherwise(col("_shared")[name])
        for name in fallback.columns
    }
    rows = (
        with_request_features(
            requests.lookup(select_prefixed_model_columns(models, requests.keys)).rows
        )
        .transform(where_derived, isnull("reject_reason"))
        .withColumn("_shared", fallback.select(struct("*")).scalar())
        .withColumns(
            {**model_columns, "model_used": when(has_model, "own").otherwise("pooled")}
        )
    )
    return assign(rows.drop("_shared")).withColumnRenamed("model_category", "category")


def explanation() -> Column:
    """Build a human-readable explanation of a scored request's cluster and category."""
    prediction_text = format_string(
        "The expense '%s' belongs to cluster %d because that centroid, %.4f away, is the nearest. "
        "This makes it %s under the budget of %.2f given for scoring.",
        "expense_name",
        "cluster",
        "distance",
        "category",
        "budget",
    )
    training_text = format_string(
        "The model had a budget of %.2f in training.", "model_budget"
    )
    return concat_ws(
        " ", prediction_text, when(isnotnull("model_budget"), training_text)
    )


def with_explanations(scored: DataFrame) -> DataFrame:
    """Add `feature_vector`, `ranked_distances` and `explanation` to successfully scored rows."""
    named_values = zip_with(
        "model_features",
        "vector",
        lambda feature, value: struct(feature.alias("feature"), value.alias("value")),
    )
    return scored.withColumns(
        {
            "feature_vector": when(col("assigned"), named_values),
            "ranked_distances": vectors.rank_clusters(col("distances")),
            "explanation": when(col("assigned"), explanation()),
        }
    )
