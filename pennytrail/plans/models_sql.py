"""DuckDB SQL equivalents of the jobs in `plans.models` that do not fit a model."""

from pennytrail.plans import inputs_sql as sql

LOAD_MODEL = f"""
SELECT account_id, readable, usable, trained, trained_at, n_rows, budget, features, best_k, scores,
    centroids, cluster_categories, micro_pct
FROM {sql.models("saved_models FULL JOIN accounts USING (account_id)")}"""

_BY_NAME = ", ".join(
    f"centroid[list_position(features, '{name}')] AS {name}"
    for name in sql.FEATURES.split(", ")
)

CENTROID_TABLE = (
    f"SELECT account_id, cluster, {_BY_NAME}, category FROM {sql.SAVED_CENTROIDS}"
)

_REQUEST_FEATURES = f"""(
WITH parsed AS (
    SELECT DISTINCT request_id, account_id, requested_at,
        coalesce(nullif({sql.strip("expense_name")}, ''), 'New expense') AS expense_name,
        coalesce({sql.number("budget")}, 500) AS budget,
        {sql.number("amount")} AS amount,
        {sql.decimal_hour("coalesce(txn_time, strftime(requested_at, '%H:%M'))")} AS hour_decimal,
        CASE WHEN {sql.number("frequency")} > 0 THEN {sql.number("frequency")} ELSE 1
            END AS frequency
    FROM score_requests)
FROM {sql.with_impact("parsed")} WHERE amount > 0 AND hour_decimal IS NOT NULL
UNION ALL BY NAME
SELECT request_id, account_id, requested_at,
    CASE WHEN amount > 0 THEN 'bad_time' ELSE 'bad_amount' END AS reject_reason
FROM parsed WHERE coalesce(amount, 0) <= 0 OR hour_decimal IS NULL)"""

SCORING_FEATURES = f"""
SELECT request_id, account_id, reject_reason, expense_name, budget, {sql.FEATURES}
FROM {_REQUEST_FEATURES}"""

SCORED_REQUESTS = f"""(
SELECT *, model_category AS category,
    CASE WHEN coalesce(len(model_centroids), 0) = 0 THEN 'no_model'
         WHEN len(model_features) = 0 THEN 'no_features'
         WHEN reject_reason IS NOT NULL THEN reject_reason
         WHEN NOT list_has_all({sql.FEATURE_NAMES}, model_features) THEN 'unknown_feature'
         WHEN cluster IS NULL THEN 'bad_centroids'
         ELSE 'scored' END AS status
FROM {sql.assigned(_REQUEST_FEATURES)})"""

SCORE_TRANSACTIONS = f"""
SELECT request_id, account_id, status, cluster, distance, category,
    CASE WHEN status = 'scored' THEN budget END AS budget,
    CASE WHEN status = 'scored' THEN model_budget END AS model_budget
FROM {SCORED_REQUESTS}"""

CENTROID_DISTANCES = f"""
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, cluster)::INT AS rank_no
FROM (SELECT request_id, unnest(range(len(distances)))::INT AS cluster,
          unnest(distances) AS distance
      FROM {SCORED_REQUESTS} WHERE status = 'scored')"""
