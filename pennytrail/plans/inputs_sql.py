"""Shared DuckDB SQL fragments used to build the jobs' reference queries."""

FEATURES = "amount, hour_decimal, frequency, monthly_impact, budget_pct"
FEATURE_NAMES = (
    "['amount', 'hour_decimal', 'frequency', 'monthly_impact', 'budget_pct']"
)
LEDGER_COLUMNS = "expense_id, expense_name, amount, txn_date, txn_time, frequency"

CATEGORY_SUMS = """
    sum(coalesce(amount, 0)) AS total_spend,
    coalesce(sum(amount) FILTER (category ILIKE '%micro%'), 0) AS micro_spend,
    coalesce(sum(amount) FILTER (category = 'primary'), 0) AS primary_spend,
    coalesce(sum(amount) FILTER (category = 'extraordinary'), 0) AS extraordinary_spend"""

SPEND_TOTALS = f"""{CATEGORY_SUMS},
    CASE WHEN max(budget) > 0 THEN micro_spend / max(budget) * 100 ELSE 0 END AS micro_pct"""


def strip(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def number(expr: str) -> str:
    """Parse a string as a double, or null if it is invalid or out of range."""
    value = f"try_cast({strip(expr)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({strip(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs({value}) < 1e15 THEN {value} END"""


def day(expr: str) -> str:
    """Parse a string as a date, or null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d?-\d\d?') AND {expr} >= '0001'
        THEN try_cast({expr} AS DATE) END"""


def month(expr: str) -> str:
    """Parse a date string and truncate it to the first day of the month."""
    return f"date_trunc('month', {day(expr)})::DATE"


def minute_of_day(expr: str) -> str:
    """Parse a strict `H:M` time as minutes since midnight, or null if it is invalid."""
    hour, minute = (
        f"try_cast(split_part({expr}, ':', {part}) AS INT)" for part in (1, 2)
    )
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d?:\d\d?') AND {hour} < 24 AND {minute} < 60
        THEN {hour} * 60 + {minute} END"""


def decimal_hour(expr: str) -> str:
    """Parse a time or numeric string as decimal hours."""
    return f"coalesce(round(({minute_of_day(strip(expr))}) / 60, 2), {number(expr)})"


def conform(relation: str) -> str:
    """Cast raw ledger rows to the storage schema."""
    return f"""(SELECT * REPLACE (
        trunc({number("expense_id")})::BIGINT AS expense_id,
        coalesce({strip("expense_name")}, '') AS expense_name,
        coalesce({number("amount")}, 0) AS amount,
        coalesce(txn_date, '') AS txn_date,
        coalesce(txn_time, '') AS txn_time,
        coalesce(trunc({number("frequency")})::BIGINT, 0) AS frequency) FROM {relation})"""


def recount(relation: str, ledger_key: str = "account_id") -> str:
    """Recompute the monthly frequencies of conformed rows."""
    return f"""(SELECT * EXCLUDE (txn_month) REPLACE (
        CASE WHEN expense_name = '' THEN 0 WHEN txn_month IS NULL THEN frequency
             ELSE count(*) OVER (PARTITION BY {ledger_key}, expense_name, txn_month) END AS frequency)
    FROM (SELECT *, {month("txn_date")} AS txn_month FROM {relation}))"""


def prepare(relation: str, ledger_key: str = "account_id") -> str:
    """Add the transaction month and basic features to raw rows."""
    return f"""(SELECT * REPLACE (
        CASE WHEN expense_name = '' THEN 0
             WHEN txn_month IS NOT NULL
                 THEN count(*) OVER (PARTITION BY {ledger_key}, expense_name, txn_month)
             WHEN frequency IS NOT NULL THEN frequency
             ELSE count(*) OVER (PARTITION BY {ledger_key}, expense_name, txn_month, frequency)
        END AS frequency)
    FROM (SELECT * REPLACE (coalesce({strip("expense_name")}, '') AS expense_name,
                            {number("amount")} AS amount, {number("frequency")} AS frequency),
                 {month("txn_date")} AS txn_month, {decimal_hour("txn_time")} AS hour_decimal
          FROM {relation}))"""


def with_account_budget(relation: str) -> str:
    """Join each row to its account's budget, falling back to the default."""
    return f"""(SELECT r.*, coalesce({number("a.budget")}, 500) AS budget
    FROM {relation} r LEFT JOIN accounts a USING (account_id))"""


def with_impact(relation: str) -> str:
    """Add `monthly_impact` and `budget_pct` to a relation that has a `budget` column."""
    return f"""(SELECT *, amount * frequency AS monthly_impact,
        CASE WHEN budget > 0 AND amount IS NOT NULL THEN amount * frequency / budget * 100
             ELSE 0 END AS budget_pct FROM {relation})"""


def features_from_conformed(relation: str) -> str:
    """Compute the five features from conformed rows."""
    basic_features = f"""(SELECT * REPLACE (frequency::DOUBLE AS frequency),
        {decimal_hour("txn_time")} AS hour_decimal FROM {recount(relation)})"""
    return with_impact(with_account_budget(basic_features))


def thresholds(relation: str, ledger_key: str = "account_id") -> str:
    """Compute the nine classification thresholds for each ledger."""
    return f"""(SELECT {ledger_key},
        greatest(quantile_cont(coalesce(amount, 0), 0.35), 8) AS amount_low,
        greatest(quantile_cont(coalesce(amount, 0), 0.55), 12) AS amount_primary,
        greatest(quantile_cont(coalesce(amount, 0), 0.80), 25) AS amount_extra,
        least(greatest(quantile_cont(frequency, 0.30), 1), 2) AS freq_low,
        greatest(quantile_cont(frequency, 0.50), 3) AS freq_repeat,
        greatest(quantile_cont(frequency, 0.70), 4) AS freq_high,
        greatest(quantile_cont(coalesce(monthly_impact, 0), 0.45), 20) AS impact_recurring,
        greatest(quantile_cont(coalesce(monthly_impact, 0), 0.75), 60) AS impact_primary,
        greatest(quantile_cont(budget_pct, 0.75), 12) AS pct_primary
    FROM {relation} GROUP BY {ledger_key})"""


def classify(relation: str, ledger_key: str = "account_id") -> str:
    """Assign each feature row its first matching rule and the corresponding category."""
    return f"""(WITH judged AS MATERIALIZED (FROM {relation})
    SELECT r.* EXCLUDE (price, impact, under, above),
        CASE WHEN price >= amount_extra * under AND frequency <= freq_low * above THEN 1
             WHEN price >= amount_primary * under AND frequency >= freq_repeat * under
                  AND (impact >= impact_primary * under OR budget_pct >= pct_primary * under) THEN 2
             WHEN price < amount_primary * under AND frequency >= freq_high * under
                  AND impact >= impact_recurring * under THEN 3
             WHEN price <= amount_low * above AND frequency <= freq_low * above
                  AND impact <= impact_recurring * above THEN 4
             WHEN frequency >= freq_high * under THEN 5
             WHEN impact >= impact_primary * under AND price >= amount_primary * under THEN 6
             ELSE 7 END AS rule_no,
        CASE WHEN rule_no = 1 THEN 'extraordinary' WHEN rule_no IN (2, 6) THEN 'primary'
             WHEN rule_no IN (3, 5) THEN 'micro_recurring' ELSE 'micro_occasional' END AS category
    FROM (SELECT *, coalesce(amount, 0) AS price, coalesce(monthly_impact, 0) AS impact,
                 1 - 1e-9 AS under, 1 + 1e-9 AS above FROM judged) r
    JOIN {thresholds("judged", ledger_key)} USING ({ledger_key}))"""


def _json_value(path: str, json_types: str, sql_type: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ({json_types})
        THEN try_cast(doc ->> '$.{path}' AS {sql_type}) END"""


def _json_list(path: str, sql_type: str) -> str:
    return f"""coalesce(CASE WHEN json_type(doc, '$.{path}') = 'ARRAY'
        THEN try_cast(doc -> '$.{path}' AS {sql_type}) END, [])"""


def models(relation: str = "saved_models") -> str:
    """Parse saved model JSON into typed columns."""
    integer_types = "'BIGINT', 'UBIGINT'"
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    return f"""(SELECT * EXCLUDE (labels),
        list_transform(range(len(centroids)), lambda i: coalesce(labels[i::VARCHAR], 'undefined'))
            AS cluster_categories,
        len(centroids) > 0 AND len(features) > 0 AND list_has_all({FEATURE_NAMES}, features)
            AND len(list_filter(centroids, lambda c: len(c) <> len(features))) = 0 AS usable
    FROM (SELECT account_id, doc IS NOT NULL AS readable,
            coalesce({_json_value("trained", "'BOOLEAN'", "BOOLEAN")}, false) AS trained,
            {_json_value("trained_at", "'VARCHAR'", "VARCHAR")} AS trained_at,
            coalesce({_json_value("n_rows", integer_types, "BIGINT")}, 0) AS n_rows,
            {_json_value("budget", numeric_types, "DOUBLE")} AS budget,
            {_json_list("features", "VARCHAR[]")} AS features,
            {_json_value("best_k", integer_types, "INT")} AS best_k,
            {_json_list("scores", "STRUCT(k INT, silhouette DOUBLE)[]")} AS scores,
            {_json_list("centroids", "DOUBLE[][]")} AS centroids,
            try_cast(doc -> '$.cluster_categories' AS MAP(VARCHAR, VARCHAR)) AS labels,
            {_json_value("summary.micro_pct", numeric_types, "DOUBLE")} AS micro_pct
        FROM (SELECT account_id, CASE WHEN json_type(try_cast(model_json AS JSON)) = 'OBJECT'
                     THEN try_cast(model_json AS JSON) END AS doc FROM {relation})))"""


def assigned(relation: str) -> str:
    """Assign each feature row to the nearest centroid of its account's saved model."""
    return f"""(SELECT *, (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
        list_min(distances) AS distance,
        model_centroids[cluster + 1] AS centroid, model_labels[cluster + 1] AS model_category,
        CASE WHEN distance = list_max(distances) THEN 0
             ELSE (distance - list_avg(distances)) / list_stddev_pop(distances) END AS zscore
    FROM (SELECT *, CASE WHEN list_count(vector) = len(vector) THEN list_transform(model_centroids,
              lambda c: sqrt(list_sum(list_transform(c, lambda x, i: (x - vector[i]) ** 2))))
              END AS distances
          FROM (SELECT r.*, m.features AS model_features, m.centroids AS model_centroids,
                    m.cluster_categories AS model_labels, m.budget AS model_budget,
                    CASE WHEN m.usable THEN list_transform(m.features,
                        lambda f: [{FEATURES}][list_position({FEATURE_NAMES}, f)]) END AS vector
                FROM {relation} r LEFT JOIN {models()} m USING (account_id))))"""


COMBINED_LEDGERS = """(SELECT 0 AS source, * FROM history_expenses
    UNION ALL BY NAME SELECT 1 AS source, * FROM current_expenses)"""

HISTORY_FEATURES = with_impact(with_account_budget(prepare("history_expenses")))
CLASSIFIED_HISTORY = classify(HISTORY_FEATURES)
CLASSIFIED_LEDGERS = classify(features_from_conformed(conform(COMBINED_LEDGERS)))

SAVED_CENTROIDS = f"""(SELECT account_id, features, unnest(range(len(centroids)))::INT AS cluster,
    unnest(centroids) AS centroid, unnest(cluster_categories) AS category
    FROM {models()} WHERE usable)"""
