"""DuckDB SQL equivalents of the jobs in `plans.audits`."""

from pennytrail.plans import inputs_sql as sql

_ASSIGNED_HISTORY = sql.assigned(sql.CLASSIFIED_HISTORY)


def _category_ranks(relation: str) -> str:
    return f"""(
    SELECT account_id, cluster, model_category, category, count(*) AS n_rows,
        sum(count(*)) OVER (PARTITION BY account_id, cluster)::BIGINT AS cluster_rows,
        row_number() OVER (PARTITION BY account_id, cluster ORDER BY count(*) DESC, category)::INT
            AS rank_no
    FROM {relation} GROUP BY account_id, cluster, model_category, category)"""


NEAREST_CENTROID = f"SELECT line_id, account_id, cluster, distance, model_category FROM {_ASSIGNED_HISTORY}"

ASSIGNMENT_ZSCORE = (
    f"SELECT line_id, account_id, cluster, distance, zscore FROM {_ASSIGNED_HISTORY}"
)

FEATURE_TRACE = f"""
SELECT line_id, unnest(range(len(vector)))::INT AS feature_no, account_id, cluster,
    unnest(model_features) AS feature, unnest(vector) AS row_value,
    unnest(centroid) AS centroid_value
FROM {_ASSIGNED_HISTORY} WHERE cluster IS NOT NULL"""

CENTROID_DRIFT = f"""
WITH members AS (
    SELECT account_id, cluster, count(*) AS n_rows, avg(distance) AS mean_distance
    FROM {_ASSIGNED_HISTORY} GROUP BY ALL),
gaps AS (
    SELECT account_id, cluster, feature_no, avg(row_value) - max(centroid_value) AS gap
    FROM ({FEATURE_TRACE}) GROUP BY ALL)
SELECT account_id, cluster, coalesce(n_rows, 0) AS n_rows, mean_distance, drift
FROM {sql.SAVED_CENTROIDS}
LEFT JOIN members USING (account_id, cluster)
LEFT JOIN (SELECT account_id, cluster, sqrt(sum(gap * gap)) AS drift FROM gaps GROUP BY ALL)
    USING (account_id, cluster)"""

CLUSTER_CATEGORY_COUNTS = f"""
SELECT account_id, coalesce(cluster, -1) AS cluster, category, n_rows, rank_no
FROM {_category_ranks(_ASSIGNED_HISTORY)}"""

DOMINANT_CATEGORY = f"""
SELECT account_id, cluster, category, n_rows AS n_category, cluster_rows AS n_rows,
    category <> model_category AS label_changed
FROM {_category_ranks(_ASSIGNED_HISTORY)} WHERE rank_no = 1 AND cluster IS NOT NULL"""

TWO_WAY_SUMMARY = f"""
WITH clusters AS (
    SELECT account_id, budget, cluster, count(*) AS n_rows, sum(amount) AS spend,
        avg(amount) AS mean, min(avg(amount)) OVER own AS lowest,
        max(avg(amount)) OVER own AS highest
    FROM {_ASSIGNED_HISTORY} WHERE cluster IS NOT NULL AND amount IS NOT NULL
    GROUP BY account_id, budget, cluster WINDOW own AS (PARTITION BY account_id)),
cheapest AS (
    FROM clusters WHERE mean - lowest <= 1e-9 * greatest(abs(mean), abs(lowest))
    QUALIFY cluster = min(cluster) OVER (PARTITION BY account_id)),
dearest AS (
    FROM clusters WHERE highest - mean <= 1e-9 * greatest(abs(mean), abs(highest))
    QUALIFY cluster = min(cluster) OVER (PARTITION BY account_id))
SELECT account_id, c.cluster AS micro_cluster, d.cluster AS primary_cluster,
    c.spend AS micro_spend, d.spend AS primary_spend, c.spend + d.spend AS total_spend,
    c.n_rows AS n_micro,
    CASE WHEN c.budget > 0 THEN c.spend / c.budget * 100 ELSE 0 END AS micro_pct
FROM cheapest c JOIN dearest d USING (account_id)"""

CLUSTER_NAMES = f"""
SELECT account_id, cluster,
    CASE cluster WHEN micro_cluster THEN 'micro' WHEN primary_cluster THEN 'primary'
        ELSE coalesce(d.category, 'profile ' || cluster) END AS cluster_name,
    coalesce(d.category, 'profile ' || cluster) AS audit_name
FROM {sql.SAVED_CENTROIDS}
LEFT JOIN ({DOMINANT_CATEGORY}) d USING (account_id, cluster)
LEFT JOIN ({TWO_WAY_SUMMARY}) USING (account_id)"""

MODEL_RULE_AGREEMENT = f"""
SELECT category AS rule_category, model_category, count(*) AS n_rows,
    count(DISTINCT account_id) AS n_accounts, sum(coalesce(amount, 0)) AS spend,
    count(*) / sum(count(*)) OVER (PARTITION BY category) AS row_share
FROM {_ASSIGNED_HISTORY} WHERE cluster IS NOT NULL GROUP BY category, model_category"""

_AUDITED_ROWS = f"""(
WITH entries AS MATERIALIZED {sql.assigned(sql.CLASSIFIED_LEDGERS)}
FROM entries
LEFT JOIN (SELECT account_id, cluster, category AS cluster_name
           FROM {_category_ranks("entries")} WHERE rank_no = 1) USING (account_id, cluster))"""

_AUDIT_COLUMNS = f"{sql.FEATURES}, cluster, cluster_name, distance, zscore, centroid"

LATEST_TRANSACTION = f"""
SELECT account_id, source, line_id, expense_name, {_AUDIT_COLUMNS} FROM {_AUDITED_ROWS}
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY source DESC, line_id DESC) = 1"""

FIRST_PER_NAME = f"""
SELECT account_id, expense_name, source, line_id, {_AUDIT_COLUMNS} FROM {_AUDITED_ROWS}
QUALIFY row_number() OVER (PARTITION BY account_id, expense_name ORDER BY source, line_id) = 1"""
