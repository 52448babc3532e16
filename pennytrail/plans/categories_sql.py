"""DuckDB SQL equivalents of the exact (non-approximate) jobs in `plans.categories`."""

from pennytrail.plans import inputs_sql as sql

PATTERN_THRESHOLDS = f"SELECT * FROM {sql.thresholds(sql.HISTORY_FEATURES)}"

CLASSIFY_PATTERNS = f"""
SELECT line_id, account_id, coalesce(amount, 0) AS amount, frequency,
    coalesce(monthly_impact, 0) AS monthly_impact, budget_pct, rule_no, category
FROM {sql.CLASSIFIED_HISTORY}"""

CATEGORY_COUNTS = f"""
SELECT account_id, category, count(*) AS n_rows,
    row_number() OVER (PARTITION BY account_id ORDER BY count(*) DESC, category)::INT AS rank_no
FROM {sql.CLASSIFIED_HISTORY} GROUP BY account_id, category"""

SPEND_SUMMARY = f"""
SELECT account_id, budget, {sql.SPEND_TOTALS}
FROM {sql.CLASSIFIED_HISTORY} GROUP BY account_id, budget"""

MONTHLY_SPEND_SUMMARY = f"""
SELECT account_id, coalesce(left(h.txn_month::VARCHAR, 7), 'undated') AS txn_month,
    count(*) AS n_rows, {sql.SPEND_TOTALS}
FROM {sql.CLASSIFIED_HISTORY} h GROUP BY account_id, h.txn_month"""

_BUDGET_TRIALS = """(
SELECT *, trial_budget::DOUBLE AS budget
FROM (SELECT account_id, amount, frequency, category AS own_category,
          unnest([50, 350, 400, 450, 500, 1000]) AS trial_budget FROM own))"""

BUDGET_SENSITIVITY = f"""
WITH own AS {sql.CLASSIFIED_HISTORY}
SELECT account_id, trial_budget, count(*) FILTER (category <> own_category) AS n_changed,
    {sql.SPEND_TOTALS}
FROM {sql.classify(sql.with_impact(_BUDGET_TRIALS), "account_id, trial_budget")}
GROUP BY account_id, trial_budget"""

TOP_MICRO_EXPENSES = f"""
SELECT account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY micro_spend DESC, expense_name)::INT
        AS rank_no,
    expense_name, n_rows, n_months, micro_spend
FROM (SELECT account_id, expense_name, count(*) AS n_rows, count(DISTINCT txn_month) AS n_months,
          round(sum(coalesce(amount, 0)), 2) AS micro_spend
      FROM {sql.CLASSIFIED_HISTORY}
      WHERE category LIKE 'micro%' AND expense_name <> '' GROUP BY account_id, expense_name)
QUALIFY rank_no <= 5"""

CLASSIFY_POOLED = f"""
SELECT line_id, account_id, rule_no, category
FROM {sql.classify(f"(SELECT *, 0 AS pool FROM {sql.HISTORY_FEATURES})", "pool")}"""


def _as_single_ledger(relation: str) -> str:
    return (
        f"(SELECT * REPLACE (0 AS account_id), 500::DOUBLE AS budget FROM {relation})"
    )


SINGLE_LEDGER_SUMMARY = f"""
SELECT category, count(*) AS n_rows, sum(coalesce(amount, 0)) AS spend,
    spend / 500 * 100 AS spend_pct
FROM {sql.classify(sql.with_impact(sql.prepare(_as_single_ledger("history_expenses"))))}
GROUP BY category"""

_REPORT_COLUMNS = """expense_name, category, round_even(amount * 100, 0) / 100 AS amount,
    txn_date, txn_time, round_even(frequency * 100, 0) / 100 AS frequency,
    round_even(monthly_impact * 100, 0) / 100 AS monthly_impact,
    round_even(budget_pct * 100, 0) / 100 AS budget_pct"""

CLASSIFIED_REPORT = f"""
SELECT line_id, account_id, {_REPORT_COLUMNS} FROM {sql.CLASSIFIED_LEDGERS} WHERE source = 1"""

_COMBINED_SINGLE_LEDGER = sql.recount(
    sql.conform(_as_single_ledger(sql.COMBINED_LEDGERS))
)

SINGLE_LEDGER_REPORT = f"""
SELECT line_id, {_REPORT_COLUMNS}
FROM {sql.classify(sql.with_impact(_COMBINED_SINGLE_LEDGER))} WHERE source = 1"""

CURRENT_SPEND_SUMMARY = f"""
SELECT account_id, budget, {sql.SPEND_TOTALS}
FROM {sql.CLASSIFIED_LEDGERS} WHERE source = 1 GROUP BY account_id, budget"""

HISTORY_EFFECT = f"""
SELECT joint.account_id, alone.category AS alone_category, joint.category AS joint_category,
    count(*) AS n_rows, sum(joint.amount) AS spend
FROM {sql.CLASSIFIED_LEDGERS} joint
JOIN {sql.classify(sql.features_from_conformed(sql.conform("current_expenses")))} alone USING (line_id)
WHERE joint.source = 1 GROUP BY ALL"""
