"""DuckDB reference query for `streaming.rollover` after all messages have been processed."""

from pennytrail.plans import inputs_sql as sql
from pennytrail.plans.upkeep_sql import RECORD_EXPENSES

STREAM_MONTH_ROLLOVER = f"""
WITH still_open AS (
    SELECT *, {sql.month("txn_date")} AS month FROM ({RECORD_EXPENSES})
    WHERE coalesce({sql.day("txn_date")} >= '2025-04-01', true)
        OR origin = 'submission' AND origin_id IN (
            SELECT submission_id FROM expense_submissions WHERE received_at >= '2025-04-01'))
SELECT account_id, '' AS expense_name, 'all' AS txn_month, count(origin) AS n_expenses,
    coalesce(sum(amount), 0) AS total_spend, coalesce(avg(amount), 0) AS mean_spend
FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM current_expenses
      UNION SELECT account_id FROM history_expenses
      UNION SELECT account_id FROM expense_submissions)
LEFT JOIN still_open USING (account_id)
GROUP BY account_id
UNION ALL
SELECT account_id, expense_name, (month::VARCHAR)[:7], count(*), NULL, NULL
FROM still_open WHERE expense_name <> '' AND month IS NOT NULL
GROUP BY account_id, expense_name, month"""
