"""DuckDB SQL equivalent of `plans.retention` when run against a new output directory."""

from pennytrail.plans import inputs_sql as sql
from pennytrail.plans.upkeep_sql import APPLY_BUDGET_CHANGES, REPLACE_LEDGER

PURGE_REPLACED_DATA = f"""
WITH places AS (
    SELECT account_id, amount,
        CASE WHEN {sql.day("txn_date")} < '2025-03-01' THEN 'archived' ELSE 'open' END AS place
    FROM ({REPLACE_LEDGER})
    UNION ALL SELECT account_id, amount, 'past' FROM {sql.conform("history_expenses")}
    UNION ALL SELECT account_id, NULL, 'discarded' FROM current_expenses WHERE account_id IN (
        SELECT account_id FROM account_commands WHERE command IN ('reset', 'load_starter'))
    UNION ALL SELECT account_id, NULL, NULL FROM accounts
    UNION ALL SELECT account_id, NULL, NULL FROM account_commands)
SELECT account_id, count(*) FILTER (place = 'discarded') AS n_discarded,
    count(*) FILTER (place = 'archived') AS n_archived, count(*) FILTER (place = 'open') AS n_open,
    count(*) FILTER (place IN ('past', 'archived')) AS n_history,
    (budget IS NOT NULL)::BIGINT AS n_budgets,
    coalesce(sum(amount) FILTER (place = 'open'), 0) AS open_spend,
    coalesce(sum(amount) FILTER (place IN ('past', 'archived')), 0) AS history_spend, budget
FROM places LEFT JOIN ({APPLY_BUDGET_CHANGES}) USING (account_id)
GROUP BY account_id, budget"""
