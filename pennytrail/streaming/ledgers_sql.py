"""DuckDB reference queries for `streaming.ledgers` after all messages have been processed."""

from pennytrail.plans import inputs_sql as sql
from pennytrail.plans.ingest_sql import IMPORT_LEDGER_FILES
from pennytrail.plans.upkeep_sql import (
    CLASSIFIED_AFTER_RECORDING,
    RECORD_EXPENSES,
    REPLAY_LEDGER_LOG,
)

# Assumes a single batch; other batch boundaries assign the same ids in a different order.
STREAM_RECORD_EXPENSES = f"""
SELECT origin_id AS submission_id, account_id, {sql.LEDGER_COLUMNS}
FROM ({RECORD_EXPENSES}) WHERE origin = 'submission'"""

STREAM_SPEND_SUMMARY = f"""
SELECT account_id, count(*) AS n_expenses, budget, {sql.SPEND_TOTALS}
FROM {CLASSIFIED_AFTER_RECORDING} GROUP BY account_id, budget"""

STREAM_MONTHLY_FREQUENCY = f"""
SELECT account_id, expense_name, txn_month, count(*) AS frequency,
    count(*) FILTER (origin = 'submission') AS n_new
FROM (SELECT *, {sql.month("txn_date")} AS txn_month FROM ({RECORD_EXPENSES}))
WHERE expense_name <> '' AND txn_month IS NOT NULL
GROUP BY account_id, expense_name, txn_month"""

STREAM_LEDGER_SUMMARY = f"""
SELECT account_id, count(origin) AS n_expenses, coalesce(sum(amount), 0) AS total_spend,
    coalesce(avg(amount), 0) AS mean_spend
FROM (SELECT account_id FROM accounts UNION SELECT account_id FROM current_expenses
      UNION SELECT account_id FROM expense_submissions
      UNION SELECT account_id FROM account_commands)
LEFT JOIN ({REPLAY_LEDGER_LOG}) USING (account_id)
GROUP BY account_id"""

STREAM_IMPORT_LEDGER_FILES = f"""
SELECT account_id, record_no, file_id, {sql.LEDGER_COLUMNS}
FROM ({IMPORT_LEDGER_FILES})
WHERE file_id IN (
    SELECT file_id FROM ledger_files QUALIFY row_number()
        OVER (PARTITION BY account_id ORDER BY uploaded_at DESC, file_id DESC) = 1)"""
