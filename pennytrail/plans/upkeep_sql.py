"""DuckDB SQL equivalents of the jobs in `plans.upkeep` on their first run."""

from pennytrail.plans import inputs_sql as sql
from pennytrail.plans.ledgers_sql import VALIDATED_SUBMISSIONS

ACCEPTED_SUBMISSIONS = f"(FROM {VALIDATED_SUBMISSIONS} WHERE reject_reason IS NULL)"

_OPEN_LEDGERS = f"""(
SELECT account_id, 'ledger' AS origin, line_id AS origin_id, {sql.LEDGER_COLUMNS}
FROM {sql.conform("current_expenses")})"""


def _latest_commands(command_types: str) -> str:
    return f"""(FROM account_commands WHERE command IN ({command_types}) QUALIFY row_number()
    OVER (PARTITION BY account_id ORDER BY issued_at DESC, command_id DESC) = 1)"""


def _append_submissions(ledgers: str, submissions: str, order: str) -> str:
    return sql.recount(f"""(
    WITH stored AS (FROM {ledgers})
    FROM stored UNION ALL BY NAME
    SELECT account_id, 'submission' AS origin, submission_id AS origin_id,
        coalesce(last_id, 0) + row_number() OVER (PARTITION BY account_id ORDER BY {order})
            AS expense_id,
        expense_name, amount, txn_date, txn_time
    FROM {submissions}
    LEFT JOIN (SELECT account_id, max(expense_id) AS last_id FROM stored GROUP BY account_id)
        USING (account_id))""")


_WIPES = _latest_commands("'reset', 'load_starter'")

_WIPED_LEDGERS = f"""(
FROM {_OPEN_LEDGERS} WHERE account_id NOT IN (SELECT account_id FROM {_WIPES})
UNION ALL
SELECT account_id, 'starter', line_id, {sql.LEDGER_COLUMNS}
FROM {_WIPES}
JOIN (SELECT *, 'load_starter' AS command FROM {sql.conform("starter_expenses")})
    USING (command))"""

RECORD_EXPENSES = f"""
SELECT origin, origin_id, account_id, {sql.LEDGER_COLUMNS}
FROM {_append_submissions(_OPEN_LEDGERS, ACCEPTED_SUBMISSIONS, "submission_id")}"""

REPLACE_LEDGER = f"SELECT * FROM {sql.recount(_WIPED_LEDGERS)}"

_SPARED = f"""(
SELECT s.* FROM {ACCEPTED_SUBMISSIONS} s LEFT JOIN {_WIPES} w USING (account_id)
WHERE w.issued_at IS NULL OR s.submitted_at >= w.issued_at)"""

REPLAY_LEDGER_LOG = f"""
SELECT * FROM {_append_submissions(_WIPED_LEDGERS, _SPARED, "submitted_at, submission_id")}"""

_WITH_HISTORY = (
    f"({RECORD_EXPENSES} UNION ALL BY NAME FROM {sql.conform('history_expenses')})"
)

CLASSIFIED_AFTER_RECORDING = f"""(
FROM {sql.classify(sql.features_from_conformed(_WITH_HISTORY))} WHERE origin IS NOT NULL)"""

RECLASSIFY_AFTER_APPEND = f"""
SELECT origin, origin_id, later.account_id, earlier.frequency::BIGINT AS old_frequency,
    later.frequency::BIGINT AS new_frequency, earlier.category AS old_category,
    later.category AS new_category
FROM {CLASSIFIED_AFTER_RECORDING} later
LEFT JOIN (SELECT 'ledger' AS origin, line_id AS origin_id, frequency, category
           FROM {sql.CLASSIFIED_LEDGERS} WHERE source = 1) earlier USING (origin, origin_id)
WHERE old_frequency IS DISTINCT FROM new_frequency OR old_category IS DISTINCT FROM new_category"""

SAVE_HISTORY = f"""
SELECT line_id, account_id, {sql.LEDGER_COLUMNS}
FROM {sql.recount(sql.conform("history_expenses"))}"""

EXPORT_LEDGER_CSV = f"""
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY line_id) AS record_no,
    {sql.LEDGER_COLUMNS}
FROM {sql.conform("current_expenses")}"""

_ARCHIVED = f"""(
SELECT *, CASE WHEN {sql.day("txn_date")} < DATE '2025-03-01' THEN 0 ELSE source END AS target
FROM {sql.conform(sql.COMBINED_LEDGERS)})"""

ARCHIVE_CLOSED_MONTHS = f"""
SELECT source, line_id, target, account_id, {sql.LEDGER_COLUMNS}
FROM {sql.recount(_ARCHIVED, "account_id, target")}"""

APPLY_BUDGET_CHANGES = f"""
SELECT account_id, coalesce({sql.number("typed")}, 500) AS budget, command_id, outcome
FROM (SELECT account_id, command_id,
        CASE WHEN command_id IS NULL THEN a.budget ELSE c.budget END AS typed,
        CASE WHEN a.account_id IS NULL THEN 'inserted' WHEN command_id IS NULL THEN 'kept'
             ELSE 'updated' END AS outcome
      FROM accounts a FULL JOIN {_latest_commands("'set_budget'")} c USING (account_id))"""
