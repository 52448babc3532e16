"""DuckDB reference queries for the jobs in `plans.ledgers`."""

from pennytrail.plans import inputs_sql as sql

CONFORM_LEDGER = f"""
SELECT line_id, account_id, {sql.LEDGER_COLUMNS} FROM {sql.conform("history_expenses")}"""

LOAD_LEDGER = f"""
SELECT line_id, account_id, {sql.LEDGER_COLUMNS}
FROM {sql.recount(sql.conform("current_expenses"))}"""

UNION_HISTORY = f"""
SELECT source, line_id, account_id, {sql.LEDGER_COLUMNS}
FROM {sql.recount(sql.conform(sql.COMBINED_LEDGERS))}"""

LEDGER_SUMMARY = f"""
SELECT account_id, count(line_id) AS n_expenses, coalesce(sum(amount), 0) AS total_spend,
    coalesce(avg(amount), 0) AS mean_spend
FROM {sql.conform("current_expenses")} FULL JOIN accounts USING (account_id)
GROUP BY account_id"""

LEDGER_QUALITY_REPORT = f"""
WITH parsed AS (
    SELECT source, account_id, coalesce({sql.strip("expense_name")}, '') AS name,
        {sql.number("amount")} AS price, {sql.month("txn_date")} AS txn_month,
        {sql.decimal_hour("txn_time")} AS hour_decimal, {sql.number("frequency")} AS supplied,
        trunc({sql.number("expense_id")})::BIGINT AS id
    FROM {sql.COMBINED_LEDGERS})
SELECT source, account_id, count(*) AS n_rows,
    count(*) FILTER (name = '') AS n_blank_name,
    count(*) - count(price) AS n_bad_amount,
    count(*) - count(txn_month) AS n_bad_date,
    count(*) - count(hour_decimal) AS n_bad_time,
    count(*) - count(price + hour_decimal) AS n_incomplete,
    count(txn_month) FILTER (name <> '' AND supplied IS DISTINCT FROM counted) AS n_stale_frequency,
    count(id) - count(DISTINCT id) AS n_repeated_id
FROM (SELECT *, count(*) OVER (PARTITION BY source, account_id, name, txn_month) AS counted
      FROM parsed)
GROUP BY source, account_id"""

MONTHLY_FREQUENCY = f"""
SELECT account_id, expense_name, txn_month, count(*) AS frequency
FROM {sql.prepare("history_expenses")}
WHERE expense_name <> '' AND txn_month IS NOT NULL
GROUP BY account_id, expense_name, txn_month"""

VALIDATED_SUBMISSIONS = f"""(
SELECT submission_id, account_id, submitted_at,
    CASE WHEN coalesce(name, '') = '' THEN 'blank_name'
         WHEN coalesce(price, 0) <= 0 THEN 'bad_amount'
         WHEN bought_on IS NULL THEN 'bad_date'
         WHEN minutes IS NULL THEN 'bad_time' END AS reject_reason,
    CASE WHEN reject_reason IS NULL THEN name END AS expense_name,
    CASE WHEN reject_reason IS NULL THEN price END AS amount,
    CASE WHEN reject_reason IS NULL THEN bought_on::VARCHAR END AS txn_date,
    CASE WHEN reject_reason IS NULL THEN printf('%02d:%02d', minutes // 60, minutes % 60)
        END AS txn_time
FROM (SELECT DISTINCT submission_id, account_id, submitted_at,
        {sql.strip("expense_name")} AS name, {sql.number("amount")} AS price,
        CASE WHEN txn_date IS NULL THEN submitted_at::DATE ELSE {sql.day("txn_date")}
            END AS bought_on,
        CASE WHEN txn_time IS NULL THEN hour(submitted_at) * 60 + minute(submitted_at)
            ELSE {sql.minute_of_day("txn_time")} END AS minutes
      FROM expense_submissions))"""

VALIDATE_TRANSACTIONS = f"SELECT * EXCLUDE (submitted_at) FROM {VALIDATED_SUBMISSIONS}"

RESOLVE_BUDGETS = f"""
SELECT account_id, coalesce(typed, 500) AS budget, typed IS NULL AS defaulted,
    CASE WHEN typed > 0 THEN typed ELSE 500 END AS positive_budget
FROM (SELECT account_id, {sql.number("budget")} AS typed FROM accounts)
FULL JOIN (SELECT DISTINCT account_id FROM {sql.COMBINED_LEDGERS}) USING (account_id)"""

PREPARE_TRANSACTIONS = f"""
SELECT line_id, account_id, expense_name, txn_month, amount, hour_decimal, frequency
FROM {sql.prepare("history_expenses")}"""

SPEND_FEATURES = f"""
SELECT line_id, account_id, budget, {sql.FEATURES}, amount + hour_decimal IS NOT NULL AS complete
FROM {sql.HISTORY_FEATURES}"""

_ZSCORES = ",".join(f"""
    CASE WHEN max({name}) OVER own - min({name}) OVER own > 1e-12 * max(abs({name})) OVER own
         THEN ({name} - avg({name}) OVER own) / stddev_pop({name}) OVER own
         ELSE 0 END AS z_{name}""" for name in sql.FEATURES.split(", "))

STANDARDIZE_FEATURES = f"""
SELECT line_id, account_id, {_ZSCORES}
FROM ({SPEND_FEATURES}) WHERE complete WINDOW own AS (PARTITION BY account_id)"""
