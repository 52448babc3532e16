"""DuckDB reference queries for the scoring streams after all requests have been processed."""

from pennytrail.plans import inputs_sql as sql
from pennytrail.plans.models_sql import SCORE_TRANSACTIONS, SCORED_REQUESTS

STREAM_SCORE_TRANSACTIONS = SCORE_TRANSACTIONS

STREAM_DAILY_CATEGORY_SPEND = f"""
SELECT account_id, requested_at::DATE AS request_day, count(*) AS n_scored, {sql.CATEGORY_SUMS}
FROM {SCORED_REQUESTS} WHERE status = 'scored' GROUP BY account_id, request_day"""
