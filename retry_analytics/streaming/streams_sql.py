"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs over whole tables."""

from __future__ import annotations

from retry_analytics.functions.lookups import NON_CALL_MARKERS
from retry_analytics.operators.enrich_sql import _quote, active_sql, json_text, strip_sql

DUE_RETRIES_STREAM_SQL = """SELECT date_trunc('hour', timezone('UTC', optimal_retry_at_utc)) AS window_start, invoice_id,
  timezone('UTC', optimal_retry_at_utc) AS optimal_retry_at_utc, attempt_number, inference_run_id, status
FROM dunning_schedule
WHERE (status IS NULL OR status = 'PENDING') AND optimal_retry_at_utc IS NOT NULL"""

RETRY_VELOCITY_STREAM_SQL = f"""SELECT invoice_id, t AS triggered_at, idempotency_key,
  CAST(count(*) OVER (PARTITION BY invoice_id ORDER BY t RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS BIGINT)
    AS count_7d
FROM (SELECT *, timezone('UTC', triggered_at) AS t FROM trigger_history
      WHERE triggered_at IS NOT NULL AND (error_message IS NULL OR error_message NOT IN ({", ".join(_quote(m) for m in NON_CALL_MARKERS)})))"""

ATTEMPTS_STREAM_LATEST_STATE_SQL = active_sql(columns=(
    "linked_invoice_id, txn_id, updated_at, first_attempt_at, invoice_attempt_count, Decline_code_norm, "
    "advice_code_group, card_status, invoice_attempt_no, amount"
))

DUNNING_EXPIRY_STREAM_SQL = f"""SELECT * FROM (
  SELECT {json_text('raw_json', '$.linked_invoices[0].invoice_id')} AS invoice_id, timezone('UTC', max(updated_at)) AS last_attempt_at,
    timezone('UTC', max(updated_at)) + INTERVAL 120 HOUR AS expired_at, count(DISTINCT id) AS attempts
  FROM payment_transactions WHERE timezone('UTC', updated_at) <= TIMESTAMP '2026-03-01'
  GROUP BY 1 HAVING invoice_id IS NOT NULL AND NOT bool_or(lower({strip_sql("coalesce(status, '')")}) = 'success'))
WHERE last_attempt_at < TIMESTAMP '2026-02-24'"""
