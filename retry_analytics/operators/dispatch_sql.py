"""Reference SQL (DuckDB dialect) for the dispatch queries (see :mod:`dispatch`)."""

from __future__ import annotations

from retry_analytics.functions.lookups import NON_CALL_MARKERS
from retry_analytics.operators.enrich_sql import _quote, json_string, json_text, strip_sql

HOUR_START = "2026-02-27 14:00:00"
AS_OF = "2026-02-27 14:20:00"

DUE_CTE = f"""due AS (
  SELECT * REPLACE (timezone('UTC', optimal_retry_at_utc) AS optimal_retry_at_utc, timezone('UTC', created_at) AS created_at)
  FROM dunning_schedule
  WHERE timezone('UTC', optimal_retry_at_utc) >= TIMESTAMP '{HOUR_START}'
    AND timezone('UTC', optimal_retry_at_utc) < TIMESTAMP '{HOUR_START}' + INTERVAL 1 HOUR
    AND (status IS NULL OR status = 'PENDING'))"""

_MARKERS = ", ".join(_quote(m) for m in NON_CALL_MARKERS)

COUNTS_CTE = f"""{DUE_CTE},
calls AS (
  SELECT invoice_id, count(*) AS n FROM trigger_history
  WHERE timezone('UTC', triggered_at) BETWEEN TIMESTAMP '{AS_OF}' - INTERVAL 7 DAY AND TIMESTAMP '{AS_OF}'
    AND (error_message IS NULL OR error_message NOT IN ({_MARKERS}))
  GROUP BY invoice_id),
counts AS (
  SELECT d.invoice_id, CAST(coalesce(c.n, 0) AS BIGINT) AS retry_count_7d
  FROM (SELECT DISTINCT invoice_id FROM due) d LEFT JOIN calls c ON d.invoice_id = c.invoice_id),
capped AS (
  SELECT d.invoice_id, d.optimal_retry_at_utc, d.attempt_number, c.retry_count_7d, c.retry_count_7d >= 3 AS capped
  FROM due d JOIN counts c ON d.invoice_id = c.invoice_id)"""

DUE_RETRIES_SQL = f"WITH {DUE_CTE} SELECT * FROM due"

ROLLING_RETRY_COUNTS_SQL = f"WITH {COUNTS_CTE} SELECT * FROM counts"

VELOCITY_CAP_SQL = f"WITH {COUNTS_CTE} SELECT * FROM capped"

IDEMPOTENT_OUTBOX_SQL = f"""WITH {COUNTS_CTE},
keyed AS (
  SELECT *, invoice_id || '|' || CAST(attempt_number AS VARCHAR) || '|' ||
    strftime(date_trunc('hour', optimal_retry_at_utc), '%Y-%m-%dT%H:00:00Z') AS idempotency_key
  FROM capped)
SELECT idempotency_key, min(invoice_id) AS invoice_id, min(attempt_number) AS attempt_number,
  min(date_trunc('hour', optimal_retry_at_utc)) AS scheduled_hour, bool_or(capped) AS capped
FROM keyed GROUP BY idempotency_key"""

MODEL_VS_REALITY_SQL = f"""WITH calls AS (
  SELECT row_number() OVER () AS call, idempotency_key, timezone('UTC', triggered_at) AS called,
    coalesce(api_response_status = 200, false) AS ok
  FROM trigger_history WHERE error_message IS NULL OR error_message NOT IN ({_MARKERS})),
planned AS (
  SELECT invoice_id || '|' || CAST(attempt_number AS VARCHAR) || '|' ||
    strftime(date_trunc('hour', timezone('UTC', optimal_retry_at_utc)), '%Y-%m-%dT%H:00:00Z') AS idempotency_key,
    timezone('UTC', created_at) AS created_at, max_prob, model_version_id
  FROM dunning_schedule),
matched AS (
  SELECT c.called, c.ok, p.max_prob, coalesce(p.model_version_id, 'unknown') AS version
  FROM calls c LEFT JOIN planned p ON p.idempotency_key = c.idempotency_key AND p.created_at <= c.called
  QUALIFY row_number() OVER (PARTITION BY c.call ORDER BY p.created_at DESC NULLS LAST, p.max_prob DESC NULLS LAST,
    p.model_version_id DESC NULLS LAST) = 1)
SELECT version AS model_version_id, CAST(called AS DATE) AS trigger_date, count(*) AS calls,
  count(*) FILTER (WHERE ok) AS succeeded, count(*) FILTER (WHERE ok) / count(*) AS success_rate,
  count(max_prob) AS scored, avg(max_prob) AS mean_predicted,
  avg(max_prob) - avg(CAST(ok AS INT)) FILTER (WHERE max_prob IS NOT NULL) AS gap
FROM matched GROUP BY ALL"""

_IS_OBJECT = "(json_valid(body) AND json_type(body) = 'OBJECT')"
_TXN = json_text("body", "$.transaction.id")

RESPONSE_NORMALIZE_SQL = f"""SELECT idempotency_key, http_status,
  CASE WHEN http_status = 200 THEN 'Payment collection success.'
    ELSE coalesce(
      CASE WHEN {_IS_OBJECT} THEN {json_string('body', '$.message')} END,
      CASE WHEN {_IS_OBJECT} THEN {json_string('body', '$.transaction.error_text')} END,
      CASE WHEN body IS NOT NULL AND body <> '' THEN substr(body, 1, 500) END,
      'HTTP ' || CAST(http_status AS VARCHAR)) END AS message,
  CASE WHEN http_status = 200 AND {_IS_OBJECT} AND {_TXN} IS NOT NULL AND {_TXN} <> '' THEN {strip_sql(_TXN)}
    ELSE '' END AS txn_id
FROM api_responses"""

_PROVIDER = "replace(lower(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.invoice.status') END), '-', '_')"

INVOICE_STATUS_RESOLVE_SQL = f"""SELECT r.invoice_id, r.http_status,
  CASE WHEN r.http_status = 200 THEN coalesce(m.status, 'unknown')
       WHEN r.http_status = 404 THEN 'cancelled' ELSE 'unknown' END AS status
FROM status_responses r
LEFT JOIN status_map m ON r.http_status = 200 AND {_PROVIDER.replace('body', 'r.body')} = m.provider_status
WHERE r.invoice_id IS NOT NULL AND {strip_sql('r.invoice_id')} <> ''"""

TRIGGER_CTE = f"""{COUNTS_CTE},
keyed AS (
  SELECT *, invoice_id || '|' || CAST(attempt_number AS VARCHAR) || '|' ||
    strftime(date_trunc('hour', optimal_retry_at_utc), '%Y-%m-%dT%H:00:00Z') AS idempotency_key
  FROM capped),
outbox AS (
  SELECT idempotency_key, min(invoice_id) AS invoice_id, min(attempt_number) AS attempt_number,
    min(optimal_retry_at_utc) AS optimal_retry_at_utc, bool_or(capped) AS capped
  FROM keyed GROUP BY idempotency_key),
responses AS (
  SELECT idempotency_key, min({{'s': http_status, 'm': message, 't': txn_id}}) AS r
  FROM ({RESPONSE_NORMALIZE_SQL}) GROUP BY idempotency_key),
audit AS (
  SELECT o.*, r.r.s AS http_status, r.r.m AS resp_message, r.r.t AS resp_txn,
    CASE WHEN o.capped THEN 'VELOCITY_CAP_7D' WHEN r.r.s = 200 THEN 'Success'
         WHEN r.r.s IS NOT NULL THEN 'Failed' ELSE 'Error' END AS status,
    CASE WHEN o.capped THEN 'VELOCITY_CAP_7D' WHEN r.r.s IS NOT NULL THEN r.r.m
         ELSE 'call_retry_api not implemented' END AS message
  FROM outbox o LEFT JOIN responses r ON o.idempotency_key = r.idempotency_key)"""

TRIGGER_JOB_SQL = f"""WITH {TRIGGER_CTE}
SELECT invoice_id, optimal_retry_at_utc, TIMESTAMP '{AS_OF}' AS triggered_at, idempotency_key,
  CAST(CASE WHEN NOT capped THEN http_status END AS BIGINT) AS api_response_status,
  CASE WHEN status <> 'Success' THEN message END AS error_message, status, message,
  CASE WHEN NOT capped AND http_status IS NOT NULL THEN resp_txn END AS txn_id,
  CAST(attempt_number AS BIGINT) AS attempt_number, CAST(NULL AS VARCHAR) AS comment_status
FROM audit"""

TRIGGER_RUN_SUMMARY_SQL = f"""WITH {TRIGGER_CTE}
SELECT CAST(count(*) AS BIGINT) AS total, CAST(0 AS BIGINT) AS dry_run,
  CAST(count_if(status = 'VELOCITY_CAP_7D') AS BIGINT) AS capped, CAST(count_if(status = 'Success') AS BIGINT) AS success,
  CAST(count_if(status IN ('Failed', 'Error')) AS BIGINT) AS failed
FROM audit"""

SCHEDULE_STATUS_UPDATE_SQL = f"""WITH calls AS (
  SELECT * FROM trigger_history
  WHERE timezone('UTC', triggered_at) <= TIMESTAMP '2026-03-01' AND (error_message IS NULL OR error_message NOT IN ({_MARKERS}))),
paid AS (
  SELECT invoice_id FROM calls WHERE api_response_status = 200
  UNION
  SELECT {json_text('raw_json', '$.linked_invoices[0].invoice_id')} FROM payment_transactions
  WHERE timezone('UTC', updated_at) <= TIMESTAMP '2026-03-01' AND lower({strip_sql('status')}) = 'success')
SELECT * REPLACE (CASE
    WHEN status <> 'PENDING' THEN status
    WHEN invoice_id || '|' || CAST(attempt_number AS VARCHAR) || '|' ||
      strftime(date_trunc('hour', timezone('UTC', optimal_retry_at_utc)), '%Y-%m-%dT%H:00:00Z') IN (SELECT idempotency_key FROM calls) THEN 'TRIGGERED'
    WHEN invoice_id IN (SELECT invoice_id FROM paid WHERE invoice_id IS NOT NULL) THEN 'CANCELLED_PAID'
    ELSE status END AS status)
FROM dunning_schedule"""
