"""Reference SQL (DuckDB dialect) for recovery, reconciliation, rollout and replay (see :mod:`payments`, :mod:`replay`)."""

from __future__ import annotations

from retry_analytics.operators.dispatch_sql import _MARKERS
from retry_analytics.operators.enrich_sql import json_text, strip_sql

_INVOICE = json_text("raw_json", "$.linked_invoices[0].invoice_id")
_STATUS = f"lower({strip_sql('status')})"

RECOVERY_COHORTS_SQL = f"""WITH seen AS (
  SELECT {_INVOICE} AS invoice_id, timezone('UTC', updated_at) AS seen_at, {_STATUS} AS status, coalesce(amount, 0) AS amount
  FROM payment_transactions WHERE timezone('UTC', updated_at) <= TIMESTAMP '2026-03-01'),
times AS (
  SELECT invoice_id, min(seen_at) FILTER (WHERE status = 'failure') AS failed_at, min(seen_at) FILTER (WHERE status = 'success') AS paid_at
  FROM seen WHERE invoice_id IS NOT NULL GROUP BY invoice_id),
invoices AS (
  SELECT t.invoice_id, failed_at, paid_at, max(amount) AS amount
  FROM times t JOIN seen s ON s.invoice_id = t.invoice_id AND s.seen_at = failed_at AND s.status = 'failure'
  WHERE paid_at IS NULL OR paid_at > failed_at GROUP BY ALL)
SELECT CAST(date_trunc('week', failed_at) AS DATE) AS week_start, days, count(*) AS invoices, sum(amount) AS amount_failed,
  count(*) FILTER (WHERE paid_at <= failed_at + to_hours(24 * days)) AS recovered,
  coalesce(sum(amount) FILTER (WHERE paid_at <= failed_at + to_hours(24 * days)), 0) AS amount_recovered,
  count(*) FILTER (WHERE paid_at <= failed_at + to_hours(24 * days)) / count(*) AS recovery_rate
FROM invoices, (SELECT unnest([1, 3, 7, 14, 28]) AS days)
WHERE date_trunc('week', failed_at) + to_days(CAST(7 + days AS INT)) <= TIMESTAMP '2026-03-01'
GROUP BY week_start, days"""

_BOOKED = f"""SELECT {_INVOICE} AS invoice_id, id AS txn_id, timezone('UTC', updated_at) AS paid_at
  FROM payment_transactions WHERE {_STATUS} = 'success'"""

PAYMENT_RECONCILIATION_SQL = f"""WITH booked AS (SELECT DISTINCT invoice_id, txn_id FROM ({_BOOKED}) WHERE invoice_id IS NOT NULL),
retried AS (SELECT DISTINCT invoice_id, txn_id FROM trigger_history WHERE api_response_status = 200 AND txn_id <> ''),
both_kinds AS (
  SELECT invoice_id, txn_id, b.txn_id IS NOT NULL AS is_booked, r.txn_id IS NOT NULL AS is_retried
  FROM booked b FULL JOIN retried r USING (invoice_id, txn_id))
SELECT invoice_id, count(*) AS payments, count_if(is_booked) AS booked, count_if(is_retried) AS retried,
  count_if(NOT is_booked) AS unbooked, count(*) > 1 AS double_charged, list_sort(list(txn_id)) AS txn_ids
FROM both_kinds GROUP BY invoice_id"""

_KEY = """invoice_id || '|' || CAST(attempt_number AS VARCHAR) || '|' || strftime(hour, '%Y-%m-%dT%H:00:00Z')"""
_PLANNED = "SELECT *, date_trunc('hour', timezone('UTC', optimal_retry_at_utc)) AS hour FROM dunning_schedule"

ROLLOUT_EFFECT_SQL = f"""WITH planned AS ({_PLANNED}),
calls AS (SELECT * FROM trigger_history WHERE error_message IS NULL OR error_message NOT IN ({_MARKERS})),
due AS (SELECT *, {_KEY} AS key FROM planned QUALIFY hour = min(hour) OVER (PARTITION BY invoice_id)),
invoices AS (
  SELECT invoice_id, hour, bool_or(key IN (SELECT idempotency_key FROM calls)) AS is_sent,
    NOT bool_or(key IN (SELECT idempotency_key FROM trigger_history)) AS is_held
  FROM due WHERE hour + INTERVAL 120 HOUR <= TIMESTAMP '2026-03-01' GROUP BY ALL),
paid AS (
  SELECT invoice_id, timezone('UTC', triggered_at) AS paid_at FROM calls WHERE api_response_status = 200
  UNION ALL SELECT invoice_id, paid_at FROM ({_BOOKED})),
outcomes AS (
  SELECT i.invoice_id, hour, is_sent, coalesce(bool_or(paid_at < hour + INTERVAL 120 HOUR), false) AS ok
  FROM invoices i LEFT JOIN paid p ON p.invoice_id = i.invoice_id
  WHERE is_sent OR is_held GROUP BY ALL HAVING coalesce(min(paid_at) >= hour, true)),
weeks AS (
  SELECT CAST(date_trunc('week', hour) AS DATE) AS week_start, count_if(is_sent) AS sent, count_if(is_sent AND ok) AS sent_paid,
    count_if(NOT is_sent) AS held, count_if(NOT is_sent AND ok) AS held_paid
  FROM outcomes GROUP BY ALL),
shares AS (SELECT *, sent_paid / nullif(sent, 0) AS p, held_paid / nullif(held, 0) AS q FROM weeks)
SELECT * EXCLUDE (p, q), p - q AS lift, 1.96 * sqrt(p * (1 - p) / nullif(sent, 0) + q * (1 - q) / nullif(held, 0)) AS margin FROM shares"""

DISPATCH_REPLAY_SQL = f"""WITH RECURSIVE requests AS (
  SELECT DISTINCT invoice_id, attempt_number, hour FROM ({_PLANNED}) WHERE status IS NULL OR status = 'PENDING'),
hours AS (
  SELECT invoice_id, hour, count(*) AS n, row_number() OVER (PARTITION BY invoice_id ORDER BY hour) AS step
  FROM requests GROUP BY invoice_id, hour),
replay AS (
  SELECT invoice_id, hour, step, CAST(0 AS BIGINT) AS calls, [{{'hour': hour, 'n': n}}] AS sent FROM hours WHERE step = 1
  UNION ALL
  SELECT invoice_id, hour, step, calls, CASE WHEN calls < 3 THEN list_append(sent, {{'hour': hour, 'n': n}}) ELSE sent END
  FROM (
    SELECT h.*, r.sent, CAST(coalesce(list_sum([s.n for s in r.sent if s.hour >= h.hour - INTERVAL 7 DAY]), 0) AS BIGINT) AS calls
    FROM replay r JOIN hours h ON h.invoice_id = r.invoice_id AND h.step = r.step + 1))
SELECT {_KEY} AS idempotency_key, invoice_id, attempt_number, hour AS scheduled_hour, calls AS calls_7d, calls < 3 AS sent
FROM requests JOIN replay USING (invoice_id, hour)"""

TRANSACTION_INTAKE_SQL = f"""WITH versions AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS row_count FROM payment_transactions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY coalesce({_STATUS} = 'in_progress', false), updated_at DESC NULLS LAST,
    date DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST, raw_json DESC NULLS LAST) = 1)
SELECT id, customer_id, timezone('UTC', date) AS date, timezone('UTC', updated_at) AS updated_at, status, amount, row_count,
  CASE WHEN updated_at IS NULL THEN 'updated_at' WHEN coalesce({strip_sql('status')}, '') = '' THEN 'status'
    WHEN raw_json IS NOT NULL AND NOT (json_valid(raw_json) AND json_type(CASE WHEN json_valid(raw_json) THEN raw_json END) = 'OBJECT')
    THEN 'raw_json' END AS rejected_for
FROM versions"""
