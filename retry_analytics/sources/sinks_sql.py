"""Reference SQL (DuckDB dialect) for what the sinks give back when read."""

from __future__ import annotations

SHADOW_LOG_CSV_ROUNDTRIP_SQL = """SELECT nullif(inference_run_id, '') AS inference_run_id, nullif(invoice_id, '') AS invoice_id,
  nullif(customer_id, '') AS customer_id, date_trunc('second', timezone('UTC', inference_run_at)) AS inference_run_at,
  nullif(model_version_id, '') AS model_version_id, current_attempt_no, snapshot_hour, days_into_dunning,
  date_trunc('second', timezone('UTC', suggested_optimal_retry_at)) AS suggested_optimal_retry_at, suggested_max_prob,
  nullif(raw_features_snapshot, '') AS raw_features_snapshot
FROM shadow_log"""
