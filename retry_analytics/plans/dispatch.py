"""The hourly dispatch job.

Schedule rows due this hour → traffic split → 7-day call counts and the
velocity cap → idempotent outbox with send-not-before times → audit rows
from recorded payment responses → appended trigger log and a run summary.
The job writes what should be sent; it never calls the payment service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.operators.dispatch import (
    DEFAULT_DUE_AS_OF,
    TRIGGER_LOG_COLUMNS,
    TRIGGER_LOG_SCHEMA,
    VELOCITY_CAP,
    due_retries,
    idempotent_outbox,
    outbox_send_times,
    rolling_retry_counts,
    traffic_split,
    trigger_audit_rows,
    trigger_run_summary,
    velocity_cap,
)
from retry_analytics.sources.sinks import append_table, append_with_schema, path_exists, read_with_schema
from retry_analytics.sources.tables import Tables


def outbox_for_hour(t: Tables, as_of=DEFAULT_DUE_AS_OF, pct: float = 100.0, cap: int = VELOCITY_CAP, seed: int = 42) -> DataFrame:
    """One row per idempotency key due this hour, with its cap flag."""
    due = traffic_split(due_retries(t.dunning_schedule, as_of), pct, seed)
    counts = rolling_retry_counts(due, t.trigger_history, as_of)
    return idempotent_outbox(velocity_cap(due, counts, cap))


def trigger_rows(t: Tables, as_of=DEFAULT_DUE_AS_OF, pct: float = 100.0, cap: int = VELOCITY_CAP,
                 dry_run: bool = False, seed: int = 42) -> DataFrame:
    """Audit rows of one dispatch run, one per idempotency key."""
    outbox = outbox_for_hour(t, as_of, pct, cap, seed)
    return trigger_audit_rows(outbox, t.api_responses, as_of, dry_run).select(*TRIGGER_LOG_COLUMNS)


def trigger_job(
    t: Tables,
    out_dir: str,
    as_of=DEFAULT_DUE_AS_OF,
    pct: float = 100.0,
    cap: int = VELOCITY_CAP,
    dry_run: bool = False,
    seed: int = 42,
    run_id: str = "run",
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Run the dispatch hour: write the outbox (with send times) and append the audit rows.

    Returns the stored audit rows, the stored outbox and the run summary.
    The outbox is written once per run id, keyed by idempotency key, so a
    restarted run rewrites the same keys.
    """
    spark = t.spark
    outbox = outbox_for_hour(t, as_of, pct, cap, seed)
    staged = f"{out_dir}/runs/{run_id}"
    outbox.write.mode("overwrite").parquet(f"{staged}/outbox_keys")
    outbox = spark.read.parquet(f"{staged}/outbox_keys")
    times = outbox_send_times(outbox, as_of, seed=seed)
    outbox.join(times, "idempotency_key", "left").write.mode("overwrite").parquet(f"{staged}/outbox")
    audit = trigger_audit_rows(outbox, t.api_responses, as_of, dry_run).select(*TRIGGER_LOG_COLUMNS)
    audit.write.mode("overwrite").parquet(f"{staged}/audit")
    audit = spark.read.parquet(f"{staged}/audit")
    append_with_schema(audit, f"{out_dir}/trigger_log", TRIGGER_LOG_SCHEMA)
    return audit, spark.read.parquet(f"{staged}/outbox"), trigger_run_summary(audit)


OUTBOX_SCHEMA = (
    "idempotency_key STRING, invoice_id STRING, attempt_number BIGINT, scheduled_hour TIMESTAMP, capped BOOLEAN, "
    "send_order BIGINT, not_before TIMESTAMP"
)


def store_outbox(t: Tables, path: str, as_of=DEFAULT_DUE_AS_OF, seed: int = 42, **kw) -> DataFrame:
    """Add this hour's requests to the stored outbox and read the whole table back.

    A key that is already stored keeps its row, whatever a later run computes
    for it. Capped requests have no send order and no time to be sent at.
    """
    spark = t.spark
    outbox = outbox_for_hour(t, as_of, seed=seed, **kw)
    times = outbox_send_times(outbox, as_of, seed=seed).select("idempotency_key", "send_order", "not_before")
    columns = [c.split()[0] for c in OUTBOX_SCHEMA.split(", ")]
    rows = outbox.join(times, "idempotency_key", "left").select(*columns)
    if path_exists(spark, path):
        rows = rows.join(read_with_schema(spark, path, OUTBOX_SCHEMA).select("idempotency_key"), "idempotency_key", "left_anti")
    append_table(rows.select(*columns), path)
    return read_with_schema(spark, path, OUTBOX_SCHEMA)


def trigger_log_after_append(t: Tables, out_dir: str, as_of=DEFAULT_DUE_AS_OF, **kw) -> DataFrame:
    """Copy the stored history into a log at ``out_dir``, append one run, read it all back."""
    spark = t.spark
    log_path = f"{out_dir}/trigger_log"
    append_with_schema(t.trigger_history, log_path, TRIGGER_LOG_SCHEMA)
    trigger_job(t, out_dir, as_of, **kw)
    return read_with_schema(spark, log_path, TRIGGER_LOG_SCHEMA)


__all__ = ["trigger_job", "trigger_rows", "outbox_for_hour", "trigger_log_after_append", "F"]
