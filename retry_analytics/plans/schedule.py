"""Keeps the stored retry schedule up to date with what was dispatched and paid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.operators.compare import is_success_loose
from retry_analytics.operators.dispatch import idempotency_key, real_calls
from retry_analytics.operators.enrich import invoice_link_columns
from retry_analytics.sources.sinks import read_partitioned, replace_partitions
from retry_analytics.sources.tables import Tables

DEFAULT_AS_OF = dt.datetime(2026, 3, 1)


def closed_schedule(schedule: DataFrame, history: DataFrame, transactions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The schedule with open rows closed where their retry was called or their invoice paid by ``as_of``.

    Only ``status`` changes, and only where it is null or 'PENDING'. A called
    retry is 'TRIGGERED', whether or not its invoice was paid.
    """
    calls = real_calls(history).where(F.col("triggered_at") <= F.lit(as_of))
    called = calls.select(F.col("idempotency_key").alias("_key")).distinct().withColumn("_called", F.lit(True))
    booked = transactions.where((F.col("updated_at") <= F.lit(as_of)) & is_success_loose(F.col("status")))
    paid = (
        calls.where("api_response_status = 200").select("invoice_id")
        .union(booked.select(invoice_link_columns(F.col("raw_json"))["linked_invoice_id"]))
        .where("invoice_id is not null").distinct().withColumn("_paid", F.lit(True))
    )
    key = idempotency_key(F.col("invoice_id"), F.col("attempt_number"), F.col("optimal_retry_at_utc"))
    is_open = F.col("status").isNull() | (F.col("status") == "PENDING")
    status = F.when(is_open & F.col("_called"), "TRIGGERED").when(is_open & F.col("_paid"), "CANCELLED_PAID").otherwise(F.col("status"))
    marked = schedule.withColumn("_key", key).join(called, "_key", "left").join(paid, "invoice_id", "left")
    return marked.withColumn("status", status).select(schedule.columns)


def update_schedule(t: Tables, location: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Close rows of the schedule stored at ``location`` and return the table as it is then.

    The first run stores the schedule table there. Later ones rewrite only the
    retry dates in which a status changes; with none, nothing is written.
    """
    schema = t.dunning_schedule.schema
    stored = read_partitioned(t.spark, location, schema)
    if stored is None:
        replace_partitions(closed_schedule(t.dunning_schedule, t.trigger_history, t.payment_transactions, as_of), location, "retry_date")
        return read_partitioned(t.spark, location, schema)
    still_open = stored.where("status is null or status = 'PENDING'")
    now_closed = closed_schedule(still_open, t.trigger_history, t.payment_transactions, as_of).where("status <> 'PENDING'")
    dates = [row["retry_date"] for row in now_closed.select("retry_date").distinct().collect()]
    if dates:
        touched = stored.where(F.col("retry_date").isin(dates))
        replace_partitions(closed_schedule(touched, t.trigger_history, t.payment_transactions, as_of), location, "retry_date")
    return read_partitioned(t.spark, location, schema)
