"""Invoices that fell silent: unpaid, and without a payment attempt for 120 hours, while transactions stream in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.operators.compare import is_success_loose
from retry_analytics.operators.enrich import invoice_link_columns
from retry_analytics.streaming.common import stream_table
from retry_analytics.streaming.keyed import run_keyed

EXPIRY_HOURS = 120
EXPIRY_AS_OF = dt.datetime(2026, 3, 1)
EXPIRY_SCHEMA = "invoice_id STRING, last_attempt_at TIMESTAMP, expired_at TIMESTAMP, attempts BIGINT"


def expired_invoices(attempts: DataFrame, as_of: dt.datetime = EXPIRY_AS_OF, hours: int = EXPIRY_HOURS) -> DataFrame:
    """One row per invoice without a success whose latest attempt lies more than ``hours`` before ``as_of``."""
    span = dt.timedelta(hours=hours)
    latest = attempts.groupBy("invoice_id").agg(
        F.max("updated_at").alias("last_attempt_at"), F.count_distinct("id").alias("attempts"),
        F.bool_or(is_success_loose(F.col("status"))).alias("paid"),
    )
    silent = latest.where(~F.col("paid") & (F.col("last_attempt_at") < F.lit(as_of - span)))
    return silent.select("invoice_id", "last_attempt_at", (F.col("last_attempt_at") + F.lit(span)).alias("expired_at"), "attempts")


def run_expiry_stream(
    spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.datetime = EXPIRY_AS_OF, files_per_batch: int | None = None
) -> DataFrame:
    """Expired invoices over all transactions streamed so far.

    A new attempt moves an invoice's expiry and a payment takes it back, however late they arrive.
    """
    source = stream_table(spark, tables_dir, "payment_transactions", files_per_batch).where(F.col("updated_at") <= F.lit(as_of))
    invoice = invoice_link_columns(F.col("raw_json"))["linked_invoice_id"]
    attempts = source.select(invoice.alias("invoice_id"), "id", "status", "updated_at")
    return run_keyed(attempts, F.col("invoice_id"), lambda rows: expired_invoices(rows, as_of), "invoice_id", out_dir, EXPIRY_SCHEMA)
