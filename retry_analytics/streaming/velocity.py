"""Trailing seven-day retry-call counts, kept current as audit rows stream in.

Each counted audit row (a real call) gets ``count_7d``: the counted rows of
its invoice with ``triggered_at`` in [its time − 7 days, its time]. The
count is a range window over the invoice's history, recomputed for the
invoices a micro-batch has rows of, so late rows update earlier counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retry_analytics.operators.dispatch import VELOCITY_DAYS, real_calls
from retry_analytics.streaming.common import stream_table
from retry_analytics.streaming.keyed import run_keyed

VELOCITY_SCHEMA = "invoice_id STRING, triggered_at TIMESTAMP, idempotency_key STRING, count_7d BIGINT"
MICROS_PER_DAY = 86_400_000_000


def counted_rows(history: DataFrame) -> DataFrame:
    return real_calls(history).where(F.col("triggered_at").isNotNull())


def trailing_counts(rows: DataFrame, days: int = VELOCITY_DAYS) -> DataFrame:
    """``count_7d`` per row: same-invoice rows within the trailing window, peers included."""
    w = (
        Window.partitionBy("invoice_id")
        .orderBy(F.unix_micros("triggered_at"))
        .rangeBetween(-days * MICROS_PER_DAY, Window.currentRow)
    )
    return rows.select(
        "invoice_id", "triggered_at", "idempotency_key", F.count(F.lit(1)).over(w).cast("long").alias("count_7d")
    )


def run_velocity_stream(spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    calls = counted_rows(stream_table(spark, tables_dir, "trigger_history", files_per_batch))
    source = calls.select("invoice_id", "triggered_at", "idempotency_key")
    return run_keyed(source, F.col("invoice_id"), trailing_counts, "invoice_id", out_dir, VELOCITY_SCHEMA)
