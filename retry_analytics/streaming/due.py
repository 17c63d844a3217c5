"""Due retries as a stream: every pending schedule row, tagged with its UTC hour.

Stateless: each row is emitted once, in the hourly window containing its
retry time, as schedule rows arrive. The file sink and the checkpoint give
exactly-once output across restarts, and unlike polling the current hour a
missed hour is never lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.streaming.common import run_until_caught_up, stream_table

DUE_STREAM_COLUMNS = ["window_start", "invoice_id", "optimal_retry_at_utc", "attempt_number", "inference_run_id", "status"]
DUE_STREAM_SCHEMA = (
    "window_start TIMESTAMP, invoice_id STRING, optimal_retry_at_utc TIMESTAMP, attempt_number BIGINT, "
    "inference_run_id STRING, status STRING"
)


def due_rows(schedule: DataFrame) -> DataFrame:
    pending = F.col("status").isNull() | (F.col("status") == "PENDING")
    return schedule.where(pending & F.col("optimal_retry_at_utc").isNotNull()).select(
        F.window("optimal_retry_at_utc", "1 hour").start.alias("window_start"),
        "invoice_id", "optimal_retry_at_utc", "attempt_number", "inference_run_id", "status",
    )


def run_due_stream(spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the sink's contents."""
    src = stream_table(spark, tables_dir, "dunning_schedule", files_per_batch)
    sink = f"{out_dir}/due"
    run_until_caught_up(due_rows(src).writeStream.format("parquet").option("path", sink), f"{out_dir}/checkpoint")
    return spark.read.schema(DUE_STREAM_SCHEMA).parquet(sink)
