"""Rehearsal of the hourly dispatcher over a whole schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retry_analytics.operators.dispatch import VELOCITY_CAP, VELOCITY_DAYS, idempotency_key


def _calls_before(sent: Column, hour: Column, days: int) -> Column:
    """Retries in ``sent`` (hour and number) from ``days`` before ``hour`` up to it."""
    start = hour - F.make_dt_interval(F.lit(days))
    return F.aggregate(sent, F.lit(0).cast("long"), lambda n, s: n + F.when((s["hour"] >= start) & (s["hour"] < hour), s["n"]).otherwise(0))


def dispatch_replay(schedule: DataFrame, cap: int = VELOCITY_CAP, days: int = VELOCITY_DAYS) -> DataFrame:
    """Each retry request of the open schedule, and whether the dispatcher would send it.

    Hours are played in order without earlier calls. A request is held back
    when ``cap`` requests of its invoice were sent in the ``days`` before its
    hour; those of one hour share their fate.

    Whether an hour is sent depends on all earlier ones, so each invoice's
    hours are folded in order. The fold sees one entry per invoice and hour,
    however many rows ask for it, and keeps only the hours it sent, of which
    there are at most ``cap`` in any such period.
    """
    hour = F.date_trunc("hour", "optimal_retry_at_utc").alias("scheduled_hour")
    requests = schedule.where("status is null or status = 'PENDING'").select("invoice_id", "attempt_number", hour).distinct()
    hours = requests.groupBy("invoice_id", F.col("scheduled_hour").alias("hour")).agg(F.count("*").alias("n"))
    in_order = hours.groupBy("invoice_id").agg(F.sort_array(F.collect_list(F.struct("hour", "n"))).alias("hours"))
    nothing = F.array().cast("array<struct<hour:timestamp,n:bigint>>")
    sent = F.aggregate("hours", nothing, lambda sent, h: F.when(_calls_before(sent, h["hour"], days) < cap, F.concat(sent, F.array(h))).otherwise(sent))
    calls = _calls_before(F.col("sent_hours"), F.col("scheduled_hour"), days)
    return requests.join(in_order.select("invoice_id", sent.alias("sent_hours")), "invoice_id").withColumn("calls_7d", calls).select(
        idempotency_key(F.col("invoice_id"), F.col("attempt_number"), F.col("scheduled_hour")).alias("idempotency_key"),
        "invoice_id", "attempt_number", "scheduled_hour", "calls_7d", (F.col("calls_7d") < cap).alias("sent"),
    )
