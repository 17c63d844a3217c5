"""What became of failed invoices: recovery over time, charges against bookings, and the effect of sending retries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.columns import strip_ws
from retry_analytics.operators.compare import is_success_loose
from retry_analytics.operators.dispatch import idempotency_key, real_calls
from retry_analytics.operators.enrich import invoice_link_columns

DEFAULT_AS_OF = dt.datetime(2026, 3, 1)
COHORT_DAYS = (1, 3, 7, 14, 28)
#: How long after a retry was due a payment still counts as its effect.
EFFECT_HOURS = 120


def _invoice_id() -> Column:
    return invoice_link_columns(F.col("raw_json"))["linked_invoice_id"].alias("invoice_id")


def booked_payments(transactions: DataFrame) -> DataFrame:
    """Successful transactions with the invoice they paid: ``invoice_id``, ``txn_id`` and ``paid_at``."""
    paid = transactions.where(is_success_loose(F.col("status")))
    return paid.select(_invoice_id(), F.col("id").alias("txn_id"), F.col("updated_at").alias("paid_at")).where("invoice_id is not null")


def recovery_cohorts(transactions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: Sequence[int] = COHORT_DAYS) -> DataFrame:
    """Per week of first failure, how many invoices and how much money were paid within each of ``days``.

    An invoice belongs to the week (from Monday, UTC) of its earliest failure,
    unless it was paid by then. A week shows only the periods that all its
    invoices have had by ``as_of``, so its rates do not fall as days grow.
    """
    status = F.lower(strip_ws(F.col("status")))
    amount = F.coalesce("amount", F.lit(0.0))
    seen = transactions.where(F.col("updated_at") <= F.lit(as_of)).select(_invoice_id(), "updated_at", status.alias("status"), amount.alias("amount"))
    # The least pair of time and negated amount is the earliest failure, with the highest amount at that instant.
    failure = F.min(F.when(F.col("status") == "failure", F.struct("updated_at", (-F.col("amount")).alias("minus"))))
    invoices = (
        seen.where("invoice_id is not null").groupBy("invoice_id")
        .agg(failure.alias("failure"), F.min(F.when(F.col("status") == "success", F.col("updated_at"))).alias("paid_at"))
        .where("failure is not null and (paid_at is null or paid_at > failure.updated_at)")
        .select(F.col("failure.updated_at").alias("failed_at"), (-F.col("failure.minus")).alias("amount"), "paid_at")
    )

    def within(n: int) -> Column:
        return F.coalesce(F.col("paid_at") <= F.col("failed_at") + F.make_dt_interval(F.lit(n)), F.lit(False))

    weeks = invoices.groupBy(F.to_date(F.date_trunc("week", "failed_at")).alias("week_start")).agg(
        F.count("*").alias("invoices"), F.sum("amount").alias("amount_failed"),
        *[F.count_if(within(n)).alias(f"recovered_{n}") for n in days],
        *[F.sum(F.when(within(n), F.col("amount")).otherwise(0.0)).alias(f"amount_{n}") for n in days],
    )
    periods = F.array(*[
        F.struct(F.lit(n).alias("days"), F.col(f"recovered_{n}").alias("recovered"), F.col(f"amount_{n}").alias("amount_recovered")) for n in days
    ])
    watched = F.date_add("week_start", F.col("p.days") + 7).cast("timestamp") <= F.lit(as_of)
    return weeks.withColumn("p", F.explode(periods)).where(watched).select(
        "week_start", "p.days", "invoices", "amount_failed", "p.recovered", "p.amount_recovered",
        (F.col("p.recovered") / F.col("invoices")).alias("recovery_rate"),
    )


def payment_reconciliation(history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per invoice, its payments in the billing data and in the retry log, matched by transaction id.

    More than one payment means the customer was charged twice; a retried
    payment that is not booked for its invoice was collected but never recorded.
    """
    retried = history.where("api_response_status = 200 and txn_id <> '' and invoice_id is not null")
    both = booked_payments(transactions).select("invoice_id", "txn_id", F.lit(True).alias("booked"), F.lit(False).alias("retried")).union(
        retried.select("invoice_id", "txn_id", F.lit(False), F.lit(True))
    )
    payments = both.groupBy("invoice_id", "txn_id").agg(F.bool_or("booked").alias("booked"), F.bool_or("retried").alias("retried"))
    return payments.groupBy("invoice_id").agg(
        F.count("*").alias("payments"), F.count_if("booked").alias("booked"), F.count_if("retried").alias("retried"),
        F.count_if(~F.col("booked")).alias("unbooked"), (F.count("*") > 1).alias("double_charged"),
        F.sort_array(F.collect_list("txn_id")).alias("txn_ids"),
    )


def rollout_effect(schedule: DataFrame, history: DataFrame, transactions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per week, how often invoices were paid after their first due retry was sent, against those it was held back from.

    An invoice counts once, at the hour of its earliest retry time: as sent if
    the log has a real call for a retry due then, as held if the log has
    nothing about one. Dry runs, capped retries and invoices paid before that
    hour are left out, as are those whose 120 hours are not over at ``as_of``.
    ``margin`` is half the width of the 95 % interval of ``lift``.
    """
    hour = F.date_trunc("hour", "optimal_retry_at_utc")
    key = idempotency_key(F.col("invoice_id"), F.col("attempt_number"), F.col("optimal_retry_at_utc"))
    due = schedule.groupBy("invoice_id", hour.alias("due_hour")).agg(F.collect_set(key).alias("keys"))
    effect = F.make_dt_interval(hours=F.lit(EFFECT_HOURS))
    first = due.groupBy("invoice_id").agg(F.min(F.struct("due_hour", "keys")).alias("first")).select("invoice_id", "first.*")
    first = first.where(F.col("due_hour") + effect <= F.lit(as_of))

    logged = history.select("idempotency_key", F.lit(False).alias("called")).union(real_calls(history).select("idempotency_key", F.lit(True)))
    logged = logged.groupBy(F.col("idempotency_key").alias("key")).agg(F.bool_or("called").alias("called"))
    grouped = (
        first.select("invoice_id", "due_hour", F.explode("keys").alias("key")).join(logged, "key", "left")
        .groupBy("invoice_id", "due_hour").agg(F.bool_or("called").alias("called"))
        .select("invoice_id", "due_hour", F.coalesce("called", F.lit(False)).alias("sent"), F.col("called").isNull().alias("held"))
        .where("sent or held")
    )
    charged = real_calls(history).where("api_response_status = 200").select("invoice_id", F.col("triggered_at").alias("paid_at"))
    paid = charged.union(booked_payments(transactions).select("invoice_id", "paid_at")).where(F.col("paid_at") < F.lit(as_of))
    outcomes = grouped.join(paid, "invoice_id", "left").groupBy("invoice_id", "due_hour", "sent").agg(
        F.min("paid_at").alias("first_paid_at")
    ).where("first_paid_at is null or first_paid_at >= due_hour")
    in_time = F.coalesce(F.col("first_paid_at") < F.col("due_hour") + effect, F.lit(False))
    weeks = outcomes.groupBy(F.to_date(F.date_trunc("week", "due_hour")).alias("week_start")).agg(
        F.count_if("sent").alias("sent"), F.count_if(F.col("sent") & in_time).alias("sent_paid"),
        F.count_if(~F.col("sent")).alias("held"), F.count_if(~F.col("sent") & in_time).alias("held_paid"),
    )
    p, q = F.try_divide("sent_paid", "sent"), F.try_divide("held_paid", "held")
    spread = F.try_divide(p * (1 - p), "sent") + F.try_divide(q * (1 - q), "held")
    return weeks.select("*", (p - q).alias("lift"), (1.96 * F.sqrt(spread)).alias("margin"))
