"""Intake, recovery, reconciliation, rollout and dispatch replay on small tables built here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from retry_analytics.operators.intake import is_json_object, take_in
from retry_analytics.operators.payments import payment_reconciliation, recovery_cohorts, rollout_effect
from retry_analytics.operators.replay import dispatch_replay

MONDAY = dt.datetime(2026, 1, 5)
TRANSACTION = "id string, customer_id string, date timestamp, updated_at timestamp, status string, amount double, raw_json string, gateway string"
CALL = "invoice_id string, idempotency_key string, triggered_at timestamp, api_response_status long, error_message string, txn_id string"
PLAN = "invoice_id string, attempt_number long, optimal_retry_at_utc timestamp, status string"


def hours(n: float) -> dt.datetime:
    return MONDAY + dt.timedelta(hours=n)


def paid(txn, invoice, at, status="success", amount=1.0):
    return (txn, "c", at, at, status, amount, f'{{"linked_invoices": [{{"invoice_id": "{invoice}"}}]}}', "g")


@pytest.mark.parametrize(("text", "whole"), [
    ('{"a": 1}', True), (" {} ", True), ('{"a": 1', False), ('{"a": 1} x', False), ('{"a": 1}]', False), ('{"a": 1}}', False),
    ('{"a": 1}, {"b": 2}', False), ('{}, "y": 1', False), ("[{}]", False), ("5", False), ("null", False), ("", False), (None, False),
])
def test_only_a_whole_object_counts_as_one(spark, text, whole):
    assert spark.createDataFrame([(text,)], "t string").select(is_json_object(F.col("t"))).first()[0] == whole


def test_intake_keeps_current_versions_and_sets_faults_aside(spark, scratch_dir):
    rows = [
        paid("a", "i", hours(1)), paid("a", "i", hours(9), " In_Progress "), paid("a", "i", hours(1)),
        paid("b", "i", hours(1), "failure"), paid("b", "i", hours(2), None),
        paid("c", "i", None, None),
        ("d", None, None, hours(1), "success", None, '{"linked_invoices": [{"invo', "g"),
        ("e", None, None, hours(1), "success", None, None, None),
    ]
    got = {r["id"]: (r["status"], r["row_count"], r["rejected_for"]) for r in take_in(spark.createDataFrame(rows, TRANSACTION), scratch_dir + "/in").collect()}
    assert got == {
        "a": ("success", 3, None), "b": (None, 2, "status"), "c": (None, 1, "updated_at"), "d": ("success", 1, "raw_json"), "e": ("success", 1, None),
    }
    clean = spark.read.parquet(scratch_dir + "/in/accepted")
    assert clean.columns == [c.split()[0] for c in TRANSACTION.split(", ")] and {r["id"] for r in clean.collect()} == {"a", "e"}
    assert {r["id"]: r["rejected_for"] for r in spark.read.parquet(scratch_dir + "/in/quarantine").collect()} == {
        "b": "status", "c": "updated_at", "d": "raw_json",
    }


def test_cohorts_by_hand(spark):
    rows = [
        paid("1", "slow", hours(0), "failure", 10.0), paid("2", "slow", hours(0), "failure", 30.0), paid("3", "slow", hours(5), "failure", 99.0),
        paid("4", "slow", hours(72), "success"),
        paid("5", "never", hours(1), "failure", None),
        paid("6", "first paid", hours(1), "success"), paid("7", "first paid", hours(2), "failure"),
        paid("8", "too late", hours(24 * 20), "failure"),
    ]
    got = recovery_cohorts(spark.createDataFrame(rows + rows, TRANSACTION), MONDAY + dt.timedelta(days=14)).orderBy("days").collect()
    assert [tuple(r) for r in got] == [
        (MONDAY.date(), 1, 2, 30.0, 0, 0.0, 0.0), (MONDAY.date(), 3, 2, 30.0, 1, 30.0, 0.5), (MONDAY.date(), 7, 2, 30.0, 1, 30.0, 0.5),
    ]


def test_charges_and_bookings_by_hand(spark):
    booked = spark.createDataFrame([paid("t1", "i", MONDAY), paid("t2", "i", MONDAY, "failure"), paid("t3", "j", MONDAY)], TRANSACTION)
    calls = [("i", "k", MONDAY, status, None, txn) for status, txn in [(200, "t1"), (200, "T9"), (500, "t8"), (200, ""), (200, None)]]
    got = payment_reconciliation(spark.createDataFrame(calls + calls, CALL), booked).orderBy("invoice_id").collect()
    assert [tuple(r) for r in got] == [("i", 2, 1, 2, 1, True, ["T9", "t1"]), ("j", 1, 1, 0, 0, False, ["t3"])]


def test_rollout_by_hand(spark):
    plans = [(i, 1, hours(10.5), "SENT") for i in ("sent paid", "sent", "held", "held paid", "dry", "paid before")]
    plans += [("sent", 2, hours(30), None), ("too new", 1, hours(400), None)]
    keys = {i: f"{i}|1|2026-01-05T10:00:00Z" for i, *_ in plans}
    calls = [
        ("sent paid", keys["sent paid"], hours(10.6), 200, None, "t"), ("sent", keys["sent"], hours(10.6), 402, "no", None),
        ("dry", keys["dry"], hours(10.6), None, "DRY_RUN", None),
    ]
    bills = [paid("1", "held paid", hours(129.9)), paid("2", "held", hours(130)), paid("3", "paid before", hours(9.9))]
    got = rollout_effect(
        spark.createDataFrame(plans, PLAN), spark.createDataFrame(calls, CALL), spark.createDataFrame(bills, TRANSACTION), hours(400)
    ).collect()
    assert [tuple(r) for r in got] == [(MONDAY.date(), 2, 1, 2, 1, 0.0, pytest.approx(1.96 * 0.5))]


def test_replay_equals_dispatching_hour_by_hour(spark):
    rng = np.random.default_rng(3)
    asked = [(f"i{rng.integers(5)}", int(rng.integers(1, 4)), hours(float(rng.integers(0, 900)) * 0.5)) for _ in range(300)]
    requests = {(i, n, at.replace(minute=0)) for i, n, at in asked}
    calls, sent = {}, {}
    for hour in sorted({at for *_, at in requests}):
        for i in {i for i, _, at in requests if at == hour}:
            calls[i, hour] = sum(n for (j, at), n in sent.items() if j == i and hour - dt.timedelta(days=7) <= at < hour)
            if calls[i, hour] < 3:
                sent[i, hour] = sum(j == i and at == hour for j, _, at in requests)
    rows = [(*a, s) for a, s in zip(asked, ["PENDING", None] * 150)] + [("i0", 9, hours(0), "SENT")]
    got = dispatch_replay(spark.createDataFrame(rows, PLAN)).collect()
    assert len(got) == len(requests) == len({r["idempotency_key"] for r in got})
    assert all(r["calls_7d"] == calls[r["invoice_id"], r["scheduled_hour"]] and r["sent"] == (r["calls_7d"] < 3) for r in got)
    assert 0 < sum(r["sent"] for r in got) < len(got)
