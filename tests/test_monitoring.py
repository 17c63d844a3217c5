"""Timing of attempts, drift, choice of calibration and the stored schedule, on small tables built here."""

from __future__ import annotations

import datetime as dt
import json
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from retry_analytics.operators.calibration import calibration_tuning, sigmoid_fit
from retry_analytics.operators.drift import feature_drift, logged_features
from retry_analytics.operators.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from retry_analytics.operators.timing import nearest_suggestions
from retry_analytics.plans.schedule import update_schedule
from retry_analytics.sources import sinks

DAY = dt.datetime(2026, 2, 1)


def test_nearest_suggestion_equals_trying_all(spark):
    """Random times on a coarse grid, so that equal times and distances come often."""
    rng = np.random.default_rng(6)
    attempts = [(f"i{rng.integers(6)}", i, DAY + dt.timedelta(hours=int(rng.integers(60)))) for i in range(150)]
    plans = [
        (f"i{rng.integers(7)}", DAY + dt.timedelta(hours=int(a)), DAY + dt.timedelta(hours=int(b)), [None, 0.25, 0.5][rng.integers(3)])
        for a, b in rng.integers(0, 60, (120, 2))
    ]
    wanted = {}
    for invoice, attempt, at in attempts:
        known = [(abs(at - due), -1 if score is None else score) for i, made, due, score in plans if i == invoice and made < at]
        if known:
            near = min(d for d, _ in known)
            wanted[attempt] = (near, max(s for d, s in known if d == near))
    got = nearest_suggestions(
        spark.createDataFrame(attempts, "invoice_id string, attempt_id long, at timestamp"),
        spark.createDataFrame(plans + plans[:9], "invoice_id string, made_at timestamp, due_at timestamp, score double"),
    ).collect()
    assert {r["attempt_id"]: (abs(r["at"] - r["due_at"]), -1 if r["score"] is None else r["score"]) for r in got} == wanted
    assert len(got) == len(wanted)


def features(spark, rows):
    types = ", ".join(f"{c} {'string' if c in CATEGORICAL_FEATURES else 'double'}" for c in FEATURES)
    base = {c: "x" if c in CATEGORICAL_FEATURES else 0.0 for c in FEATURES}
    return spark.createDataFrame([tuple((base | r)[c] for c in FEATURES) for r in rows], types)


def test_drift_equals_plain_distances(spark):
    rng = np.random.default_rng(7)
    old = [{"gateway": str(rng.choice(["a", "b", "B"])), "hour_sin": float(rng.integers(5)) / 4} for _ in range(40)]
    new = {d: [{"gateway": str(rng.choice(["b", "c"])), "hour_sin": float(rng.integers(-1, 7)) / 4} for _ in range(9 + d)] for d in (1, 2)}
    logged = [features(spark, rows).withColumn("run_date", F.lit(dt.date(2026, 2, d))) for d, rows in new.items()]
    got = {(r["run_date"].day, r["feature"]): r for r in feature_drift(features(spark, old), logged[0].union(logged[1])).collect()}
    assert len(got) == 2 * len(FEATURES)
    for d, rows in new.items():
        def share(part, c, test):
            return sum(test(r[c]) for r in part) / len(part)

        kinds = {r["gateway"] for r in old + rows}
        gap = sum(abs(share(rows, "gateway", k.__eq__) - share(old, "gateway", k.__eq__)) for k in kinds) / 2
        steps = {r["hour_sin"] for r in old + rows}
        widest = max(abs(share(rows, "hour_sin", lambda v: v <= x) - share(old, "hour_sin", lambda v: v <= x)) for x in steps)
        assert got[d, "gateway"]["drift"] == pytest.approx(gap) and got[d, "hour_sin"]["drift"] == pytest.approx(widest)
        assert got[d, "dow_sin"]["drift"] == got[d, "card_brand"]["drift"] == 0 and got[d, "gateway"]["n_current"] == len(rows)


def test_only_snapshots_with_features_count(spark):
    good = {"gateway": "g", "hour_sin": 0.5, "is_debit": "yes", "card_brand": None}
    texts = [json.dumps(x) for x in (good, {"status": "EXPIRED_DUNNING"}, {"status": None}, {"error": "x"}, [good], "text", 5)] + ["{", None]
    rows = spark.createDataFrame([(DAY, t) for t in texts], "inference_run_at timestamp, raw_features_snapshot string")
    (row,) = logged_features(rows).collect()
    assert (row["gateway"], row["hour_sin"], row["is_debit"], row["card_brand"]) == ("g", 0.5, 0, "UNKNOWN")
    assert all(row[c] == 0 for c in NUMERIC_FEATURES if c != "hour_sin")


def test_sigmoid_has_the_least_log_loss(spark):
    rng = np.random.default_rng(8)
    p = rng.uniform(0.02, 0.98, 2_000).round(6)
    y = (rng.random(2_000) < 1 / (1 + np.exp(-(0.6 * np.log(p / (1 - p)) - 1)))).astype(int)
    rows = spark.createDataFrame(list(zip(p.tolist(), y.tolist())), "raw_prob double, is_success int")
    a, b = sigmoid_fit(rows, "raw_prob", "is_success")
    x = np.log(p / (1 - p))

    def loss(a, b):
        return np.logaddexp(0, a * x + b).sum() - (y * (a * x + b)).sum()

    assert all(loss(a, b) <= loss(a + da, b + db) for da in (-1e-3, 0, 1e-3) for db in (-1e-3, 0, 1e-3))
    found = calibration_tuning(rows, rows).collect()
    assert len(found) == 8 and sum(r["best"] for r in found) == 1
    best = next(r for r in found if r["best"])
    assert best["ece"] == min(r["ece"] for r in found) and best["temperature"] == 1 and {r["n_val"] for r in found} == {2_000}
    for method in ("isotonic", "sigmoid"):
        areas = [r["roc_auc"] for r in found if r["method"] == method]
        assert max(areas) - min(areas) < 1e-6
    pairs = np.subtract.outer(x[y == 1], x[y == 0])
    assert next(r["roc_auc"] for r in found if r["method"] == "sigmoid") == pytest.approx((np.sign(pairs) / 2 + 0.5).mean())


def test_sigmoid_without_both_outcomes_or_spread(spark):
    for rows in ([(0.2, 0), (0.4, 0)], [(0.3, 1), (0.3, 0), (0.3, 0), (0.3, 0)]):
        a, b = sigmoid_fit(spark.createDataFrame(rows, "p double, y int"), "p", "y")
        at = 1 / (1 + np.exp(-(a * np.log(0.3 / 0.7) + b)))
        assert at == pytest.approx(np.mean([y for _, y in rows]), abs=1e-3)


def test_schedule_update_rewrites_changed_dates_only(spark, scratch_dir, monkeypatch):
    schedule = spark.createDataFrame(
        [(f"i{i}", DAY + dt.timedelta(days=i % 3), 1, s, (DAY + dt.timedelta(days=i % 3)).date()) for i, s in enumerate(["PENDING", None, "SENT"] * 2)],
        "invoice_id string, optimal_retry_at_utc timestamp, attempt_number long, status string, retry_date date",
    )
    def calls(*rows):
        return spark.createDataFrame(
            list(rows), "invoice_id string, idempotency_key string, triggered_at timestamp, error_message string, api_response_status long"
        )

    paid = spark.createDataFrame([], "raw_json string, status string, updated_at timestamp")
    tables = SimpleNamespace(spark=spark, dunning_schedule=schedule, trigger_history=calls(), payment_transactions=paid)
    where = f"file://{scratch_dir}/schedule"

    def statuses(df):
        return {r["invoice_id"]: r["status"] for r in df.collect()}

    first = update_schedule(tables, where)
    assert statuses(first) == statuses(schedule)
    tables.trigger_history = calls(
        ("i0", "i0|1|2026-02-01T00:00:00Z", DAY, None, 500), ("i3", "other", DAY, None, 200), ("i1", "i1|1|2026-02-02T00:00:00Z", DAY, "DRY_RUN", 200)
    )
    second = update_schedule(tables, where)
    changed = statuses(schedule) | {"i0": "TRIGGERED", "i3": "CANCELLED_PAID"}
    assert statuses(second) == changed and statuses(first) == statuses(schedule)
    folders = {f.split("/data/")[1].split("/")[0] for f in second.inputFiles()}
    assert len(folders) == 2 and len(second.inputFiles()) >= 3
    monkeypatch.setattr("retry_analytics.plans.schedule.replace_partitions", lambda *a: pytest.fail("nothing changed"))
    assert statuses(update_schedule(tables, where)) == changed


def test_a_stopped_write_is_not_read(spark, scratch_dir, monkeypatch):
    where, schema = f"file://{scratch_dir}/t", "x int, day string"
    sinks.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], schema), where, "day")
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "latest_committed_version", lambda *a: pytest.fail("stopped before the commit"))
        with pytest.raises(pytest.fail.Exception):
            sinks.replace_partitions(spark.createDataFrame([(3, "b")], schema), where, "day")
    assert sorted(map(tuple, sinks.read_partitioned(spark, where, schema).collect())) == [(1, "a"), (2, "b")]
    sinks.replace_partitions(spark.createDataFrame([(4, "b"), (5, "c")], schema), where, "day")
    assert sorted(map(tuple, sinks.read_partitioned(spark, where, schema).collect())) == [(1, "a"), (4, "b"), (5, "c")]
