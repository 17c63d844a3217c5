"""Hand-computed cases and laws of individual operators, on small frames built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from retry_analytics.functions.columns import round_to_hour
from retry_analytics.functions.ordering import global_running, running_within
from retry_analytics.operators import dispatch as dsp
from retry_analytics.operators import metrics as mt
from retry_analytics.operators.scoring import temperature_scale
from retry_analytics.operators.timezones import with_local_time

SCORES = [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]


@pytest.fixture()
def scored(spark):
    rows = [(f"i{k}", y, p) for k, (y, p) in enumerate(SCORES)]
    return spark.createDataFrame(rows, "invoice_id string, recovered long, suggested_max_prob double")


def test_brier_auc_ap_examples(scored):
    assert mt.brier_score(scored).first()["brier"] == pytest.approx(0.158125)
    assert mt.roc_auc(scored).first()["auc"] == pytest.approx(0.75)
    assert mt.average_precision(scored).first()["ap"] == pytest.approx(0.833333, abs=1e-6)


def test_auc_undefined_with_one_class(spark):
    df = spark.createDataFrame([("a", 0, 0.2), ("b", 0, 0.4)], "invoice_id string, recovered long, suggested_max_prob double")
    row = mt.roc_auc(df).first()
    assert row["auc"] is None and row["n_pos"] == 0


def test_pr_curve_and_gains(scored):
    curve = {r["threshold"]: (r["tp"], r["fp"]) for r in mt.pr_curve(scored).collect()}
    assert curve == {0.8: (1, 0), 0.4: (1, 1), 0.35: (2, 1), 0.1: (2, 2)}
    gains = sorted((r["rank"], r["invoice_id"], r["pct_recoveries"]) for r in mt.cumulative_gains(scored).collect())
    assert [g[1] for g in gains] == ["i3", "i1", "i2", "i0"]
    assert gains[-1][2] == pytest.approx(100.0)


def test_isotonic_example(spark):
    fit = spark.createDataFrame([(0.1, 0.0), (0.2, 1.0), (0.2, 0.0), (0.3, 0.0), (0.4, 1.0)], "x double, y double")
    model = mt.isotonic_fit(fit, "x", "y")
    probe = spark.createDataFrame([(v,) for v in (0.0, 0.15, 0.25, 0.35, 0.9)], "x double")
    got = sorted((r["x"], r["cal"]) for r in mt.isotonic_apply(model, probe, "x", "cal").collect())
    assert [c for _, c in got] == pytest.approx([0.0, 1 / 6, 1 / 3, 2 / 3, 1.0])


def test_temperature_examples(spark):
    df = spark.createDataFrame([(0.02,), (0.9,), (None,)], "p double")
    out = [r[0] for r in df.select(temperature_scale(F.col("p"), 1.25)).collect()]
    assert out[0] == pytest.approx(0.042556, abs=1e-6)
    assert out[1] == pytest.approx(0.852931, abs=1e-6)
    assert out[2] is None


def test_round_to_hour_halves_to_even(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 1, 10, 30),), (dt.datetime(2026, 2, 1, 11, 30),)], "t timestamp")
    got = [r[0] for r in df.select(round_to_hour(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 2, 1, 10, 0), dt.datetime(2026, 2, 1, 12, 0)]


def test_idempotency_key_example(spark):
    df = spark.createDataFrame([("inv_xyz", 3, dt.datetime(2026, 2, 28, 10, 20))], "i string, a long, t timestamp")
    key = df.select(dsp.idempotency_key(F.col("i"), F.col("a"), F.col("t"))).first()[0]
    assert key == "inv_xyz|3|2026-02-28T10:00:00Z"


def test_local_time_daylight_saving_and_fractional_offsets(spark):
    rows = [
        ("America/New_York", dt.datetime(2026, 3, 8, 6, 59, 59)),
        ("America/New_York", dt.datetime(2026, 3, 8, 7, 0, 0)),
        ("Asia/Kathmandu", dt.datetime(2026, 2, 28, 18, 30)),
        ("Europe/Pristina_Old", dt.datetime(2026, 2, 28, 18, 30)),
    ]
    df = spark.createDataFrame(rows, "timezone string, updated_at timestamp")
    got = [(r["timezone"], r["localized_time"]) for r in with_local_time(df).collect()]
    assert got == [
        ("America/New_York", dt.datetime(2026, 3, 8, 1, 59, 59)),
        ("America/New_York", dt.datetime(2026, 3, 8, 3, 0, 0)),
        ("Asia/Kathmandu", dt.datetime(2026, 3, 1, 0, 15)),
        ("UTC", dt.datetime(2026, 2, 28, 18, 30)),
    ]


def test_global_running_matches_sorted_cumsum(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9]), float(rnd.randint(0, 1))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, p double, y double")
    got = {r["id"]: (r["rank"], r["cum"]) for r in global_running(df, [F.col("p").desc(), F.col("id")], {"cum": F.col("y")}, partitions=7).collect()}
    expect = sorted(rows, key=lambda r: (-r[1], r[0]))
    cum = 0.0
    for k, (i, _, y) in enumerate(expect, start=1):
        cum += y
        assert got[i] == (k, pytest.approx(cum))


def test_running_within_restarts_per_group(spark):
    rows = [("a", 1, 1.0), ("a", 2, 1.0), ("b", 1, 5.0), ("b", 2, 1.0), ("b", 3, 1.0)]
    df = spark.createDataFrame(rows, "g string, k long, v double")
    got = sorted((r["g"], r["k"], r["r"], r["s"]) for r in running_within(df, ["g"], [F.col("k")], {"s": F.col("v")}, "r").collect())
    assert got == [("a", 1, 1, 1.0), ("a", 2, 2, 2.0), ("b", 1, 1, 5.0), ("b", 2, 2, 6.0), ("b", 3, 3, 7.0)]


def _due(spark, n):
    t = dt.datetime(2026, 2, 27, 14, 0)
    rows = [(f"inv{i % 7}", t, i % 3, 0.1, "r", t, "PENDING", "v", t.date()) for i in range(n)]
    return spark.createDataFrame(
        rows,
        "invoice_id string, optimal_retry_at_utc timestamp, attempt_number long, max_prob double, inference_run_id string, "
        "created_at timestamp, status string, model_version_id string, retry_date date",
    )


@pytest.mark.parametrize("n,pct,expected", [(40, 25.0, 10), (40, 1.0, 1), (40, 0.0, 0), (40, 100.0, 40), (0, 50.0, 0)])
def test_traffic_split_sizes(spark, n, pct, expected):
    due = _due(spark, n)
    picked = dsp.traffic_split(due, pct, seed=3)
    assert picked.count() == expected
    again = sorted(map(tuple, dsp.traffic_split(due, pct, seed=3).collect()))
    assert sorted(map(tuple, picked.collect())) == again


def test_outbox_send_time_laws(spark):
    keys = spark.createDataFrame([(f"k{i}", False) for i in range(30)] + [("capped", True)], "idempotency_key string, capped boolean")
    as_of = dt.datetime(2026, 2, 27, 14, 20)
    times = sorted(r["not_before"] for r in dsp.outbox_send_times(keys, as_of, seed=1).collect())
    assert len(times) == 30 and len(set(times)) == 30
    gaps = [(b - a).total_seconds() for a, b in zip([as_of] + times[:-1], times)]
    assert all(1.2 - 1e-6 <= g <= 1801.2 + 1e-6 for g in gaps)


def test_response_normalize_cases(spark):
    # Responses made up for the test.
    rows = [
        ("k1", 200, '{"transaction": {"id": "  txn_1 "}}'),
        ("k2", 200, "OK"),
        ("k3", 402, '{"message": "Insufficient funds"}'),
        ("k4", 402, '{"message": {"text": "x"}, "transaction": {"error_text": "card_declined"}}'),
        ("k5", 503, ""),
        ("k6", 500, "<html>" + "x" * 600),
    ]
    df = spark.createDataFrame(rows, "idempotency_key string, http_status int, body string")
    got = {r["idempotency_key"]: (r["message"], r["txn_id"]) for r in dsp.response_normalize(df).collect()}
    assert got["k1"] == ("Payment collection success.", "txn_1")
    assert got["k2"] == ("Payment collection success.", "")
    assert got["k3"] == ("Insufficient funds", "")
    assert got["k4"] == ("card_declined", "")
    assert got["k5"] == ("HTTP 503", "")
    assert len(got["k6"][0]) == 500


def test_salted_join_equals_plain_join(spark):
    from retry_analytics.operators.joins import skew_safe_left_join

    # One hot customer holds most fact rows; one fact key has no match.
    fact = spark.createDataFrame(
        [(f"t{i}", "hot" if i % 4 else f"c{i % 7}") for i in range(200)] + [("t_x", "missing")], "txn string, cust string"
    )
    dim = spark.createDataFrame([("hot", 1), *[(f"c{i}", i) for i in range(7)]], "cust string, v long")
    plain = sorted(map(tuple, fact.join(dim, "cust", "left").select("txn", "cust", "v").collect()))
    salted = skew_safe_left_join(fact, dim, "cust", ["txn"], salts=8, max_broadcast_bytes=-1)
    assert sorted(map(tuple, salted.select("txn", "cust", "v").collect())) == plain


def test_f2_threshold_without_a_success_in_validation(spark):
    from retry_analytics.operators.model import f2_threshold

    def rows(labels):
        return spark.createDataFrame([(i / 10, y) for i, y in enumerate(labels)], "prob double, is_success int")

    for validation in (rows([0, 0, 0]), rows([0]).limit(0)):
        assert f2_threshold(validation, rows([0, 1])).select("threshold", "val_f2", "holdout_precision", "holdout_recall", "holdout_f2").collect() == [
            (None, None, 0.0, 0.0, 0.0)
        ]
    found = f2_threshold(rows([0, 1, 0, 1]), rows([0, 0, 1])).first()
    assert found["threshold"] == pytest.approx(0.1) and found["holdout_precision"] == 0.5 and found["holdout_recall"] == 1


def test_valid_zones_that_the_jvm_does_not_list(spark):
    names = ["EST", "MST", "HST", "ROC", "GMT+0", "GMT-0", "SystemV/EST5", "Nowhere/Else", None]
    rows = spark.createDataFrame([(z, dt.datetime(2026, 7, 1, 12)) for z in names], "timezone string, updated_at timestamp")
    got = {(r["timezone"], r["localized_time"].hour) for r in with_local_time(rows).collect()}
    assert got == {("EST", 7), ("MST", 5), ("HST", 2), ("ROC", 20), ("GMT+0", 12), ("GMT-0", 12), ("UTC", 12)}


def test_profit_threshold_equals_trying_every_percentile(spark):
    import numpy as np

    from retry_analytics.operators.model import profit_threshold

    rng = np.random.default_rng(3)
    rows = [(float(rng.integers(1, 20)) / 20, int(rng.random() < 0.2), [None, 0.2, 0.9][rng.integers(3)]) for _ in range(300)]
    df = spark.createDataFrame(rows, "prob double, is_success int, amount double")

    def profit(t):
        return sum(a or 0 for p, y, a in rows if p >= t and y) - 0.1 * sum(p >= t for p, _, _ in rows)

    tried = {float(t) for t in np.quantile([p for p, _, _ in rows], np.arange(50, 100) / 100)}
    found = profit_threshold(df, df).first()
    assert found["val_profit"] == pytest.approx(max(map(profit, tried))) == found["holdout_profit"]
    assert profit(found["threshold"]) == pytest.approx(found["val_profit"])
