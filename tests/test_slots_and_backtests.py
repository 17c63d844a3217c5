"""Slot search, thresholds, backtests and model jobs on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retry_analytics import entrypoints as ep
from retry_analytics.operators import model
from retry_analytics.operators.features import FEATURES
from retry_analytics.plans.report import group_kfold
from retry_analytics.plans.training import materialize

AS_OF = dt.datetime(2026, 2, 27, 6, 10)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def scored(spark):
    """Invoice a has two slots with the best score; b has none that could be scored."""
    rows = [("a", 1, 24, 0.2), ("a", 2, 28, 0.9), ("a", 3, 32, 0.9), ("b", 1, 24, None)]
    df = spark.createDataFrame(rows, "invoice_id string, slot_idx int, delay_hours int, prob double")
    return df.withColumns({c: F.lit(1.0) for c in FEATURES})


@pytest.fixture(scope="module")
def serving(spark):
    rows = [("a", "k", 2, AS_OF - HOUR, AS_OF - 48 * HOUR), ("b", "k", 1, AS_OF - HOUR, AS_OF - HOUR), ("c", "k", 5, AS_OF - 240 * HOUR, None)]
    schema = "invoice_id string, customer_id string, invoice_attempt_no long, updated_at timestamp, first_attempt_at timestamp"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def holdout(spark):
    start = dt.datetime(2026, 2, 20)
    rows = [
        ("x", 1, start, 0, 0.9), ("x", 2, start + 10 * HOUR, 1, 0.5), ("x", 3, start + 20 * HOUR, 1, 0.7),
        ("y", 1, start, 1, 0.4), ("z", 1, start, 0, 0.8),
    ]
    return spark.createDataFrame(rows, "linked_invoice_id string, invoice_attempt_no long, updated_at timestamp, is_success int, prob double")


def test_thresholds(spark):
    rows = spark.createDataFrame([(0.9, 1, 10.0), (0.6, 0, 5.0), (0.3, 1, 0.05), (0.1, 0, 5.0)], "prob double, is_success int, amount double")
    best = model.f2_threshold(rows, rows).first()
    assert best["threshold"] == 0.3 and best["val_f2"] == best["holdout_f2"] == pytest.approx(10 / 11)
    profit = model.profit_threshold(rows, rows).first()
    assert profit["threshold"] == pytest.approx(0.891) and profit["val_profit"] == profit["holdout_profit"] == pytest.approx(9.9)


def test_folds_cover_all_rows_and_models_are_compared(spark, sf0001):
    rows = materialize(ep.model_input_sanitize(spark, sf0001))
    folds = {r["fold"]: r for r in group_kfold(rows, 2, max_rounds=2).collect()}
    assert set(folds) == {-1, 0, 1} and folds[-1]["n_rows"] == rows.count() == folds[0]["n_rows"] + folds[1]["n_rows"]
    assert folds[-1]["n_invoices"] == rows.select("linked_invoice_id").distinct().count()
    compared = {r["model"]: r for r in ep.model_comparison(spark, sf0001).collect()}
    assert set(compared) == {"boosted_trees_calibrated", "boosted_trees_raw", "logistic_regression"}
    assert all(0 <= r["ap"] <= 1 and r["recoveries"] <= r["attempts"] for r in compared.values())
    ranked = [r["importance"] for r in ep.feature_importance(spark, sf0001).orderBy("rank").collect()]
    assert ranked == sorted(ranked, reverse=True) and ranked[0] > 0
