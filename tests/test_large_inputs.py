"""Ranks, splits, metrics and intervals on inputs too large for Spark to sample whole."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retry_analytics.functions.ordering import global_running
from retry_analytics.operators import metrics as mt
from retry_analytics.operators.enrich import best_subscription, invoice_link_columns
from retry_analytics.operators.splits import stratified_split
from retry_analytics.sources.sinks import append_with_schema

ROWS = 300_000


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("scored"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    chance = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)) / 1e6
    spark.range(ROWS).select(
        F.col("id").cast("string").alias("invoice_id"), draw.alias("suggested_max_prob"), (chance < draw * 0.3).cast("long").alias("recovered"),
        F.floor(draw * 10).alias("decile"), (draw * 50).alias("hours_suggested_to_recovered"), (draw * 9).alias("ev_lift"), F.lit("x" * 20).alias("extra"),
    ).repartition(5).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_ranks_are_one_to_n(scored):
    ranked = global_running(scored, [F.col("suggested_max_prob"), F.col("invoice_id")])
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (ROWS, 1, ROWS)


def test_stratified_split_meets_its_quotas(scored):
    split = stratified_split(scored, label="recovered", keys=("invoice_id",))
    for row in split.groupBy("recovered").agg(F.count("*").alias("n"), F.sum(F.col("is_test").cast("int")).alias("test")).collect():
        assert abs(row["test"] - row["n"] / 10) < 1


def test_auc_and_average_precision_are_exact(scored):
    rows = scored.select("suggested_max_prob", "recovered").toPandas().sort_values("suggested_max_prob", ascending=False)
    steps = rows.groupby("suggested_max_prob", sort=False)["recovered"].agg(["sum", "count"])
    hits, tried = steps["sum"].cumsum(), steps["count"].cumsum()
    total = hits.iloc[-1]
    misses = steps["count"] - steps["sum"]
    auc = (misses * (hits - steps["sum"] / 2)).sum() / total / (ROWS - total)
    assert mt.roc_auc(scored).first()["auc"] == pytest.approx(auc, abs=1e-9)
    assert mt.average_precision(scored).first()["ap"] == pytest.approx((steps["sum"] * hits / tried).sum() / total, abs=1e-9)


def test_bootstrap_intervals(scored):
    got = {r["metric"]: r for r in mt.bootstrap_ci(scored, n_resamples=200).collect()}
    rate = got["recovery_rate"]
    assert rate["lo"] == pytest.approx(rate["point"]) and rate["hi"] == pytest.approx(rate["point"])
    won = scored.where("recovered = 1").select("hours_suggested_to_recovered").toPandas().iloc[:, 0]
    error = won.std() / np.sqrt(len(won))
    assert got["mean_ttr"]["point"] == pytest.approx(won.mean())
    assert got["mean_ttr"]["hi"] - got["mean_ttr"]["lo"] == pytest.approx(2 * 1.96 * error, rel=0.3)
    assert got["ev_lift"]["lo"] < got["ev_lift"]["point"] < got["ev_lift"]["hi"]


def test_null_status_is_not_active_and_ranks_by_time(spark):
    rows = spark.sql(
        "SELECT 'c' customer_id, id subscription_id, status, ts create_ts, date(ts) create_date, ts current_term_end,"
        " '' card_status, '' billing_region, '' email FROM VALUES ('old', 'cancelled', timestamp'2025-01-01'),"
        " ('new', null, timestamp'2025-06-01') v(id, status, ts)"
    )
    assert best_subscription(rows).first()["subscription_id"] == "new"


def test_epoch_out_of_range_reads_as_null(spark):
    raw = '{"linked_invoices": [{"invoice_id": "i", "applied_at": 1700000000000000, "invoice_date": 1700000000}]}'
    row = spark.createDataFrame([(raw,)], "raw string").select(*[c.alias(k) for k, c in invoice_link_columns(F.col("raw")).items()]).first()
    assert row["linked_invoice_applied_at"] is None and row["linked_invoice_date"].year == 2023


def test_a_required_log_fails_loudly(spark, tmp_path):
    blocked = tmp_path / "file"
    blocked.write_text("not a folder")
    with pytest.raises(Exception):
        append_with_schema(spark.range(1), f"file://{blocked}/log", "id BIGINT")
