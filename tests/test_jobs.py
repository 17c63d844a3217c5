"""Jobs end to end: streams across restarts, snapshots, model invariants and plan shape."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retry_analytics import entrypoints as ep
from retry_analytics.operators.dispatch import due_retries
from retry_analytics.plans import attempts as pa
from retry_analytics.sources.sinks import cached_snapshot
from retry_analytics.sources.tables import Tables, read_table
from retry_analytics.streaming.velocity import counted_rows, run_velocity_stream, trailing_counts


def _split_into_folder(spark, source_dir, name, folder, first_half: bool):
    df = read_table(spark, source_dir, name)
    half = F.pmod(F.xxhash64(*df.columns), F.lit(2)) == (0 if first_half else 1)
    df.where(half).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_velocity_stream_survives_restart(spark, sf001, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    out = os.path.join(scratch_dir, "job")
    _split_into_folder(spark, sf001, "trigger_history", tables, True)
    run_velocity_stream(spark, tables, out)
    _split_into_folder(spark, sf001, "trigger_history", tables, False)
    got = run_velocity_stream(spark, tables, out)
    expected = trailing_counts(counted_rows(read_table(spark, sf001, "trigger_history")))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_due_stream_emits_every_pending_row(spark, sf001):
    got = ep.due_retries_stream(spark, sf001)
    sched = read_table(spark, sf001, "dunning_schedule")
    assert got.count() == sched.where(F.col("status").isNull() | (F.col("status") == "PENDING")).count()
    assert got.where(F.col("window_start") != F.date_trunc("hour", "optimal_retry_at_utc")).count() == 0


def test_snapshot_is_reused_without_reading_sources(spark, sf001, scratch_dir):
    loc = os.path.join(scratch_dir, "snapshot")
    first = cached_snapshot(spark, loc, lambda: pa.attempts(Tables(spark, sf001)))

    def must_not_build():
        raise AssertionError("the saved snapshot should have been read")

    again = cached_snapshot(spark, loc, must_not_build)
    assert again.count() == first.count()
    refreshed = cached_snapshot(spark, loc, lambda: pa.attempts(Tables(spark, sf001)).limit(5), force_refresh=True)
    assert refreshed.count() == 5


def test_model_scores_are_probabilities_and_survive_save(spark, sf001, scratch_dir):
    raw = ep.train_classifier(spark, sf001)
    stats = raw.agg(F.min("raw_prob"), F.max("raw_prob"), F.count(F.lit(1))).first()
    assert stats[2] > 0 and 0.0 <= stats[0] <= stats[1] <= 1.0
    model = ep._model(spark, sf001)
    path = os.path.join(scratch_dir, "model")
    model.save(path)
    from retry_analytics.operators.scoring import CalibratedModel

    loaded = CalibratedModel.load(path)
    rows = ep._marked(spark, sf001).where("in_val").select(*ep.MODEL_ROW_COLUMNS)
    a = model.score(rows, "p").select(*ep.KEYS, "p")
    b = loaded.score(rows, "p").select(*ep.KEYS, F.col("p").alias("q"))
    diff = a.join(b, ep.KEYS).agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert diff is not None and diff < 1e-12


def test_calibration_is_monotone(spark, sf001):
    cal = ep.isotonic_calibration(spark, sf001).orderBy("suggested_max_prob").collect()
    values = [r["calibrated"] for r in cal]
    assert all(a <= b + 1e-12 for a, b in zip(values, values[1:]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["enriched_attempts", "active_invoices", "candidate_slots", "shadow_comparison", "pr_curve", "trigger_job"])
def test_plans_have_no_python_udf(spark, sf001, name):
    plan = _plan(getattr(ep, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_due_retries_prunes_schedule_partitions(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "schedule")
    read_table(spark, sf001, "dunning_schedule").write.partitionBy("retry_date").parquet(path)
    df = due_retries(spark.read.parquet(path))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(retry_date" in plan
    assert df.count() == ep.due_retries(spark, sf001).count()


def test_quantile_time_split_builds_its_rows_once(spark, sf0001):
    """The result only reads what the quantile was taken from."""
    assert "Exchange" not in _plan(ep.quantile_time_split(spark, sf0001))


def test_stratified_split_quotas(spark, sf001):
    df = ep.stratified_split(spark, sf001)
    stats = {r["is_success"]: (r["n"], r["t"]) for r in df.groupBy("is_success").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()}
    for n, t in stats.values():
        assert abs(t - 0.1 * n) < 1
    total, tests = sum(n for n, _ in stats.values()), sum(t for _, t in stats.values())
    assert abs(tests - 0.1 * total) <= 1
    again = ep.stratified_split(spark, sf001).where("is_test").select(*ep.KEYS)
    assert again.exceptAll(df.where("is_test").select(*ep.KEYS)).count() == 0


def test_shadow_log_csv_round_trip(spark, sf001):
    back = ep.shadow_log_csv_roundtrip(spark, sf001)
    orig = read_table(spark, sf001, "shadow_log")
    assert back.count() == orig.count()
    norm = orig.select(
        *[F.date_trunc("second", c).alias(c) if t == "timestamp" else (F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c))
          for c, t in orig.dtypes]
    )
    assert back.exceptAll(norm).count() == 0 and norm.exceptAll(back).count() == 0


def test_a_batch_recounts_only_its_own_keys(spark, scratch_dir):
    """Two batches that share one of three keys; the second one's work is read back from what it stored."""
    from retry_analytics.streaming.keyed import run_keyed

    def totals(found):
        return found.groupBy("k").agg(F.sum("n").alias("total")).where("total > 0")

    def run(rows):
        spark.createDataFrame(rows, "k string, n int").write.mode("append").parquet(f"{scratch_dir}/in")
        source = spark.readStream.schema("k string, n int").parquet(f"{scratch_dir}/in")
        got = run_keyed(source, F.col("k"), totals, "k", f"{scratch_dir}/job", "k string, total bigint")
        return sorted(map(tuple, got.collect()))

    assert run([("a", 1), ("b", 2), ("b", 2), (None, 9)]) == [("a", 1), ("b", 4)]
    assert run([("b", -4), ("c", 5)]) == [("a", 1), ("c", 5)]
    second = spark.read.parquet(f"{scratch_dir}/job/changes").where("batch_id > 0")
    assert {r["_key"] for r in second.select("_key").collect()} == {"b", "c"}


def test_stream_state_holds_one_row_for_each_key(spark, scratch_dir):
    """However many rows a key has, its history is read and written at once."""
    from retry_analytics.streaming.keyed import run_keyed

    def sizes(found):
        return found.groupBy("k").agg(F.count("*").alias("n"))

    for rows in ([("a", 1)] * 5 + [("b", None)], [("a", 2), ("c", 3)]):
        spark.createDataFrame(rows, "k string, n int").write.mode("append").parquet(f"{scratch_dir}/in")
        source = spark.readStream.schema("k string, n int").parquet(f"{scratch_dir}/in")
        got = run_keyed(source, F.col("k"), sizes, "k", f"{scratch_dir}/job", "k string, n bigint")
    assert sorted(map(tuple, got.collect())) == [("a", 6), ("b", 1), ("c", 1)]
    state = spark.read.format("statestore").load(f"{scratch_dir}/job/checkpoint")
    assert sorted(r[0] for r in state.select("key._key").collect()) == ["a", "b", "c"]
