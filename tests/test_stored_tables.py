"""Tables that jobs store: read back, and unchanged by a repeated run."""

from __future__ import annotations

from retry_analytics import entrypoints as ep
from retry_analytics.plans.dispatch import store_outbox
from retry_analytics.sources.tables import Tables


def test_outbox_keeps_stored_keys(spark, sf0001, scratch_dir):
    tables = Tables(spark, sf0001)
    first = {r["idempotency_key"]: r for r in store_outbox(tables, f"{scratch_dir}/outbox").collect()}
    again = {r["idempotency_key"]: r for r in store_outbox(tables, f"{scratch_dir}/outbox", seed=7).collect()}
    assert first and first == again
    sent = sorted((r for r in first.values() if not r["capped"]), key=lambda r: r["send_order"])
    assert [r["send_order"] for r in sent] == list(range(1, len(sent) + 1))
    assert [r["not_before"] for r in sent] == sorted(r["not_before"] for r in sent)
    assert all(r["not_before"] is None for r in first.values() if r["capped"])


def test_schedule_keeps_earlier_rows_and_adds_three_runs(spark, sf0001):
    rows = ep.inference_schedule_partitions(spark, sf0001)
    before = Tables(spark, sf0001).dunning_schedule.where("retry_date >= '2026-02-28'")
    runs = [r["inference_run_id"] for r in rows.join(before, "inference_run_id", "left_anti").select("inference_run_id").distinct().collect()]
    assert len(runs) == 3
    assert rows.where(~rows["inference_run_id"].isin(runs)).exceptAll(before.select(rows.columns)).isEmpty()


def test_comparison_table_is_stored(spark, sf0001):
    assert ep.shadow_comparison(spark, sf0001).inputFiles()
