"""The shadow-versus-actual report: its sections, its summary and the table of invoices behind them."""

from __future__ import annotations

from pyspark.sql import functions as F

from retry_analytics.operators import compare as cmp
from retry_analytics.plans.attempts import attempts
from retry_analytics.plans.report import SUMMARY, comparison_report
from retry_analytics.sources.tables import Tables


def test_report_sections_and_invoices(spark, sf0001, scratch_dir):
    t = Tables(spark, sf0001)
    rows = comparison_report(t.shadow_log, attempts(t), scratch_dir + "/report", n_resamples=20).collect()
    told = {(r["section"], r["metric"]): r for r in rows}
    assert len(told) == len(rows) and {section for section, _ in told} == {
        "summary", "coverage", "calibration", "ranking", "lift", "missed_value", "expected_value", "deciles", "timing", "decline_codes",
        "dual_path", "intervals",
    }
    for section, metrics in SUMMARY.items():
        for metric in metrics:
            assert told["summary", f"{section}.{metric}"]["value"] == told[section, metric]["value"]
    invoices = spark.read.parquet(scratch_dir + "/report/invoices")
    fresh = cmp.shadow_comparison(t.shadow_log, attempts(t))
    assert invoices.columns == fresh.columns
    assert invoices.select("invoice_id", "recovered").exceptAll(fresh.select("invoice_id", "recovered")).isEmpty()
    counted = invoices.agg(F.count("*").alias("n"), F.sum("recovered").alias("yes")).first()
    assert told["coverage", "n_invoices"]["value"] == counted["n"] and told["coverage", "n_recovered"]["value"] == counted["yes"]
    assert all(r["lo"] <= r["value"] <= r["hi"] for r in rows if r["section"] == "intervals" and r["metric"] == "recovery_rate")
