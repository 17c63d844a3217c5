"""The shadow-versus-actual report and cross-validation.

The per-invoice comparison is stored once as a table of its own; every section
is an aggregate over it, stacked into rows of (section, metric, value, lo, hi)
so the whole report is one table. The summary repeats the headline figures.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.columns import uniform
from retry_analytics.operators import compare as cmp
from retry_analytics.operators import metrics as mt
from retry_analytics.operators.model import fit_classifiers, group_folds
from retry_analytics.operators.scoring import CalibratedModel
from retry_analytics.session import stored_table

REPORT_SCHEMA = "section string, metric string, value double, lo double, hi double"
#: Figures of other sections that open the report, by section and metric.
SUMMARY = {
    "coverage": ["n_invoices", "n_recovered"], "calibration": ["brier", "ece", "mce"], "ranking": ["auc", "ap"], "lift": ["rate", "lift"],
    "dual_path": ["latest_mean_ttr_hours"], "missed_value": ["threshold", "missed"], "expected_value": ["total_ev_lift"],
}


def _long(df: DataFrame, section: str, metrics: list[str], prefix: str = "") -> DataFrame:
    """One row per metric column of a one-row (or keyed) frame."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(prefix + m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    )
    return df.select(cells.alias("c")).select(
        F.lit(section).alias("section"), "c.metric", "c.value",
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
    )


def comparison_report(shadow_log: DataFrame, attempts: DataFrame, location: str, n_resamples: int = 500, seed: int = 42) -> DataFrame:
    """Summary, coverage, calibration, ranking, deciles, lift, timing, decline codes, missed value, EV and intervals.

    Writes the comparison of every invoice to ``location/invoices`` and the
    sections behind the summary to ``location/sections``.
    """
    spark = shadow_log.sparkSession
    cmp.shadow_comparison(shadow_log, attempts).write.parquet(f"{location}/invoices")
    comparison = spark.read.parquet(f"{location}/invoices")
    parts = [
        _long(cmp.shadow_coverage(shadow_log, comparison).select(
            "n_log_rows", "n_invoices", "n_runs", "n_scored", "n_recovered", "n_valid_ttr",
            F.unix_seconds("first_run_at").alias("first_run_at_epoch"), F.unix_seconds("last_run_at").alias("last_run_at_epoch"),
        ), "coverage", ["n_log_rows", "n_invoices", "n_runs", "n_scored", "n_recovered", "n_valid_ttr",
                        "first_run_at_epoch", "last_run_at_epoch"]),
        _long(mt.brier_score(comparison), "calibration", ["brier"]),
        _long(mt.calibration_error(comparison), "calibration", ["ece", "mce", "n_bins"]),
        _long(mt.roc_auc(comparison), "ranking", ["auc", "n_pos", "n_neg"]),
        _long(mt.average_precision(comparison), "ranking", ["ap"]),
        _long(cmp.top_decile_lift(comparison), "lift", ["top_rate", "rate", "lift"]),
        _long(cmp.high_value_missed(comparison), "missed_value", ["factor", "threshold", "missed"]),
        _long(cmp.ev_lift(comparison), "expected_value", ["n_rows", "n_scored", "total_ev_lift", "scored_ev_lift"]),
    ]
    deciles = cmp.decile_stats(comparison).select(
        F.lit("deciles").alias("section"),
        F.concat(F.lit("decile_"), F.col("decile").cast("string"), F.lit("_actual_rate")).alias("metric"),
        F.col("actual_rate").alias("value"), F.col("mean_predicted").alias("lo"), F.col("abs_gap").alias("hi"),
    )
    timing = cmp.temporal_proximity(comparison).select(
        F.lit("timing").alias("section"),
        F.concat(F.lit("within_"), F.col("window_hours").cast("string"), F.lit("h_pct")).alias("metric"),
        F.col("pct").alias("value"), F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
    )
    codes = cmp.decline_code_matrix(comparison).select(
        F.lit("decline_codes").alias("section"),
        F.concat(F.lit("recovery_rate_"), F.col("prev_decline_code")).alias("metric"),
        F.col("recovery_rate").alias("value"), F.lit(None).cast("double").alias("lo"), F.col("mean_ttr_h").alias("hi"),
    )
    dual = cmp.dual_path_summary(shadow_log, attempts).select(
        F.lit("dual_path").alias("section"),
        F.concat(F.col("view"), F.lit("_mean_ttr_hours")).alias("metric"),
        F.col("mean_ttr_hours").alias("value"), F.lit(None).cast("double").alias("lo"), F.col("recovery_rate").alias("hi"),
    )
    boot = mt.bootstrap_ci(comparison, n_resamples, seed=seed).select(
        F.lit("intervals").alias("section"), "metric", F.col("point").alias("value"), "lo", "hi"
    )
    out = parts[0]
    for p in parts[1:] + [deciles, timing, codes, dual, boot]:
        out = out.unionByName(p)
    out.write.parquet(f"{location}/sections")
    sections = spark.read.schema(REPORT_SCHEMA).parquet(f"{location}/sections")
    headline = reduce(or_, [(F.col("section") == name) & F.col("metric").isin(metrics) for name, metrics in SUMMARY.items()])
    summary = sections.where(headline).withColumns({"metric": F.concat_ws(".", "section", "metric"), "section": F.lit("summary")})
    return summary.unionByName(sections)


def group_kfold(rows: DataFrame, n_folds: int = 5, seed: int = 42, max_rounds: int = 1000) -> DataFrame:
    """Per-fold AUC and average precision of models that never see their fold's invoices.

    The five models are fitted side by side. Each stops early on a tenth of the
    invoices of the other folds, so the fold it scores has no say in it; fold −1
    holds the means of the fold metrics and the totals. Every row is scored
    once, and its score stored for the metrics.
    """
    folded = group_folds(rows, n_folds, seed)
    stops = uniform(seed + 1, "linked_invoice_id") < 0.1
    others = [F.col("fold") != k for k in range(n_folds)]
    models = fit_classifiers(folded, [(other & ~stops, other & stops) for other in others], max_rounds=max_rounds)
    parts = []
    for k, trees in enumerate(models):
        scored = CalibratedModel(trees, None, 1.0, f"fold_{k}").raw_scores(folded.where(F.col("fold") == k), "prob")
        scored = stored_table(scored.select("linked_invoice_id", "is_success", "prob"))
        auc = mt.roc_auc(scored, "prob", "is_success").select("auc")
        ap = mt.average_precision(scored, "prob", "is_success").select("ap")
        size = scored.agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"), F.count_distinct("linked_invoice_id").cast("long").alias("n_invoices")
        )
        parts.append(size.crossJoin(auc).crossJoin(ap).select(F.lit(k).cast("int").alias("fold"), "n_rows", "n_invoices", "auc", "ap"))
    per_fold = stored_table(reduce(DataFrame.unionByName, parts))
    summary = per_fold.agg(
        F.lit(-1).cast("int").alias("fold"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_invoices").cast("long").alias("n_invoices"),
        F.avg("auc").alias("auc"),
        F.avg("ap").alias("ap"),
    )
    return per_fold.unionByName(summary)
