"""Shadow predictions against actual outcomes.

Both sides collapse to one row per invoice with partial aggregates
(``max_by`` / ``min_by`` and conditional sums), so a very active invoice or
customer never has to fit in one buffer, then join on the invoice id. The
base recovery rate is a one-row aggregate joined by broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.functions.columns import hours_between, strip_ws, variant_number, variant_text
from retry_analytics.functions.ordering import with_quantile_bins

DEFAULT_OUTCOME_START = dt.datetime(2026, 2, 10)
HIGH_VALUE_FACTOR = 3.0
PROXIMITY_WINDOWS = (6, 12, 24)
TOP1_WINDOW_HOURS = 6
PREV_FIELDS = {
    "prev_decline_code": "Decline_code_norm",
    "prev_advice_code_group": "advice_code_group",
    "prev_card_status": "card_status",
}
SHADOW_VALUE_COLUMNS = [
    "inference_run_id", "customer_id", "inference_run_at", "model_version_id", "current_attempt_no", "snapshot_hour",
    "days_into_dunning", "suggested_optimal_retry_at", "suggested_max_prob", "raw_features_snapshot",
]


def _start(start) -> dt.datetime:
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start)
    if isinstance(start, dt.date) and not isinstance(start, dt.datetime):
        start = dt.datetime.combine(start, dt.time())
    return start


def is_success_loose(status: Column) -> Column:
    """Status, null as empty, trimmed and lower-cased, equal to 'success'."""
    return F.lower(strip_ws(F.coalesce(status, F.lit("")))) == "success"


def outcome_rows(attempts: DataFrame, start=DEFAULT_OUTCOME_START) -> DataFrame:
    return attempts.where(F.col("updated_at") >= F.lit(_start(start)))


def invoice_outcomes(attempts: DataFrame, start=DEFAULT_OUTCOME_START) -> DataFrame:
    """Per invoice since ``start``: recovered flag, first success time, last attempt time."""
    ok = is_success_loose(F.col("status"))
    return (
        outcome_rows(attempts, start)
        .groupBy(F.col("linked_invoice_id").alias("invoice_id"))
        .agg(
            F.max(ok.cast("long")).alias("recovered"),
            F.min(F.when(ok, F.col("updated_at"))).alias("recovered_at"),
            F.max("updated_at").alias("last_attempt_at"),
        )
    )


def pre_recovery_attempt(attempts: DataFrame, start=DEFAULT_OUTCOME_START) -> DataFrame:
    """State of the attempt just before recovery, or of the latest attempt if none.

    A backward as-of lookup written as a window (first success time per
    invoice, on the invoice partitioning) and a ``max_by`` over the eligible
    rows, ordered by update time then transaction id.
    """
    ok = is_success_loose(F.col("status"))
    rows = outcome_rows(attempts, start).withColumn(
        "_recovered_at", F.min(F.when(ok, F.col("updated_at"))).over(Window.partitionBy("linked_invoice_id"))
    )
    eligible = F.col("_recovered_at").isNull() | (F.col("updated_at") < F.col("_recovered_at"))
    order = F.when(eligible & F.col("updated_at").isNotNull(), F.struct("updated_at", "txn_id", "invoice_attempt_no"))
    payload = F.struct(*[F.col(src).alias(dst) for dst, src in PREV_FIELDS.items()])
    picked = rows.groupBy(F.col("linked_invoice_id").alias("invoice_id")).agg(F.max_by(payload, order).alias("_p"))
    return picked.select(
        "invoice_id", *[F.coalesce(F.col(f"_p.{dst}"), F.lit("unknown")).alias(dst) for dst in PREV_FIELDS]
    )


def shadow_first_last(shadow_log: DataFrame) -> DataFrame:
    """First and latest non-null value of every column per invoice, as two views.

    Each row is paired with both views before one aggregation; the order key
    is the run time, negated for the 'first' view, so a single ``max_by`` per
    column serves both. Values of runs at the same time are taken largest
    first, so the result does not depend on row order.
    """
    t = F.unix_micros(F.col("inference_run_at"))
    rows = shadow_log.where(F.col("invoice_id").isNotNull()).withColumn(
        "view", F.explode(F.array(F.lit("first"), F.lit("latest")))
    )
    key = F.when(F.col("view") == "first", -t).otherwise(t)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(key, F.col(c)))).alias(c) for c in SHADOW_VALUE_COLUMNS]
    return rows.groupBy("invoice_id", "view").agg(*aggs).select("invoice_id", "view", *SHADOW_VALUE_COLUMNS)


def _snapshot_text(snapshot: Column, key: str) -> Column:
    return variant_text(F.try_parse_json(snapshot), f"$.{key}")


def backfilled_prev(joined_value: Column, snapshot: Column, key: str) -> Column:
    """Joined value unless null or blank, else the snapshot's; then cleaned with 'unknown'."""
    blank = joined_value.isNull() | (strip_ws(joined_value) == "")
    v = F.when(blank, _snapshot_text(snapshot, key)).otherwise(joined_value)
    v = strip_ws(F.coalesce(v, F.lit("unknown")))
    return F.when(v == "", F.lit("unknown")).otherwise(v)


def snapshot_amount(snapshot: Column) -> Column:
    """e^x − 1 of the snapshot's numeric ``log_charge_amount``; null otherwise."""
    return F.expm1(variant_number(F.try_parse_json(snapshot), "$.log_charge_amount"))


def snapshot_backfill(latest: DataFrame, pre_recovery: DataFrame) -> DataFrame:
    joined = latest.join(pre_recovery, "invoice_id", "left")
    snap = F.col("raw_features_snapshot")
    return joined.select(
        "invoice_id",
        *[backfilled_prev(F.col(k), snap, k).alias(k) for k in PREV_FIELDS],
        snapshot_amount(snap).alias("invoice_amount"),
    )


COMPARISON_COLUMNS = [
    "invoice_id", "inference_run_at", "suggested_optimal_retry_at", "suggested_max_prob", "recovered", "recovered_at",
    "last_attempt_at", "prev_decline_code", "prev_advice_code_group", "prev_card_status",
    "hours_suggested_to_recovered", "high_prob_threshold_used", "high_prob_missed", "decile",
    "recovered_within_top1_window", "recovered_within_6h", "recovered_within_12h", "recovered_within_24h",
    "invoice_amount", "ev_lift",
]


def compare_view(
    view_rows: DataFrame,
    outcomes: DataFrame,
    pre_recovery: DataFrame,
    factor: float = HIGH_VALUE_FACTOR,
    with_deciles: bool = True,
) -> DataFrame:
    """Per-invoice comparison of one shadow view with actual outcomes.

    ``view_rows`` has one row per invoice (a view of
    :func:`shadow_first_last`). Unmatched invoices count as not recovered.
    """
    base = view_rows.join(outcomes, "invoice_id", "left").withColumn(
        "recovered", F.coalesce(F.col("recovered"), F.lit(0)).cast("long")
    )
    filled = snapshot_backfill(view_rows.select("invoice_id", "raw_features_snapshot"), pre_recovery)
    base = base.join(filled, "invoice_id", "left")
    rate = base.agg(F.avg(F.col("recovered").cast("double")).alias("_rate"))
    base = base.crossJoin(F.broadcast(rate))
    valid = (F.col("recovered") == 1) & (F.col("recovered_at") >= F.col("inference_run_at"))
    hours = F.when(valid, hours_between("recovered_at", "suggested_optimal_retry_at"))
    base = base.withColumn("hours_suggested_to_recovered", hours)
    within = {
        f"recovered_within_{h}h": F.coalesce((F.col("recovered") == 1) & (F.abs("hours_suggested_to_recovered") <= h), F.lit(False))
        for h in PROXIMITY_WINDOWS
    }
    within["recovered_within_top1_window"] = F.coalesce(
        (F.col("recovered") == 1) & (F.abs("hours_suggested_to_recovered") <= TOP1_WINDOW_HOURS), F.lit(False)
    )
    p = F.col("suggested_max_prob")
    threshold = F.lit(float(factor)) * F.col("_rate")
    base = base.withColumns(
        {
            **within,
            "high_prob_threshold_used": threshold,
            "high_prob_missed": F.coalesce((F.col("recovered") == 0) & p.isNotNull() & (p > threshold), F.lit(False)),
            "ev_lift": F.coalesce(F.col("invoice_amount"), F.lit(0.0)) * (F.coalesce(p, F.lit(0.0)) - F.col("_rate")),
        }
    )
    if with_deciles:
        base = with_quantile_bins(base, "suggested_max_prob", "decile", closed="right")
    else:
        base = base.withColumn("decile", F.lit(None).cast("int"))
    return base.select(*COMPARISON_COLUMNS)


def shadow_comparison(
    shadow_log: DataFrame,
    attempts: DataFrame,
    start=DEFAULT_OUTCOME_START,
    factor: float = HIGH_VALUE_FACTOR,
    view: str = "latest",
) -> DataFrame:
    """One row per shadowed invoice: its ``view`` prediction against its outcome."""
    views = shadow_first_last(shadow_log)
    rows = views.where(F.col("view") == view).drop("view")
    return compare_view(rows, invoice_outcomes(attempts, start), pre_recovery_attempt(attempts, start), factor)


def score_deciles(comparison: DataFrame) -> DataFrame:
    return comparison.where(F.col("suggested_max_prob").isNotNull()).select("invoice_id", "suggested_max_prob", "decile")


def decile_stats(comparison: DataFrame) -> DataFrame:
    """Count, recoveries, mean score, actual rate and their gap per decile present."""
    return (
        comparison.where(F.col("decile").isNotNull())
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("recovered").cast("long").alias("recovered"),
            F.avg("suggested_max_prob").alias("mean_predicted"),
        )
        .withColumn("actual_rate", F.col("recovered") / F.col("count"))
        .withColumn("abs_gap", F.abs(F.col("mean_predicted") - F.col("actual_rate")))
        .select("decile", "count", "recovered", "mean_predicted", "actual_rate", "abs_gap")
    )


def top_decile_lift(comparison: DataFrame) -> DataFrame:
    """Actual rate of decile 9 over the overall rate; null without decile 9 or with rate 0."""
    row = comparison.agg(
        F.avg(F.when(F.col("decile") == 9, F.col("recovered").cast("double"))).alias("top_rate"),
        F.avg(F.col("recovered").cast("double")).alias("rate"),
    )
    return row.withColumn("lift", F.try_divide(F.col("top_rate"), F.when(F.col("rate") != 0, F.col("rate"))))


def decline_code_matrix(comparison: DataFrame) -> DataFrame:
    rec = F.col("recovered") == 1
    return comparison.groupBy("prev_decline_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("recovered").cast("long").alias("recovered"),
        (F.sum("recovered") / F.count(F.lit(1))).alias("recovery_rate"),
        F.avg(F.when(rec, F.col("hours_suggested_to_recovered"))).alias("mean_ttr_h"),
    )


def temporal_proximity(comparison: DataFrame, windows=PROXIMITY_WINDOWS) -> DataFrame:
    """Recoveries within each window of the suggestion, over all recoveries."""
    rec = comparison.where(F.col("recovered") == 1)
    h = F.abs(F.col("hours_suggested_to_recovered"))
    row = rec.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(h <= F.lit(w)).alias(f"w{w}") for w in windows],
    )
    stack = F.explode(F.array(*[F.struct(F.lit(int(w)).alias("window_hours"), F.col(f"w{w}").alias("within")) for w in windows]))
    return row.select(stack.alias("s"), "total").select(
        "s.window_hours",
        F.col("s.within").cast("long").alias("within"),
        F.col("total").cast("long").alias("total"),
        F.when(F.col("total") > 0, F.lit(100.0) * F.col("s.within") / F.col("total")).otherwise(F.lit(0.0)).alias("pct"),
    )


def high_value_missed(comparison: DataFrame, factor: float = HIGH_VALUE_FACTOR) -> DataFrame:
    rate = comparison.agg(F.avg(F.col("recovered").cast("double")).alias("rate"))
    threshold = F.lit(float(factor)) * F.col("rate")
    p = F.col("suggested_max_prob")
    missed = comparison.crossJoin(F.broadcast(rate)).agg(
        F.first("rate").alias("rate"),
        F.count_if((F.col("recovered") == 0) & p.isNotNull() & (p > threshold)).alias("missed"),
    )
    return missed.select(
        F.lit(float(factor)).alias("factor"), (F.lit(float(factor)) * F.col("rate")).alias("threshold"),
        F.col("missed").cast("long").alias("missed"),
    )


def ev_lift(comparison: DataFrame) -> DataFrame:
    scored = F.col("suggested_max_prob").isNotNull()
    ev = F.coalesce(F.col("ev_lift"), F.lit(0.0))
    return comparison.agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_if(scored).cast("long").alias("n_scored"),
        F.coalesce(F.sum(ev), F.lit(0.0)).alias("total_ev_lift"),
        F.coalesce(F.sum(F.when(scored, ev)), F.lit(0.0)).alias("scored_ev_lift"),
    )


def shadow_coverage(shadow_log: DataFrame, comparison: DataFrame) -> DataFrame:
    log = shadow_log.agg(
        F.count(F.lit(1)).cast("long").alias("n_log_rows"),
        F.count_distinct("invoice_id").cast("long").alias("n_invoices"),
        F.count_distinct("inference_run_at").cast("long").alias("n_runs"),
        F.min("inference_run_at").alias("first_run_at"),
        F.max("inference_run_at").alias("last_run_at"),
    )
    cmp = comparison.agg(
        F.count_if(F.col("suggested_max_prob").isNotNull()).cast("long").alias("n_scored"),
        F.coalesce(F.sum("recovered"), F.lit(0)).cast("long").alias("n_recovered"),
        F.count_if((F.col("recovered") == 1) & F.col("hours_suggested_to_recovered").isNotNull()).cast("long").alias("n_valid_ttr"),
    )
    return log.crossJoin(cmp)


def dual_path_summary(shadow_log: DataFrame, attempts: DataFrame, start=DEFAULT_OUTCOME_START) -> DataFrame:
    """Recovery rate and mean suggestion-to-recovery hours for the first and the latest view."""
    views = shadow_first_last(shadow_log)
    outcomes = invoice_outcomes(attempts, start)
    pre = pre_recovery_attempt(attempts, start)
    parts = []
    for v in ("first", "latest"):
        cmp = compare_view(views.where(F.col("view") == v).drop("view"), outcomes, pre, with_deciles=False)
        parts.append(
            cmp.agg(
                F.count(F.lit(1)).cast("long").alias("n"),
                F.avg(F.col("recovered").cast("double")).alias("recovery_rate"),
                F.avg(F.when(F.col("recovered") == 1, F.col("hours_suggested_to_recovered"))).alias("mean_ttr_hours"),
            ).select(F.lit(v).alias("view"), "*")
        )
    return parts[0].unionByName(parts[1])
