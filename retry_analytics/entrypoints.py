"""Every job of the library as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(subscriptions, payment_transactions, shadow_log, dunning_schedule,
trigger_history, api_responses, status_responses, status_map,
country_zones, postal_zones). Each function returns a lazy DataFrame with
the job's result; jobs that write tables (schedules, logs, snapshots,
streams) write below a fresh folder in the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they stored.

Jobs that need a trained model fit one on the same tables with the rolling
time split (once per process and folder) and score with its calibrated
probability.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.operators import backtest as bt
from retry_analytics.operators import compare as cmp
from retry_analytics.operators import dispatch as dsp
from retry_analytics.operators import metrics as mt
from retry_analytics.operators import drift, intake, payments, replay, timing
from retry_analytics.operators import model as mdl
from retry_analytics.operators import splits as spl
from retry_analytics.operators.active import ACTIVE_COLUMNS, DEFAULT_AS_OF, SHADOW_ACTIVE_COLUMNS, previous_state
from retry_analytics.operators.enrich import (
    best_subscription as _best_subscription,
    card_attributes_norm as _card_attributes_norm,
    decline_code_norm as _decline_code_norm,
    decline_type as _decline_type,
    email_domain_category as _email_domain_category,
    invoice_link_extract as _invoice_link_extract,
    source_scan as _source_scan,
)
from retry_analytics.operators.calibration import calibration_tuning as tune_calibration
from retry_analytics.operators.features import (
    CANDIDATE_COLUMNS,
    FEATURES,
    TRAINING_COLUMNS,
    candidate_slots as _candidate_slots,
    previous_attempt_lags as _previous_attempt_lags,
    sanitize,
)
from retry_analytics.operators.slots import SCHEDULE_COLUMNS
from retry_analytics.operators.slots import best_slot as _best_slot
from retry_analytics.plans import attempts as pa
from retry_analytics.plans import dispatch as pd_
from retry_analytics.plans import inference as pi
from retry_analytics.plans import training as pt
from retry_analytics.plans.schedule import update_schedule
from retry_analytics.session import shared_dir, stored_table, use_utc
from retry_analytics.sources.sinks import append_partitioned, cached_snapshot, read_csv_log, read_with_schema, write_csv_log
from retry_analytics.sources.tables import Tables

SHADOW_AS_OF = dt.datetime(2026, 2, 27, 0, 10)
RUN_ID = "run_20260227T0610"
KEYS = ["linked_invoice_id", "invoice_attempt_no"]
MODEL_ROW_COLUMNS = list(dict.fromkeys([*KEYS, *FEATURES, "is_success"]))


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _out(spark: SparkSession, job: str) -> str:
    """A new output folder for one job run, below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/retry_analytics/{job}/{uuid.uuid4().hex}"


def _model(spark: SparkSession, tables_dir: str):
    return pt.shared_model(spark, tables_dir, mdl.MAX_ROUNDS)


# ----------------------------------------------------------------- sources


def source_scan(spark, tables_dir):
    return _source_scan(_t(spark, tables_dir).payment_transactions)


def raw_snapshot_cache(spark, tables_dir, location: str | None = None, force_refresh: bool = False):
    t = _t(spark, tables_dir)
    return cached_snapshot(spark, location or _out(spark, "snapshot"), lambda: pa.attempts(t), force_refresh)


# ----------------------------------------------------------------- enrichment


def best_subscription(spark, tables_dir):
    return _best_subscription(_t(spark, tables_dir).subscriptions)


def invoice_link_extract(spark, tables_dir):
    return _invoice_link_extract(_t(spark, tables_dir).payment_transactions)


def card_attributes_norm(spark, tables_dir):
    return _card_attributes_norm(_t(spark, tables_dir).payment_transactions)


def email_domain_category(spark, tables_dir):
    return _email_domain_category(_t(spark, tables_dir).subscriptions)


def decline_code_norm(spark, tables_dir):
    return _decline_code_norm(_t(spark, tables_dir).payment_transactions)


def decline_type(spark, tables_dir):
    return _decline_type(_t(spark, tables_dir).payment_transactions)


def enriched_attempts(spark, tables_dir):
    return pa.attempts(_t(spark, tables_dir))


def attempt_timezone(spark, tables_dir):
    t = _t(spark, tables_dir)
    return pa.zoned(pa.attempts(t), t).select(*KEYS, "billing_country", "billing_zip", "timezone")


def local_time_features(spark, tables_dir):
    return pa.localized_attempts(_t(spark, tables_dir)).select(
        *KEYS, "timezone", "localized_time", "local_day_of_month", "local_hour", "local_day_of_week"
    )


def invoice_outcomes(spark, tables_dir):
    return cmp.invoice_outcomes(pa.attempts(_t(spark, tables_dir)))


def active_invoices(spark, tables_dir):
    return pa.active_table(_t(spark, tables_dir), DEFAULT_AS_OF).select(*ACTIVE_COLUMNS).orderBy("updated_at", "linked_invoice_id")


def active_invoices_shadow(spark, tables_dir):
    return pa.active_table(_t(spark, tables_dir), DEFAULT_AS_OF, soft_only=False).select(*SHADOW_ACTIVE_COLUMNS)


def previous_state_rows(spark, tables_dir):
    return previous_state(pa.active_table(_t(spark, tables_dir), DEFAULT_AS_OF))


def serving_features(spark, tables_dir):
    return pa.serving_table(_t(spark, tables_dir), DEFAULT_AS_OF).select("invoice_id", *FEATURES)


def previous_attempt_lags(spark, tables_dir):
    return _previous_attempt_lags(pa.attempts(_t(spark, tables_dir)))


def training_features(spark, tables_dir):
    return pa.training_table(_t(spark, tables_dir)).select(*TRAINING_COLUMNS)


def model_input_sanitize(spark, tables_dir):
    return sanitize(pa.training_table(_t(spark, tables_dir))).select(*TRAINING_COLUMNS)


# ----------------------------------------------------------------- slot search


def candidate_slots(spark, tables_dir):
    serving = pa.serving_table(_t(spark, tables_dir), DEFAULT_AS_OF)
    return _candidate_slots(serving, DEFAULT_AS_OF).select(*CANDIDATE_COLUMNS)


def best_slot(spark, tables_dir):
    t = _t(spark, tables_dir)
    serving = pa.serving_table(t, DEFAULT_AS_OF)
    return _best_slot(pi.scored_candidates(serving, _model(spark, tables_dir), DEFAULT_AS_OF))


def inference_job(spark, tables_dir):
    return pi.inference_job(_t(spark, tables_dir), _out(spark, "inference"), model=_model(spark, tables_dir), run_id=RUN_ID)


def inference_schedule_partitions(spark, tables_dir, hours=(6, 12, 18), first_date="2026-02-28"):
    """The stored schedule after a run at ten past each of ``hours``, read from ``first_date`` on."""
    t, out = _t(spark, tables_dir), _out(spark, "inference")
    append_partitioned(t.dunning_schedule.select(*SCHEDULE_COLUMNS), f"{out}/schedule", "retry_date")
    for hour in hours:
        run_at = dt.datetime(2026, 2, 27, hour, 10)
        pi.inference_job(t, out, model=_model(spark, tables_dir), as_of=run_at, run_id=f"run_{run_at:%Y%m%dT%H%M}")
    stored = read_with_schema(spark, f"{out}/schedule", t.dunning_schedule.schema)
    return stored.where(F.col("retry_date") >= F.lit(first_date).cast("date"))


def feature_log_sample(spark, tables_dir):
    out = _out(spark, "inference")
    pi.inference_job(_t(spark, tables_dir), out, model=_model(spark, tables_dir), run_id=RUN_ID)
    return read_with_schema(spark, f"{out}/feature_log", pi.FEATURE_LOG_SCHEMA)


def shadow_scoring_job(spark, tables_dir):
    run = f"shadow_{SHADOW_AS_OF:%Y%m%dT%H%M}"
    shadow, _ = pi.shadow_scoring_job(_t(spark, tables_dir), _out(spark, "shadow"), _model(spark, tables_dir), SHADOW_AS_OF, run)
    return shadow


def slot_prob_wide(spark, tables_dir):
    run = f"shadow_{SHADOW_AS_OF:%Y%m%dT%H%M}"
    _, wide = pi.shadow_scoring_job(_t(spark, tables_dir), _out(spark, "shadow"), _model(spark, tables_dir), SHADOW_AS_OF, run)
    return wide


def shadow_replay(spark, tables_dir):
    return pi.shadow_replay(_t(spark, tables_dir), _out(spark, "replay"), _model(spark, tables_dir))


def shadow_log_csv_roundtrip(spark, tables_dir):
    t = _t(spark, tables_dir)
    path = f"{_out(spark, 'shadow_csv')}/shadow_log"
    write_csv_log(t.shadow_log, path, mode="append")
    return read_csv_log(spark, path, pi.SHADOW_LOG_SCHEMA)


# ----------------------------------------------------------------- dispatch


def due_retries(spark, tables_dir):
    return dsp.due_retries(_t(spark, tables_dir).dunning_schedule)


def traffic_split(spark, tables_dir, pct: float = 50.0, seed: int = 42):
    return dsp.traffic_split(dsp.due_retries(_t(spark, tables_dir).dunning_schedule), pct, seed)


def rolling_retry_counts(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dsp.rolling_retry_counts(dsp.due_retries(t.dunning_schedule), t.trigger_history, dsp.DEFAULT_DUE_AS_OF)


def velocity_cap(spark, tables_dir):
    t = _t(spark, tables_dir)
    due = dsp.due_retries(t.dunning_schedule)
    return dsp.velocity_cap(due, dsp.rolling_retry_counts(due, t.trigger_history, dsp.DEFAULT_DUE_AS_OF))


def idempotent_outbox(spark, tables_dir):
    return trigger_job_outbox(spark, tables_dir).drop("send_order", "not_before")


def trigger_job_outbox(spark, tables_dir):
    return pd_.store_outbox(_t(spark, tables_dir), f"{_out(spark, 'outbox')}/outbox")


def outbox_send_times(spark, tables_dir):
    return dsp.outbox_send_times(pd_.outbox_for_hour(_t(spark, tables_dir)), dsp.DEFAULT_DUE_AS_OF)


def response_normalize(spark, tables_dir):
    return dsp.response_normalize(_t(spark, tables_dir).api_responses)


def trigger_job(spark, tables_dir):
    audit, _, _ = pd_.trigger_job(_t(spark, tables_dir), _out(spark, "trigger"))
    return audit


def trigger_run_summary(spark, tables_dir):
    return dsp.trigger_run_summary(pd_.trigger_rows(_t(spark, tables_dir)))


def trigger_log_append(spark, tables_dir):
    return pd_.trigger_log_after_append(_t(spark, tables_dir), _out(spark, "trigger"))


def model_vs_reality(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dsp.model_vs_reality(t.trigger_history, t.dunning_schedule)


def schedule_status_update(spark, tables_dir):
    """The stored schedule after closing rows that were called or whose invoice is paid."""
    return update_schedule(_t(spark, tables_dir), _out(spark, "schedule"))


def dispatch_replay(spark, tables_dir):
    """Which retries the hourly dispatcher would send, played over the whole schedule."""
    return replay.dispatch_replay(_t(spark, tables_dir).dunning_schedule)


def invoice_status_resolve(spark, tables_dir):
    t = _t(spark, tables_dir)
    return dsp.invoice_status_resolve(t.status_responses, t.status_map)


# ----------------------------------------------------------------- payments


def transaction_intake(spark, tables_dir):
    """Current version of every transaction, stored as a clean table and a quarantine."""
    return intake.take_in(_t(spark, tables_dir).payment_transactions, _out(spark, "intake"))


def recovery_cohorts(spark, tables_dir):
    """Share of each week's failed invoices and money that came back within days."""
    return payments.recovery_cohorts(_t(spark, tables_dir).payment_transactions)


def payment_reconciliation(spark, tables_dir):
    """Retried charges against booked payments, per invoice."""
    t = _t(spark, tables_dir)
    return payments.payment_reconciliation(t.trigger_history, t.payment_transactions)


def rollout_effect(spark, tables_dir):
    """Payments after sent retries against those after retries held back."""
    t = _t(spark, tables_dir)
    return payments.rollout_effect(t.dunning_schedule, t.trigger_history, t.payment_transactions)


# ----------------------------------------------------------------- shadow versus actual


def pre_recovery_attempt(spark, tables_dir):
    return cmp.pre_recovery_attempt(pa.attempts(_t(spark, tables_dir)))


def shadow_first_last(spark, tables_dir):
    return cmp.shadow_first_last(_t(spark, tables_dir).shadow_log)


def snapshot_backfill(spark, tables_dir):
    t = _t(spark, tables_dir)
    latest = cmp.shadow_first_last(t.shadow_log).where(F.col("view") == "latest")
    return cmp.snapshot_backfill(latest.select("invoice_id", "raw_features_snapshot"), cmp.pre_recovery_attempt(pa.attempts(t)))


def shadow_comparison(spark, tables_dir):
    path = f"{_out(spark, 'comparison')}/shadow_comparison"
    _comparison(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _comparison(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cmp.shadow_comparison(t.shadow_log, pa.attempts(t))


def score_deciles(spark, tables_dir):
    return cmp.score_deciles(_comparison(spark, tables_dir))


def decile_stats(spark, tables_dir):
    return cmp.decile_stats(_comparison(spark, tables_dir))


def top_decile_lift(spark, tables_dir):
    return cmp.top_decile_lift(_comparison(spark, tables_dir))


def decline_code_matrix(spark, tables_dir):
    return cmp.decline_code_matrix(_comparison(spark, tables_dir))


def temporal_proximity(spark, tables_dir):
    return cmp.temporal_proximity(_comparison(spark, tables_dir))


def high_value_missed(spark, tables_dir):
    return cmp.high_value_missed(_comparison(spark, tables_dir))


def ev_lift(spark, tables_dir):
    return cmp.ev_lift(_comparison(spark, tables_dir))


def shadow_coverage(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cmp.shadow_coverage(t.shadow_log, cmp.shadow_comparison(t.shadow_log, pa.attempts(t)))


def dual_path_summary(spark, tables_dir):
    t = _t(spark, tables_dir)
    return cmp.dual_path_summary(t.shadow_log, pa.attempts(t))


def brier_score(spark, tables_dir):
    return mt.brier_score(_comparison(spark, tables_dir))


def calibration_error(spark, tables_dir):
    return mt.calibration_error(_comparison(spark, tables_dir))


def reliability_table(spark, tables_dir):
    return mt.reliability_table(_comparison(spark, tables_dir))


def roc_auc(spark, tables_dir):
    return mt.roc_auc(_comparison(spark, tables_dir))


def average_precision(spark, tables_dir):
    return mt.average_precision(_comparison(spark, tables_dir))


def pr_curve(spark, tables_dir):
    return mt.pr_curve(_comparison(spark, tables_dir))


def cumulative_gains(spark, tables_dir):
    return mt.cumulative_gains(_comparison(spark, tables_dir))


def bootstrap_ci(spark, tables_dir, n_resamples: int = 500, seed: int = 42):
    return mt.bootstrap_ci(_materialized_comparison(spark, tables_dir), n_resamples, seed=seed)


def isotonic_calibration(spark, tables_dir):
    return mt.isotonic_calibration(_comparison(spark, tables_dir))


def calibrated_scoring(spark, tables_dir):
    return mt.calibrated_scoring(mt.isotonic_calibration(_comparison(spark, tables_dir)))


def _materialized_comparison(spark, tables_dir):
    return pt.materialize(_comparison(spark, tables_dir))


def comparison_report(spark, tables_dir):
    from retry_analytics.plans.report import comparison_report as report

    t = _t(spark, tables_dir)
    return report(t.shadow_log, pa.attempts(t), _out(spark, "report"))


# ----------------------------------------------------------------- splits and training


def _training(spark, tables_dir):
    return pa.training_table(_t(spark, tables_dir))


def temporal_split(spark, tables_dir):
    marked = spl.mark_splits(_training(spark, tables_dir), spl.FIXED_BOUNDS)
    spl.require_nonempty(spl.split_sizes(marked))
    return marked.select(*KEYS, "updated_at", "in_train", "in_cal", "in_val")


def rolling_split(spark, tables_dir):
    b = spl.rolling_bounds()
    marked = spl.mark_splits(_training(spark, tables_dir), b)
    return spl.with_bound_text(marked, b).select(*KEYS, "updated_at", "in_train", "in_cal", "in_val", *spl.BOUND_NAMES)


def quantile_time_split(spark, tables_dir):
    # The quantile reads the times several times, so the rows are built once and only these columns of them.
    return spl.quantile_time_split(stored_table(_training(spark, tables_dir).select(*KEYS, "updated_at")))


def trailing_holdout_split(spark, tables_dir):
    return spl.trailing_holdout_split(_training(spark, tables_dir)).select(*KEYS, "updated_at", "split")


def stratified_split(spark, tables_dir):
    return spl.stratified_split(_training(spark, tables_dir)).select(*KEYS, "is_success", "is_test")


def balanced_class_weights(spark, tables_dir):
    return mdl.balanced_class_weights(_training(spark, tables_dir)).select(*KEYS, "is_success", "weight")


def _marked(spark, tables_dir):
    _t(spark, tables_dir)
    return pt.shared_split_rows(spark, tables_dir)


def train_classifier(spark, tables_dir):
    model = _model(spark, tables_dir)
    model.save(f"{_out(spark, 'models')}/{model.version}")
    marked = _marked(spark, tables_dir)
    rows = marked.where(F.col("in_cal") | F.col("in_val")).withColumn(
        "split",
        F.explode(
            F.filter(
                F.array(F.when(F.col("in_cal"), F.lit("calibration")), F.when(F.col("in_val"), F.lit("validation"))),
                lambda s: s.isNotNull(),
            )
        ),
    )
    return model.raw_scores(rows.select(*MODEL_ROW_COLUMNS, "split"), "raw_prob").select(*KEYS, "split", "raw_prob")


def _scored_split(spark, tables_dir, flag: str):
    marked = _marked(spark, tables_dir)
    return _model(spark, tables_dir).score(marked.where(F.col(flag)), "prob")


def f2_threshold(spark, tables_dir):
    val = _scored_split(spark, tables_dir, "in_val")
    hold = _scored_split(spark, tables_dir, "in_holdout")
    return mdl.f2_threshold(val, hold).select("threshold", "val_f2", "holdout_precision", "holdout_recall", "holdout_f2")


def profit_threshold(spark, tables_dir):
    val = _scored_split(spark, tables_dir, "in_val")
    hold = _scored_split(spark, tables_dir, "in_holdout")
    return mdl.profit_threshold(val, hold)


def feature_importance(spark, tables_dir):
    return mdl.feature_importance(spark, _model(spark, tables_dir))


def feature_attribution(spark, tables_dir, sample_rows: int = 5000, seed: int = 42):
    """What each feature adds to the model's log-odds, for a sample of training rows."""
    from retry_analytics.operators.attribution import shapley_sample

    marked = _marked(spark, tables_dir)
    return shapley_sample(marked.where(F.col("in_train")), _model(spark, tables_dir).classifier, sample_rows, seed)


def calibration_tuning(spark, tables_dir):
    """Isotonic and sigmoid calibration at four temperatures, judged on validation rows."""
    model, marked = _model(spark, tables_dir), _marked(spark, tables_dir)
    cal, val = (model.raw_scores(marked.where(part).select(*MODEL_ROW_COLUMNS), "raw_prob") for part in ("in_cal", "in_val"))
    return tune_calibration(cal, val)


def feature_drift(spark, tables_dir):
    """Distance of each day's logged features from those of the training rows."""
    return drift.feature_drift(_marked(spark, tables_dir).where("in_train"), drift.logged_features(_t(spark, tables_dir).shadow_log))


def retry_timing_effect(spark, tables_dir):
    """Success of attempts by their distance from the nearest suggested retry time."""
    t = _t(spark, tables_dir)
    return timing.retry_timing_effect(t.shadow_log, pa.attempts(t))


def model_comparison(spark, tables_dir):
    """Boosted trees, with and without calibration, and a logistic regression on the same holdout rows."""
    model, marked = _model(spark, tables_dir), _marked(spark, tables_dir)
    linear = mdl.fit_linear_classifier(marked.where("in_train"))
    hold = marked.where("in_holdout").select(*MODEL_ROW_COLUMNS)
    scored = {
        "boosted_trees_calibrated": model.score(hold, "prob"),
        "boosted_trees_raw": model.raw_scores(hold, "prob"),
        "logistic_regression": linear.raw_scores(hold, "prob"),
    }
    named = [rows.withColumn("model", F.lit(name)) for name, rows in scored.items()]
    return mdl.model_comparison(reduce(DataFrame.unionByName, named))


def group_kfold(spark, tables_dir, n_folds: int = 5):
    from retry_analytics.plans.report import group_kfold as kfold

    return kfold(pt.materialize(sanitize(_training(spark, tables_dir))), n_folds)


def retrain_job(spark, tables_dir):
    row, _ = pt.retrain(_t(spark, tables_dir), _out(spark, "retrain"), suffix="20260301")
    return row


# ----------------------------------------------------------------- backtests


def _holdout_scored(spark, tables_dir):
    return _scored_split(spark, tables_dir, "in_holdout")


def ranking_backtest(spark, tables_dir):
    return bt.ranking_backtest(_holdout_scored(spark, tables_dir))


def top1_accuracy(spark, tables_dir):
    return bt.top1_accuracy(bt.ranking_backtest(_holdout_scored(spark, tables_dir)))


def rank_distribution(spark, tables_dir):
    return bt.rank_distribution(bt.ranking_backtest(_holdout_scored(spark, tables_dir)))


def ttr_analysis(spark, tables_dir):
    return bt.ttr_analysis(_holdout_scored(spark, tables_dir))


def full_backtest(spark, tables_dir):
    return bt.full_backtest(_holdout_scored(spark, tables_dir))


def _rank1(spark, tables_dir):
    model = _model(spark, tables_dir)
    marked = _marked(spark, tables_dir)
    hold = marked.where(F.col("in_holdout"))
    scored = model.score(hold, "prob")
    invoices = bt.ranking_backtest(scored).select("invoice_id")
    first = bt.first_holdout_rows(hold, invoices)
    slots = bt.backtest_slots(first)
    per_invoice = bt.rank1_slot_per_invoice(model.score(slots, "prob"))
    return model, first, slots, per_invoice


def rank1_slot_per_invoice(spark, tables_dir):
    return _rank1(spark, tables_dir)[3]


def rank1_slot_share(spark, tables_dir):
    return bt.rank1_slot_share(_rank1(spark, tables_dir)[3])


def circadian_shift(spark, tables_dir):
    _, first, _, per_invoice = _rank1(spark, tables_dir)
    return bt.circadian_shift(first, per_invoice)


def hour_shuffle_test(spark, tables_dir, seed: int = 42):
    model, _, slots, per_invoice = _rank1(spark, tables_dir)
    return bt.hour_shuffle_test(per_invoice, model.score(bt.hour_shuffle(slots, seed), "prob"))


def circadian_summary(spark, tables_dir):
    _, first, _, per_invoice = _rank1(spark, tables_dir)
    return bt.circadian_summary(bt.circadian_shift(first, per_invoice))


def circadian_histograms(spark, tables_dir):
    _, first, _, per_invoice = _rank1(spark, tables_dir)
    return bt.circadian_histograms(bt.circadian_shift(first, per_invoice))


# ----------------------------------------------------------------- streams


def attempts_stream_latest_state(spark, tables_dir):
    from retry_analytics.streaming.latest_state import run_latest_state

    t = _t(spark, tables_dir)
    return run_latest_state(spark, tables_dir, t.subscriptions, _out(spark, "stream_state"), DEFAULT_AS_OF)


def due_retries_stream(spark, tables_dir):
    from retry_analytics.streaming.due import run_due_stream

    _t(spark, tables_dir)
    return run_due_stream(spark, tables_dir, _out(spark, "stream_due"))


def retry_velocity_stream(spark, tables_dir):
    from retry_analytics.streaming.velocity import run_velocity_stream

    _t(spark, tables_dir)
    return run_velocity_stream(spark, tables_dir, _out(spark, "stream_velocity"))


def dunning_expiry_stream(spark, tables_dir):
    """Unpaid invoices without an attempt for 120 hours, from the transaction stream."""
    from retry_analytics.streaming.expiry import run_expiry_stream

    _t(spark, tables_dir)
    return run_expiry_stream(spark, tables_dir, _out(spark, "stream_expiry"))
