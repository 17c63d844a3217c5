"""Dispatch, comparison and metric queries against their reference SQL at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from retry_analytics import entrypoints as ep
from retry_analytics.operators import compare_sql as c
from retry_analytics.operators import dispatch_sql as d
from retry_analytics.operators import metrics_sql as m
from retry_analytics.operators import payments_sql as p
from tests.oracle import assert_same, duck

CASES = [
    ("recovery_cohorts", ep.recovery_cohorts, p.RECOVERY_COHORTS_SQL),
    ("payment_reconciliation", ep.payment_reconciliation, p.PAYMENT_RECONCILIATION_SQL),
    ("rollout_effect", ep.rollout_effect, p.ROLLOUT_EFFECT_SQL),
    ("dispatch_replay", ep.dispatch_replay, p.DISPATCH_REPLAY_SQL),
    ("transaction_intake", ep.transaction_intake, p.TRANSACTION_INTAKE_SQL),
    ("schedule_status_update", ep.schedule_status_update, d.SCHEDULE_STATUS_UPDATE_SQL),
    ("retry_timing_effect", ep.retry_timing_effect, c.RETRY_TIMING_EFFECT_SQL),
    ("due_retries", ep.due_retries, d.DUE_RETRIES_SQL),
    ("rolling_retry_counts", ep.rolling_retry_counts, d.ROLLING_RETRY_COUNTS_SQL),
    ("velocity_cap", ep.velocity_cap, d.VELOCITY_CAP_SQL),
    ("idempotent_outbox", ep.idempotent_outbox, d.IDEMPOTENT_OUTBOX_SQL),
    ("response_normalize", ep.response_normalize, d.RESPONSE_NORMALIZE_SQL),
    ("model_vs_reality", ep.model_vs_reality, d.MODEL_VS_REALITY_SQL),
    ("invoice_status_resolve", ep.invoice_status_resolve, d.INVOICE_STATUS_RESOLVE_SQL),
    ("shadow_first_last", ep.shadow_first_last, c.SHADOW_FIRST_LAST_SQL),
    ("pre_recovery_attempt", ep.pre_recovery_attempt, c.PRE_RECOVERY_ATTEMPT_SQL),
    ("snapshot_backfill", ep.snapshot_backfill, c.SNAPSHOT_BACKFILL_SQL),
    ("shadow_comparison", ep.shadow_comparison, c.SHADOW_COMPARISON_SQL),
    ("score_deciles", ep.score_deciles, c.SCORE_DECILES_SQL),
    ("decile_stats", ep.decile_stats, c.DECILE_STATS_SQL),
    ("top_decile_lift", ep.top_decile_lift, c.TOP_DECILE_LIFT_SQL),
    ("decline_code_matrix", ep.decline_code_matrix, c.DECLINE_CODE_MATRIX_SQL),
    ("temporal_proximity", ep.temporal_proximity, c.TEMPORAL_PROXIMITY_SQL),
    ("high_value_missed", ep.high_value_missed, c.HIGH_VALUE_MISSED_SQL),
    ("ev_lift", ep.ev_lift, c.EV_LIFT_SQL),
    ("shadow_coverage", ep.shadow_coverage, c.SHADOW_COVERAGE_SQL),
    ("dual_path_summary", ep.dual_path_summary, c.DUAL_PATH_SUMMARY_SQL),
    ("brier_score", ep.brier_score, m.BRIER_SCORE_SQL),
    ("calibration_error", ep.calibration_error, m.CALIBRATION_ERROR_SQL),
    ("reliability_table", ep.reliability_table, m.RELIABILITY_TABLE_SQL),
    ("roc_auc", ep.roc_auc, m.ROC_AUC_SQL),
    ("average_precision", ep.average_precision, m.AVERAGE_PRECISION_SQL),
    ("pr_curve", ep.pr_curve, m.PR_CURVE_SQL),
    ("cumulative_gains", ep.cumulative_gains, m.CUMULATIVE_GAINS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)


@pytest.mark.parametrize("name,fn,sql", [
    ("trigger_job", ep.trigger_job, d.TRIGGER_JOB_SQL),
    ("trigger_run_summary", ep.trigger_run_summary, d.TRIGGER_RUN_SUMMARY_SQL),
], ids=["trigger_job", "trigger_run_summary"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trigger_matches_reference_sql(spark, request, which, name, fn, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql)
