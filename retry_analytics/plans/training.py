"""Retraining on rolling time splits.

Features over all history → rolling split → boosted trees (stopping on
validation) → isotonic map on calibration scores → temperature. The
validation metrics, split sizes and bounds form one training-log record,
written as JSON and appended to the training-log table. The feature table is
checkpointed once to the shared folder because four splits and two fits
read it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.operators.features import FEATURES, sanitize, training_rows
from retry_analytics.operators.metrics import average_precision, brier_score, calibration_error, roc_auc
from retry_analytics.operators.model import MAX_ROUNDS, TEMPERATURE, fit_calibrated
from retry_analytics.operators.scoring import CalibratedModel
from retry_analytics.operators.splits import (
    BOUND_NAMES,
    EmptySplitError,
    mark_splits,
    require_nonempty,
    rolling_bounds,
    split_sizes,
)
from retry_analytics.operators.timezones import with_local_time, with_timezone
from retry_analytics.plans.attempts import attempts, training_table
from retry_analytics.session import shared_dir
from retry_analytics.sources.sinks import append_with_schema, cached_snapshot, latest_committed_version
from retry_analytics.sources.tables import Tables

DEFAULT_DAY = dt.date(2026, 3, 1)
TRAINING_LOG_SCHEMA = (
    "run_at TIMESTAMP, suffix STRING, global_start STRING, train_end STRING, cal_start STRING, cal_end STRING, "
    "val_start STRING, val_end STRING, holdout_start STRING, n_train BIGINT, n_cal BIGINT, n_val BIGINT, "
    "auc_val DOUBLE, pr_auc_val DOUBLE, brier_val DOUBLE, ece_val DOUBLE, mce_val DOUBLE, "
    "calibration_temperature DOUBLE, model_uri STRING"
)
KEYS = ["linked_invoice_id", "invoice_attempt_no"]


def split_training_rows(t: Tables, day=DEFAULT_DAY, enriched: DataFrame | None = None, **bounds) -> tuple[DataFrame, dict]:
    """Sanitized training rows with split flags, and the bounds used.

    ``enriched`` (enriched attempts, for example a saved snapshot) replaces
    the enrichment of the raw tables when given.
    """
    b = rolling_bounds(day, **bounds)
    if enriched is None:
        rows = training_table(t)
    else:
        rows = training_rows(with_local_time(with_timezone(enriched, t.country_zones, t.postal_zones)))
    return mark_splits(sanitize(rows), b), b


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the cluster's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def fit_retry_model(marked: DataFrame, version: str, temperature: float = TEMPERATURE, max_rounds: int = MAX_ROUNDS) -> CalibratedModel:
    rows = marked.where(F.col("in_train") | F.col("in_val"))
    validation = F.col("in_val") & ~F.col("in_train")
    return fit_calibrated(
        rows, F.col("in_train"), validation, marked.where("in_cal"), temperature=temperature, version=version, max_rounds=max_rounds
    )


def validation_metrics(scored_val: DataFrame) -> DataFrame:
    """AUC, average precision, Brier, ECE and MCE of calibrated validation scores (one row)."""
    a = roc_auc(scored_val, "prob", "is_success").select("auc")
    ap = average_precision(scored_val, "prob", "is_success").select("ap")
    br = brier_score(scored_val, "prob", "is_success").select("brier")
    ce = calibration_error(scored_val, "prob", "is_success").select("ece", "mce")
    return a.crossJoin(ap).crossJoin(br).crossJoin(ce)


def retrain(
    t: Tables,
    out_dir: str,
    suffix: str,
    day=DEFAULT_DAY,
    temperature: float = TEMPERATURE,
    max_rounds: int = MAX_ROUNDS,
    force_refresh: bool = False,
    run_at: dt.datetime | None = None,
    **bounds,
) -> tuple[DataFrame, CalibratedModel]:
    """Retrain job: returns the appended training-log row and the calibrated model.

    ``out_dir`` holds ``snapshot/`` (the enriched-attempt snapshot, reused
    unless ``force_refresh``), ``models/<suffix>/``, ``training_log/`` and
    ``training_runs/<suffix>.json``. An empty split raises before anything
    is written.
    """
    spark = t.spark
    location = f"{out_dir}/snapshot"
    saved = None if force_refresh else latest_committed_version(spark, location)
    snapshot = spark.read.parquet(saved) if saved else materialize(attempts(t))
    marked, b = split_training_rows(t, day, snapshot, **bounds)
    marked = materialize(marked)
    sizes = split_sizes(marked)
    require_nonempty(sizes)
    if not saved:
        cached_snapshot(spark, location, lambda: snapshot, force_refresh)
    version = f"retry_model_{suffix}"
    model = fit_retry_model(marked, version, temperature, max_rounds)
    model_uri = f"{out_dir}/models/{suffix}"
    model.save(model_uri)
    val = model.score(marked.where(F.col("in_val")).select(*dict.fromkeys([*KEYS, *FEATURES, "is_success"])), "prob")
    metrics = validation_metrics(val)
    run_at = run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = metrics.select(
        F.lit(run_at).cast("timestamp").alias("run_at"),
        F.lit(suffix).alias("suffix"),
        *[F.lit(b[k].isoformat()).alias(k) for k in BOUND_NAMES],
        F.lit(int(sizes["train"])).cast("long").alias("n_train"),
        F.lit(int(sizes["cal"])).cast("long").alias("n_cal"),
        F.lit(int(sizes["val"])).cast("long").alias("n_val"),
        F.col("auc").alias("auc_val"),
        F.col("ap").alias("pr_auc_val"),
        F.col("brier").alias("brier_val"),
        F.col("ece").alias("ece_val"),
        F.col("mce").alias("mce_val"),
        F.lit(float(temperature)).alias("calibration_temperature"),
        F.lit(model_uri).alias("model_uri"),
    )
    row = spark.createDataFrame(row.collect(), TRAINING_LOG_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(f"{out_dir}/training_runs/{suffix}.json")
    append_with_schema(row, f"{out_dir}/training_log", TRAINING_LOG_SCHEMA)
    return row, model


_MODELS: dict[tuple, CalibratedModel] = {}
_MARKED: dict[tuple, DataFrame] = {}


def shared_split_rows(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    """Sanitized training rows with rolling-split flags, checkpointed once per process and folder."""
    key = (id(spark), tables_dir, str(day))
    if key not in _MARKED:
        marked, _ = split_training_rows(Tables(spark, tables_dir), day)
        _MARKED[key] = materialize(marked)
    return _MARKED[key]


def shared_model(spark: SparkSession, tables_dir: str, max_rounds: int, day=DEFAULT_DAY) -> CalibratedModel:
    """A calibrated model fit on the tables at ``tables_dir``, fit once per process."""
    key = (id(spark), tables_dir, max_rounds, str(day))
    if key not in _MODELS:
        marked = shared_split_rows(spark, tables_dir, day)
        require_nonempty(split_sizes(marked))
        _MODELS[key] = fit_retry_model(marked, f"retry_model_{day}", TEMPERATURE, max_rounds)
    return _MODELS[key]


__all__ = ["retrain", "shared_model", "split_training_rows", "EmptySplitError", "TRAINING_LOG_SCHEMA"]
