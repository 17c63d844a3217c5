"""Training, calibration and threshold selection.

The classifier is gradient-boosted trees over the 21 features
(:mod:`retry_analytics.operators.boosting`); new countries or gateways are
still scored. Training stops after 50 rounds without gain on the validation
rows and keeps the best round. A fitted isotonic map and a temperature turn raw
probabilities into final scores
(:class:`retry_analytics.operators.scoring.CalibratedModel`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retry_analytics.functions.columns import uniform
from retry_analytics.operators.boosting import BoostedTrees, fit_boosted_trees
from retry_analytics.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, sanitize
from retry_analytics.operators.metrics import isotonic_fit, score_counts_by
from retry_analytics.operators.scoring import CalibratedModel

MAX_ROUNDS = 1000
LEARNING_RATE = 0.05
DEPTH = 6
PATIENCE = 50
SEED = 42
TEMPERATURE = 1.25


def fit_linear_classifier(train: DataFrame, label: str = "is_success") -> CalibratedModel:
    """A logistic regression over the same features, the simpler candidate beside the boosted trees."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    places, coded = ([f"{c}__{kind}" for c in CATEGORICAL_FEATURES] for kind in ("idx", "code"))
    stages = [
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=places, handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=places, outputCols=coded, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + coded, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.001),
    ]
    return CalibratedModel(Pipeline(stages=stages).fit(prepare(train, label)), None, 1.0, "logistic_regression")


def prepare(rows: DataFrame, label: str = "is_success") -> DataFrame:
    """Model inputs: sanitized features and a double label."""
    return sanitize(rows).withColumn(label, F.col(label).cast("double"))


def fit_classifier(
    rows: DataFrame, train: Column, validation: Column, label: str = "is_success", max_rounds: int = MAX_ROUNDS, **kw
) -> BoostedTrees:
    """Boosted trees fit on the ``train`` rows, with as many rounds as serve the ``validation`` rows best."""
    return fit_classifiers(rows, [(train, validation)], label, max_rounds, **kw)[0]


def fit_classifiers(
    rows: DataFrame, parts: Sequence[tuple[Column, Column]], label: str = "is_success", max_rounds: int = MAX_ROUNDS, **kw
) -> list[BoostedTrees]:
    """One classifier for each pair of training and validation rows, fitted side by side."""
    return fit_boosted_trees(
        sanitize(rows), label, NUMERIC_FEATURES, CATEGORICAL_FEATURES, parts,
        rounds=max_rounds, learning_rate=LEARNING_RATE, depth=DEPTH, patience=PATIENCE, **kw,
    )


def fit_calibrated(
    rows: DataFrame,
    train: Column,
    validation: Column,
    calibration: DataFrame,
    label: str = "is_success",
    temperature: float = TEMPERATURE,
    version: str = "model",
    **kw,
) -> CalibratedModel:
    """Boosted trees fit on train (stopping on validation), isotonic map fit on calibration scores."""
    classifier = fit_classifier(rows, train, validation, label, **kw)
    raw = CalibratedModel(classifier, None, 1.0, version).raw_scores(calibration, "raw_prob")
    iso = isotonic_fit(raw, "raw_prob", label)
    return CalibratedModel(classifier, iso, temperature, version)


def feature_importance(spark: SparkSession, model: CalibratedModel, top: int = 20) -> DataFrame:
    """Features ranked by their share of the gain of all splits, top ``top``."""
    ranked = sorted(model.classifier.importance().items(), key=lambda item: (-item[1], item[0]))[:top]
    return spark.createDataFrame([(i, *item) for i, item in enumerate(ranked, 1)], "rank int, feature string, importance double")


def f2_threshold(validation: DataFrame, holdout: DataFrame, p: str = "prob", y: str = "is_success") -> DataFrame:
    """Validation threshold with the highest F2 (ties to the lowest), evaluated on the holdout.

    Always one row; without a success in validation there is no threshold, and the holdout figures are 0.
    """
    found = f2_threshold_by(validation.withColumn("_g", F.lit(0)), holdout.withColumn("_g", F.lit(0)), ["_g"], p, y)
    one = validation.sparkSession.range(1).select(F.lit(0).alias("_g")).join(found, "_g", "left").drop("_g")
    return one.fillna(0, [c for c in one.columns if c not in ("threshold", "val_f2")])


def f2_threshold_by(validation: DataFrame, holdout: DataFrame, groups: Sequence[str], p: str = "prob", y: str = "is_success") -> DataFrame:
    groups = list(groups)
    c = score_counts_by(validation, groups, p, y)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.try_divide("tp", "total_pos")
    f2 = F.try_divide(F.lit(5.0) * prec * rec, F.lit(4.0) * prec + rec)
    cand = c.withColumn("_f2", f2).where(F.col("_f2").isNotNull())
    best = cand.groupBy(*groups).agg(
        F.max_by(F.struct(F.col("p").alias("threshold"), F.col("_f2").alias("val_f2")), F.struct(F.col("_f2"), -F.col("p"))).alias("b")
    ).select(*groups, "b.threshold", "b.val_f2")
    h = holdout.select(*groups, F.col(p).cast("double").alias("_p"), F.col(y).cast("double").alias("_y"))
    joined = h.join(F.broadcast(best), groups)
    hit = F.col("_p") >= F.col("threshold")
    agg = joined.groupBy(*groups, "threshold", "val_f2").agg(
        F.sum(F.when(hit, F.col("_y")).otherwise(0.0)).alias("tp"),
        F.sum(F.when(hit, 1.0 - F.col("_y")).otherwise(0.0)).alias("fp"),
        F.sum("_y").alias("hold_pos"),
    )
    hp = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    hr = F.coalesce(F.try_divide(F.col("tp"), F.col("hold_pos")), F.lit(0.0))
    hf = F.coalesce(F.try_divide(F.lit(5.0) * hp * hr, F.lit(4.0) * hp + hr), F.lit(0.0))
    out = best.join(agg.select(*groups, "tp", "fp", "hold_pos"), groups, "left")
    return out.select(
        *groups, "threshold", "val_f2",
        F.coalesce(hp, F.lit(0.0)).alias("holdout_precision"),
        F.coalesce(hr, F.lit(0.0)).alias("holdout_recall"),
        F.coalesce(hf, F.lit(0.0)).alias("holdout_f2"),
        F.coalesce(F.col("tp"), F.lit(0.0)).cast("long").alias("_tp"),
        F.coalesce(F.col("tp") + F.col("fp"), F.lit(0.0)).cast("long").alias("_n"),
    )


PROFIT_PERCENTILES = [q / 100.0 for q in range(99, 49, -1)]
RETRY_COST = 0.10


def profit_threshold(
    validation: DataFrame,
    holdout: DataFrame,
    p: str = "prob",
    y: str = "is_success",
    amount: str = "amount",
    cost: float = RETRY_COST,
) -> DataFrame:
    """Among the 99th..50th percentiles of validation scores, the most profitable threshold.

    profit(t) = success amounts with p ≥ t − cost × rows with p ≥ t; ties go
    to the highest t. Rows are summed by the interval of thresholds they lie
    in, and the at most 50 intervals are then added up from the top.
    """
    v = validation.select(F.col(p).cast("double").alias("_p"), F.col(y).cast("double").alias("_y"), F.col(amount).cast("double").alias("_a"))
    cands = v.agg(F.array_sort(F.array_distinct(F.percentile("_p", F.array(*map(F.lit, PROFIT_PERCENTILES))))).alias("ts"))

    def profits(rows):
        reached = F.size(F.filter("ts", lambda t: t <= F.col("_p"))) - 1
        sums = rows.where("_p is not null").crossJoin(F.broadcast(cands)).groupBy(reached.alias("pos")).agg(
            F.sum(F.when(F.col("_y") == 1, F.col("_a"))).alias("revenue"), F.count("*").alias("n")
        )
        above = Window.orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, 0)
        return cands.select(F.posexplode("ts").alias("pos", "t")).join(sums, "pos", "left").select(
            "t", F.coalesce(F.sum("revenue").over(above), F.lit(0.0)).alias("revenue"),
            (F.lit(float(cost)) * F.coalesce(F.sum("n").over(above), F.lit(0))).alias("cost"),
        ).withColumn("profit", F.col("revenue") - F.col("cost"))

    val = profits(v)
    best = val.agg(F.max_by(F.struct(F.col("t").alias("threshold"), F.col("profit").alias("val_profit")), F.struct("profit", "t")).alias("b")).select("b.*")
    h = holdout.select(F.col(p).cast("double").alias("_p"), F.col(y).cast("double").alias("_y"), F.col(amount).cast("double").alias("_a"))
    hit = F.col("_p") >= F.col("threshold")
    hold = h.crossJoin(F.broadcast(best)).agg(
        F.coalesce(F.sum(F.when(hit & (F.col("_y") == 1), F.col("_a"))), F.lit(0.0)).alias("holdout_revenue"),
        (F.lit(float(cost)) * F.count_if(hit)).alias("holdout_cost"),
    )
    return best.crossJoin(hold).select(
        "threshold", "val_profit", "holdout_revenue", "holdout_cost",
        (F.col("holdout_revenue") - F.col("holdout_cost")).alias("holdout_profit"),
    )


def balanced_class_weights(rows: DataFrame, label: str = "is_success") -> DataFrame:
    """weight = largest class count / own class count (one row per class, broadcast)."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    top = counts.agg(F.max("_c").alias("_m"))
    weights = counts.crossJoin(top).select(label, (F.col("_m") / F.col("_c")).cast("double").alias("weight"))
    return rows.join(F.broadcast(weights), label, "left")


def group_folds(rows: DataFrame, n_folds: int = 5, seed: int = SEED, group: str = "linked_invoice_id") -> DataFrame:
    """Fold of each row from a keyed hash of its group, so no group spans two folds."""
    return rows.withColumn("fold", F.least(F.floor(uniform(seed, group) * n_folds), F.lit(n_folds - 1)).cast("int"))


def model_comparison(scored: DataFrame, model_col: str = "model", p: str = "prob", y: str = "is_success", floor: float = 0.05) -> DataFrame:
    """Per model on one holdout: AP, best recall at precision ≥ ``floor``, and its F2 operating point."""
    from retry_analytics.operators.metrics import average_precision_by

    groups = [model_col]
    ap = average_precision_by(scored, groups, p, y).select(model_col, "ap")
    c = score_counts_by(scored, groups, p, y)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    rec = F.when(F.col("total_pos") > 0, F.col("tp") / F.col("total_pos"))
    rp = c.groupBy(model_col).agg(F.coalesce(F.max(F.when(prec >= floor, rec)), F.lit(0.0)).alias("recall_at_p05"))
    f2 = f2_threshold_by(scored, scored, groups, p, y).select(
        model_col, F.col("threshold").alias("f2_threshold"), F.col("_tp").alias("recoveries"), F.col("_n").alias("attempts")
    )
    return ap.join(rp, model_col, "outer").join(f2, model_col, "left").select(
        model_col, "ap", "recall_at_p05", "f2_threshold", "recoveries", "attempts"
    )
