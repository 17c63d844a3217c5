"""Scorers: anything that adds a success probability ``prob`` to feature rows.

A scorer is a ``DataFrame -> DataFrame`` step, so slot search, backtests and
metrics work the same with a trained model or with a transparent formula.

* :class:`LogitFormulaScorer` – a fixed logistic formula over the features; a
  baseline and a reference scorer whose results can be stated exactly.
* :class:`CalibratedModel` – boosted trees followed by an isotonic
  map and temperature scaling, trained by :mod:`retry_analytics.operators.model`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retry_analytics.operators.boosting import BoostedTrees
from retry_analytics.operators.features import sanitize

# Coefficients of the reference formula scorer: intercept, then per feature.
FORMULA_INTERCEPT = -3.0
FORMULA_COEFFICIENTS: dict[str, float] = {
    "is_debit": 1.2,
    "hour_sin": 0.4,
    "hour_cos": -0.3,
    "dow_cos": 0.2,
    "dist_to_payday": -0.06,
    "log_charge_amount": 0.3,
    "invoice_attempt_no": -0.05,
    "time_since_prev_attempt": 0.002,
}


class LogitFormulaScorer:
    """``prob = round(sigmoid(intercept + Σ coef × feature), 6)``.

    Missing or non-finite inputs count as 0 (the usual model-input cleaning),
    so every row is scored.
    """

    version = "formula_v1"

    def __init__(self, coefficients: dict[str, float] | None = None, intercept: float = FORMULA_INTERCEPT, digits: int | None = 6):
        self.coefficients = dict(FORMULA_COEFFICIENTS if coefficients is None else coefficients)
        self.intercept = intercept
        self.digits = digits

    def logit(self, df: DataFrame) -> Column:
        z = F.lit(self.intercept)
        types = dict(df.dtypes)
        for name, coef in self.coefficients.items():
            x = F.col(name).cast("double")
            if types.get(name) in ("double", "float"):
                x = F.when(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(0.0)).otherwise(x)
            z = z + F.lit(coef) * F.coalesce(x, F.lit(0.0))
        return z

    def score(self, df: DataFrame, out: str = "prob") -> DataFrame:
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(df)))
        if self.digits is not None:
            p = F.round(p, self.digits)
        return df.withColumn(out, p)


def temperature_scale(p: Column, temperature: float) -> Column:
    """Clip to [1e-7, 1 − 1e-7]; for T > 0 and T ≠ 1 apply sigmoid(logit(p) / T).

    Note that T > 1 pulls every score toward 0.5, so it *raises* scores
    below one half (0.02 becomes about 0.0426 at T = 1.25).
    """
    eps = 1e-7
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    q = F.when(p.isNull(), F.lit(None).cast("double")).otherwise(q)
    if temperature is None or temperature <= 0 or temperature == 1:
        return q
    z = F.log(q / (F.lit(1.0) - q)) / F.lit(float(temperature))
    z = F.least(F.greatest(z, F.lit(-500.0)), F.lit(500.0))
    # least/greatest skip nulls, so a missing score is kept missing explicitly.
    return F.when(p.isNotNull(), F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


class CalibratedModel:
    """Boosted-tree classifier, isotonic calibration and temperature.

    ``classifier`` is a fitted ``BoostedTrees``, or a ``PipelineModel`` whose
    last stage emits a ``probability`` vector; ``isotonic`` maps the raw probability to a
    calibrated one (None skips it); ``temperature`` follows
    :func:`temperature_scale`.
    """

    def __init__(self, classifier, isotonic=None, temperature: float = 1.25, version: str = "model"):
        self.classifier = classifier
        self.isotonic = isotonic
        self.temperature = temperature
        self.version = version

    def raw_scores(self, df: DataFrame, out: str = "raw_prob") -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        cols = df.columns
        clean = sanitize(df) if set(_feature_names()) <= set(cols) else df
        if isinstance(self.classifier, BoostedTrees):
            scored = self.classifier.predict(clean, out)
        else:
            scored = self.classifier.transform(clean).withColumn(out, vector_to_array(F.col("probability"))[1])
        return scored.select(*[F.col(c) for c in cols], out)

    def score(self, df: DataFrame, out: str = "prob") -> DataFrame:
        cols = df.columns
        scored = self.raw_scores(df, "_raw_prob")
        if self.isotonic is not None:
            iso = self.isotonic.copy()
            iso.setFeaturesCol("_raw_prob").setPredictionCol("_cal_prob")
            scored = iso.transform(scored)
        else:
            scored = scored.withColumn("_cal_prob", F.col("_raw_prob"))
        scored = scored.withColumn(out, temperature_scale(F.col("_cal_prob"), self.temperature))
        return scored.select(*[F.col(c) for c in cols], out)

    def save(self, path: str) -> None:
        """Save the boosted trees, the isotonic map and the temperature below ``path``."""
        self.classifier.save(_active_spark(), f"{path}/classifier")
        if self.isotonic is not None:
            self.isotonic.write().overwrite().save(f"{path}/isotonic")
        spark = _active_spark()
        spark.createDataFrame(
            [(float(self.temperature), self.version, self.isotonic is not None)],
            "temperature double, version string, has_isotonic boolean",
        ).coalesce(1).write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, path: str) -> "CalibratedModel":
        from pyspark.ml.regression import IsotonicRegressionModel

        spark = _active_spark()
        meta = spark.read.json(f"{path}/meta").first()
        classifier = BoostedTrees.load(spark, f"{path}/classifier")
        iso = IsotonicRegressionModel.load(f"{path}/isotonic") if meta["has_isotonic"] else None
        return cls(classifier, iso, meta["temperature"], meta["version"])


def load_model(path: str | None):
    """Load a saved :class:`CalibratedModel`; ``None`` when absent or unreadable."""
    if not path:
        return None
    try:
        return CalibratedModel.load(path)
    except Exception:
        return None


def _feature_names():
    from retry_analytics.operators.features import FEATURES

    return FEATURES


def _active_spark():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    return spark
