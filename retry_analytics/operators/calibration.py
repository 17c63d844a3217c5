"""Choosing how raw model scores become probabilities: calibration methods and temperatures side by side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.functions.ordering import DECILE_PROBS, bin_by_edges
from retry_analytics.operators.metrics import isotonic_apply, isotonic_fit, score_counts_by
from retry_analytics.operators.scoring import temperature_scale

TEMPERATURES = (1.0, 1.25, 1.5, 2.0)


def raw_log_odds(p: Column) -> Column:
    r = F.least(F.greatest(p, F.lit(1e-7)), F.lit(1 - 1e-7))
    return F.log(r / (1 - r))


def sigmoid_fit(rows: DataFrame, p: str, y: str, rounds: int = 100) -> tuple[float, float]:
    """Slope a and intercept b of the sigmoid of a * log-odds + b with the least log loss.

    Newton's method on one row per distinct score (six decimals): each round is
    one aggregate of six sums. A step that would raise the loss is halved. With
    only one kind of outcome there is no least loss, and the last round's
    values are returned.
    """
    counts = (
        rows.where(F.col(p).isNotNull() & F.col(y).isNotNull()).groupBy(F.round(F.col(p).cast("double"), 6).alias("p"))
        .agg(F.count("*").cast("double").alias("n"), F.sum(F.col(y).cast("double")).alias("y"))
        .select(raw_log_odds(F.col("p")).alias("x"), "n", "y").persist()
    )

    def sums(a: float, b: float):
        z = F.lit(a) * F.col("x") + F.lit(b)
        q = 1 / (1 + F.exp(-z))
        miss, curve = F.col("n") * q - F.col("y"), F.col("n") * q * (1 - q)
        # log(1 + e^z) without overflow
        loss = F.col("n") * (F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))) - F.col("y") * z
        terms = [loss, miss * F.col("x"), miss, curve * F.col("x") * F.col("x"), curve * F.col("x"), curve]
        return counts.agg(*[F.coalesce(F.sum(t), F.lit(0.0)).alias(str(i)) for i, t in enumerate(terms)]).first()

    a, b = 1.0, 0.0
    loss, ga, gb, haa, hab, hbb = sums(a, b)
    for _ in range(rounds):
        det = haa * hbb - hab * hab
        if det <= 1e-12 * max(1.0, haa * hbb):
            # All scores are equal: only the intercept matters.
            da, db = 0.0, gb / hbb if hbb > 1e-12 else 0.0
        else:
            da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        if max(abs(da), abs(db)) < 1e-9:
            break
        while (new := sums(a - da, b - db))[0] > loss + 1e-12 * abs(loss) and max(abs(da), abs(db)) > 1e-9:
            da, db = da / 2, db / 2
        a, b = a - da, b - db
        loss, ga, gb, haa, hab, hbb = new
    counts.unpersist()
    return a, b


def quality_by(scored: DataFrame, groups: Sequence[str], p: str, y: str) -> DataFrame:
    """Brier score, expected and largest calibration error, and ROC area of each group's scores."""
    groups = list(groups)
    rows = scored.select(*groups, F.col(p).alias("p"), F.col(y).cast("double").alias("y"))
    edges = rows.groupBy(*groups).agg(
        F.array_sort(F.array_distinct(F.percentile("p", F.array(*map(F.lit, DECILE_PROBS))))).alias("edges")
    )
    binned = rows.join(F.broadcast(edges), groups).withColumn("bin", bin_by_edges(F.col("p"), F.col("edges"), "left"))
    bins = binned.groupBy(*groups, "bin").agg(
        F.count("*").alias("n"), F.abs(F.avg("p") - F.avg("y")).alias("gap"), F.sum(F.pow(F.col("p") - F.col("y"), 2)).alias("squares")
    )
    errors = bins.groupBy(*groups).agg(
        F.sum("n").alias("n_val"), (F.sum("squares") / F.sum("n")).alias("brier"),
        (F.sum(F.col("gap") * F.col("n")) / F.sum("n")).alias("ece"), F.max("gap").alias("mce"),
    )
    curve = score_counts_by(rows, groups, "p", "y")
    right = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    area = curve.groupBy(*groups).agg(F.try_divide(right, F.first("total_pos") * F.first("total_neg")).alias("roc_auc"))
    return errors.join(area, groups)


def calibration_tuning(
    calibration: DataFrame, validation: DataFrame, p: str = "raw_prob", y: str = "is_success", temperatures: Sequence[float] = TEMPERATURES
) -> DataFrame:
    """Validation quality of isotonic and sigmoid calibration at every temperature, the most reliable marked ``best``.

    Both methods are fitted on the calibration rows. The validation rows are
    scored once; each row then carries its final score under every choice. The
    lowest expected calibration error is best, then the lowest Brier score.
    """
    a, b = sigmoid_fit(calibration, p, y)
    scored = isotonic_apply(isotonic_fit(calibration, p, y), validation.select(p, y), p, "isotonic")
    scored = scored.withColumn("sigmoid", 1 / (1 + F.exp(-(F.lit(a) * raw_log_odds(F.col(p)) + F.lit(b)))))
    choices = F.array(*[
        F.struct(F.lit(method).alias("method"), F.lit(float(t)).alias("temperature"), temperature_scale(F.col(method), t).alias("p"))
        for method in ("isotonic", "sigmoid") for t in temperatures
    ])
    judged = quality_by(scored.select(F.explode(choices).alias("c"), y).select("c.*", y), ["method", "temperature"], "p", y)
    place = F.row_number().over(Window.orderBy("ece", "brier", "method", "temperature"))
    return judged.withColumn("best", place == 1).select("method", "temperature", "n_val", "brier", "ece", "mce", "roc_auc", "best")
