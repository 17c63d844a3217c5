"""Model-quality metrics over (score, outcome) rows.

Every metric is an aggregate. Curve metrics first group rows by distinct
score (bounded: scores are stored at 6 decimals), then take running sums
with the distributed prefix sum of :mod:`retry_analytics.functions.ordering`,
so no single task sees all rows. The bootstrap runs every replicate in one
job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.ordering import bin_by_edges, global_running, quantile_edges, running_within
from retry_analytics.operators.scoring import temperature_scale
from retry_analytics.session import shared_dir

N_CAL_BINS = 10


def _py(df: DataFrame, p: str, y: str) -> DataFrame:
    return df.where(F.col(p).isNotNull()).select(F.col(p).cast("double").alias("p"), F.col(y).cast("double").alias("y"))


def brier_score(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    rows = _py(df, p, y)
    return rows.agg(F.count(F.lit(1)).cast("long").alias("n"), F.avg(F.pow(F.col("p") - F.col("y"), 2)).alias("brier"))


def calibration_bins(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    """Rows with ``bin``: left-closed quantile bins of the score (one bin if constant)."""
    rows = _py(df, p, y)
    edges = F.broadcast(quantile_edges(rows, "p"))
    return rows.crossJoin(edges).withColumn("bin", bin_by_edges(F.col("p"), F.col("edges"), "left").cast("int")).drop("edges")


def _bin_gaps(df: DataFrame, p: str, y: str) -> DataFrame:
    return calibration_bins(df, p, y).groupBy("bin").agg(
        F.count(F.lit(1)).alias("count"), F.avg("p").alias("mean_predicted"), F.avg("y").alias("actual_rate")
    )


def calibration_error(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    """Expected (size-weighted mean) and maximum calibration gap over quantile bins."""
    gaps = _bin_gaps(df, p, y).withColumn("gap", F.abs(F.col("mean_predicted") - F.col("actual_rate")))
    return gaps.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("n"),
        F.count(F.lit(1)).cast("long").alias("n_bins"),
        (F.sum(F.col("gap") * F.col("count")) / F.sum("count")).alias("ece"),
        F.max("gap").alias("mce"),
    )


def reliability_table(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered", n_bins: int = N_CAL_BINS) -> DataFrame:
    spark = df.sparkSession
    grid = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    gaps = _bin_gaps(df, p, y)
    return grid.join(F.broadcast(gaps), "bin", "left").select(
        "bin", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"), "mean_predicted", "actual_rate"
    )


def score_counts(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    """Positives and negatives per distinct score, with descending running totals."""
    rows = _py(df, p, y)
    per = rows.groupBy("p").agg(
        F.sum("y").alias("pos"), F.sum(F.lit(1.0) - F.col("y")).alias("neg")
    )
    return global_running(per, [F.col("p").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}, rank_col="_k")


def score_counts_by(df: DataFrame, groups, p: str = "prob", y: str = "is_success") -> DataFrame:
    """:func:`score_counts` per group, with the group's totals ``total_pos`` and ``total_neg``."""
    groups = list(groups)
    rows = df.where(F.col(p).isNotNull()).select(
        *groups, F.col(p).cast("double").alias("p"), F.col(y).cast("double").alias("y")
    )
    per = rows.groupBy(*groups, "p").agg(F.sum("y").alias("pos"), F.sum(F.lit(1.0) - F.col("y")).alias("neg"))
    run = running_within(per, groups, [F.col("p").desc()], {"tp": F.col("pos"), "fp": F.col("neg")}, rank_col="_k")
    tot = rows.groupBy(*groups).agg(F.sum("y").alias("total_pos"), F.sum(F.lit(1.0) - F.col("y")).alias("total_neg"))
    return run.join(tot, groups) if groups else run.crossJoin(F.broadcast(tot))


def average_precision_by(df: DataFrame, groups, p: str = "prob", y: str = "is_success") -> DataFrame:
    c = score_counts_by(df, groups, p, y)
    agg = c.groupBy(*groups).agg(
        F.first("total_pos").alias("total_pos"), F.first("total_neg").alias("total_neg"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
    )
    both = (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    return agg.select(
        *groups, F.col("total_pos").cast("long").alias("n_pos"), F.when(both, F.col("_s") / F.col("total_pos")).alias("ap")
    )


def _totals(counts: DataFrame) -> DataFrame:
    return counts.agg(F.sum("pos").alias("total_pos"), F.sum("neg").alias("total_neg"))


def roc_auc(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting one half."""
    c = score_counts(df, p, y)
    # positives strictly above the score = tp − pos at this score
    agg = c.agg(
        F.sum("pos").alias("total_pos"),
        F.sum("neg").alias("total_neg"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") + F.col("pos") / 2.0)).alias("_correct"),
    )
    both = (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    return agg.select(
        F.coalesce(F.col("total_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("total_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.when(both, F.col("_correct") / (F.col("total_pos") * F.col("total_neg"))).alias("auc"),
    )


def average_precision(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    """Σ over distinct scores (descending) of the recall step × precision at that score."""
    c = score_counts(df, p, y)
    agg = c.agg(
        F.sum("pos").alias("total_pos"),
        F.sum("neg").alias("total_neg"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_s"),
    )
    both = (F.col("total_pos") > 0) & (F.col("total_neg") > 0)
    return agg.select(
        F.coalesce(F.col("total_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.when(both, F.col("_s") / F.col("total_pos")).alias("ap"),
    )


def pr_curve(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered") -> DataFrame:
    c = score_counts(df, p, y)
    tot = _totals(c)
    return c.crossJoin(F.broadcast(tot)).select(
        F.col("p").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("total_pos") > 0, F.col("tp") / F.col("total_pos")).alias("recall"),
    )


def cumulative_gains(df: DataFrame, p: str = "suggested_max_prob", y: str = "recovered", key: str = "invoice_id") -> DataFrame:
    """Share of recoveries among the top-k scored rows, for every k; empty with no recoveries."""
    rows = df.where(F.col(p).isNotNull()).select(key, F.col(p).alias("_p"), F.col(y).cast("double").alias("_y"))
    ranked = global_running(rows, [F.col("_p").desc(), F.col(key).asc()], {"_cum": F.col("_y")}, rank_col="rank")
    tot = rows.agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_pos"))
    return (
        ranked.crossJoin(F.broadcast(tot))
        .where(F.col("_pos") > 0)
        .select(
            "rank", key,
            (F.lit(100.0) * F.col("rank") / F.col("_n")).alias("pct_invoices"),
            (F.lit(100.0) * F.col("_cum") / F.col("_pos")).alias("pct_recoveries"),
        )
    )


# ---------------------------------------------------------------- isotonic


def isotonic_fit(df: DataFrame, x: str, y: str, weight: str | None = None):
    """Fit MLlib's isotonic regression (non-decreasing) on one row per distinct score: mean outcome and weight.

    Scores are taken to six decimals, which bounds what the fit gathers at a million rows.
    """
    from pyspark.ml.regression import IsotonicRegression

    known = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    rows = (
        known.groupBy(F.round(F.col(x).cast("double"), 6).alias("_x"))
        .agg(F.sum(w * F.col(y).cast("double")).alias("_sum"), F.sum(w).alias("_w")).where("_w > 0")
        .select("_x", (F.col("_sum") / F.col("_w")).alias("_y"), "_w")
    )
    return IsotonicRegression(featuresCol="_x", labelCol="_y", weightCol="_w", predictionCol="_pred").fit(rows)


def isotonic_apply(model, df: DataFrame, x: str, out: str) -> DataFrame:
    """Predict with linear interpolation between fitted points, clipped at the ends."""
    m = model.copy()
    m.setFeaturesCol(x).setPredictionCol(out)
    return m.transform(df)


def isotonic_calibration(comparison: DataFrame) -> DataFrame:
    scored = comparison.where(F.col("suggested_max_prob").isNotNull())
    model = isotonic_fit(scored, "suggested_max_prob", "recovered")
    return isotonic_apply(model, scored.select("invoice_id", "suggested_max_prob"), "suggested_max_prob", "calibrated")


def calibrated_scoring(calibrated: DataFrame, temperature: float = 1.25) -> DataFrame:
    return calibrated.select("invoice_id", "calibrated", temperature_scale(F.col("calibrated"), temperature).alias("final"))


# ---------------------------------------------------------------- bootstrap


def _percentiles(values: DataFrame, alpha: float) -> DataFrame:
    return values.groupBy("metric").agg(
        F.percentile("value", F.lit(alpha / 2)).alias("lo"), F.percentile("value", F.lit(1 - alpha / 2)).alias("hi")
    )


def bootstrap_ci(
    comparison: DataFrame,
    n_resamples: int = 500,
    alpha: float = 0.05,
    seed: int = 42,
    stratify: str | None = "recovered",
) -> DataFrame:
    """Point value and percentile interval of four comparison metrics.

    Resampling is with replacement within each stratum, keeping its size. Each
    resample first splits a stratum's draws over the partitions, by one
    multinomial draw that every task repeats from the same seed; a task then
    draws from its own rows. Only one row of sums per resample and partition
    is shuffled. Deciles and the overall rate stay those of the full data.
    """
    yes, scored = F.col("recovered").cast("double"), F.col("suggested_max_prob").isNotNull()
    hours = F.when(yes == 1, F.col("hours_suggested_to_recovered").cast("double"))
    top = F.when(scored & (F.col("decile") == 9), yes)
    terms = {
        "n": yes.isNotNull(), "y": yes, "ttr_n": hours.isNotNull(), "ttr": hours, "top_n": top.isNotNull(), "top_y": top,
        "ev": F.when(scored, F.col("ev_lift")),
    }
    shared_dir(comparison.sparkSession)
    rows = comparison.select(
        (F.lit("all") if stratify is None else F.coalesce(F.col(stratify).cast("string"), F.lit(""))).alias("stratum"),
        F.spark_partition_id().alias("part"),
        *[F.coalesce(v.cast("double"), F.lit(0.0)).alias(k) for k, v in terms.items()],
    ).checkpoint()
    point = rows.agg(*[F.sum(k).alias(k) for k in terms])
    rate = point.select(F.try_divide("y", "n").alias("rate"))
    point_long = _bootstrap_metrics(point.crossJoin(F.broadcast(rate)))
    if n_resamples <= 0:
        return point_long.select("metric", F.col("value").alias("point"), F.col("value").alias("lo"), F.col("value").alias("hi"))
    names = list(terms)
    sizes: dict[str, dict[int, int]] = {}
    for r in rows.groupBy("stratum", "part").count().orderBy("stratum", "part").collect():
        sizes.setdefault(r["stratum"], {})[r["part"]] = r["count"]

    def draw(frames):
        import numpy as np
        import pandas as pd

        held = [f for f in frames if len(f)]
        if not held:
            return
        for (stratum, part), own in pd.concat(held).groupby(["stratum", "part"]):
            counts = np.array(list(sizes[stratum].values()))
            place, layer = list(sizes[stratum]).index(part), list(sizes).index(stratum)
            values, sums = own[names].to_numpy(), []
            for i in range(n_resamples):
                share = np.random.default_rng([seed, i, layer]).multinomial(counts.sum(), counts / counts.sum())[place]
                picks = np.random.default_rng([seed, i, layer, part]).integers(0, len(values), share)
                sums.append(np.bincount(picks, minlength=len(values)) @ values)
            yield pd.DataFrame(np.array(sums), columns=names).assign(replicate=range(n_resamples))

    drawn = rows.mapInPandas(draw, ", ".join(f"{k} double" for k in terms) + ", replicate int")
    resamples = drawn.groupBy("replicate").agg(*[F.sum(k).alias(k) for k in terms])
    ci = _percentiles(_bootstrap_metrics(resamples.crossJoin(F.broadcast(rate))).where(F.col("value").isNotNull()), alpha)
    return point_long.withColumnRenamed("value", "point").join(ci, "metric", "left").select(
        "metric", "point", F.coalesce("lo", "point").alias("lo"), F.coalesce("hi", "point").alias("hi")
    )


def _bootstrap_metrics(sums: DataFrame) -> DataFrame:
    """``metric`` and ``value`` from the sums of one sample and the overall ``rate``."""
    metrics = {
        "recovery_rate": F.try_divide("y", "n"),
        "mean_ttr": F.try_divide("ttr", "ttr_n"),
        "top_decile_lift": F.try_divide(F.try_divide("top_y", "top_n"), F.col("rate")),
        "ev_lift": F.coalesce(F.col("ev"), F.lit(0.0)),
    }
    return sums.select(F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), v.alias("value")) for k, v in metrics.items()])).alias("s")).select("s.*")
