"""How far the features the model scores have moved from those it was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.columns import variant_number, variant_text
from retry_analytics.functions.ordering import running_within
from retry_analytics.operators.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, sanitize


def logged_features(shadow_log: DataFrame) -> DataFrame:
    """``run_date`` and the 21 cleaned features of every logged snapshot that holds features.

    Snapshots of expired or failed invoices, and text that is no JSON object, are left out.
    """
    v = F.try_parse_json("raw_features_snapshot")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    marked = [F.try_variant_get(v, f"$.{key}", "variant").isNotNull() for key in ("status", "error")]
    rows = shadow_log.where(is_object & ~marked[0] & ~marked[1])
    read = {c: variant_text(v, f"$.{c}") for c in CATEGORICAL_FEATURES} | {c: variant_number(v, f"$.{c}") for c in NUMERIC_FEATURES}
    return sanitize(rows.select(F.to_date("inference_run_at").alias("run_date"), *[x.alias(c) for c, x in read.items()]))


def _value_counts(rows: DataFrame, *by: str) -> DataFrame:
    """Rows per feature and value: categories as ``text``, numbers rounded to six decimals as ``number``."""

    def cell(c: str) -> Column:
        text = F.col(c) if c in CATEGORICAL_FEATURES else F.lit(None).cast("string")
        number = F.round(F.col(c).cast("double"), 6) + 0.0 if c in NUMERIC_FEATURES else F.lit(None).cast("double")
        return F.struct(F.lit(c).alias("feature"), text.alias("text"), number.alias("number"))

    cells = rows.select(*by, F.explode(F.array(*map(cell, FEATURES))).alias("c")).select(*by, "c.*")
    return cells.groupBy(*by, "feature", "text", "number").agg(F.count("*").alias("n"))


def feature_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Distance of each run date's features from the baseline: 0 for equal distributions, 1 for disjoint ones.

    Both tables hold cleaned features, ``current`` also ``run_date``. Categories
    are compared by half the summed difference of their shares, numbers by the
    largest gap between the two distribution functions. Without a baseline the
    drift is null.

    Rows are counted per distinct value first, so a value that most rows share
    is one row afterwards. The gap is largest at, or just before, a value of the
    current rows; the baseline is therefore never repeated for each date.
    """
    old, new = _value_counts(baseline), _value_counts(current, "run_date")
    sizes = baseline.agg(F.count("*").alias("n_baseline"))
    totals = current.groupBy("run_date").agg(F.count("*").alias("n_current"))

    shares = (
        new.where("text is not null").join(old.where("text is not null").select("feature", "text", F.col("n").alias("m")), ["feature", "text"], "left")
        .join(F.broadcast(totals), "run_date").crossJoin(F.broadcast(sizes))
    )
    was = F.coalesce("m", F.lit(0)) / F.nullif("n_baseline", F.lit(0))
    missing = 1 + F.sum(F.abs(F.col("n") / F.col("n_current") - was) - was)
    categories = shares.groupBy("run_date", "feature").agg((missing / 2).alias("drift"))

    values = (
        old.where("number is not null").select("feature", "number", F.col("n").alias("m"))
        .unionByName(new.where("number is not null").select("feature", "number", F.lit(0).cast("long").alias("m")))
        .groupBy("feature", "number").agg(F.sum("m").alias("m"))
    )
    old_below = running_within(values, ["feature"], [F.col("number")], {"old_upto": F.col("m")}).select("feature", "number", "m", "old_upto")
    new_below = running_within(new.where("number is not null"), ["run_date", "feature"], [F.col("number")], {"new_upto": F.col("n")})
    both = new_below.select("run_date", "feature", "number", "n", "new_upto").join(old_below, ["feature", "number"])
    both = both.join(F.broadcast(totals), "run_date").crossJoin(F.broadcast(sizes))

    def gap(upto: Column, old_upto: Column) -> Column:
        return F.abs(upto / F.col("n_current") - old_upto / F.nullif("n_baseline", F.lit(0)))

    widest = F.greatest(
        gap(F.col("new_upto"), F.col("old_upto")), gap(F.col("new_upto") - F.col("n"), F.col("old_upto") - F.col("m"))
    )
    numbers = both.groupBy("run_date", "feature").agg(F.max(widest).alias("drift"))
    return categories.unionByName(numbers).join(F.broadcast(totals), "run_date").crossJoin(F.broadcast(sizes)).select(
        "run_date", "feature", "n_baseline", "n_current", F.least(F.greatest("drift", F.lit(0.0)), F.lit(1.0)).alias("drift")
    )
