"""Whether payments made near a suggested retry time succeed more often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.operators.compare import is_success_loose

#: Upper bounds of the distance bands, in hours, both ends of a band's own side included.
BANDS = {"0-6h": 6, "6-12h": 12, "12-24h": 24, "over 24h": None}


def _halving_blocks(low: Column, high: Column, levels: Column) -> Column:
    """The fewest blocks that make up the places ``low`` to ``high``; a block of level k holds 2^k places."""

    def at_level(k: Column) -> Column:
        size = F.pow(F.lit(2), k).cast("long")
        first, end = F.ceil(low / size), F.floor((high + 1) / size)
        some = first < end
        return F.array(
            F.when(some & (first % 2 == 1), F.struct(k.alias("level"), first.alias("block"))),
            F.when(some & (end % 2 == 1), F.struct(k.alias("level"), (end - 1).alias("block"))),
        )

    both = F.flatten(F.transform(F.sequence(F.lit(0), levels), at_level))
    return F.filter(both, lambda b: b.isNotNull())


def nearest_suggestions(attempts: DataFrame, suggestions: DataFrame) -> DataFrame:
    """For each attempt, the suggested time nearest to it among those already made.

    ``attempts`` has ``invoice_id``, ``attempt_id`` and ``at``; ``suggestions``
    has ``invoice_id``, ``made_at``, ``due_at`` and ``score``. Returns the
    attempts that have a suggestion made before them, with ``due_at`` and
    ``score`` of the nearest one, which may lie before or after the attempt. Of
    equally near ones the highest score wins, null being lowest.

    All times of an invoice are put in one order. A suggestion is the latest
    one before, or the next one after, an unbroken run of places in that order.
    Each run is cut into a few blocks of doubling size and every block keeps its
    best suggestion, so an attempt looks up one row per block size and is never
    paired with all suggestions of its invoice.
    """
    made = suggestions.select("invoice_id", F.struct("made_at", "due_at", "score").alias("plan")).where(
        "plan.made_at is not null and plan.due_at is not null"
    )
    times = (
        attempts.where("at is not null").select("invoice_id", F.col("at").alias("time"), "attempt_id", F.lit("attempt").alias("kind"))
        .unionByName(made.select("invoice_id", F.col("plan.made_at").alias("time"), "plan", F.lit("made").alias("kind")), allowMissingColumns=True)
        .unionByName(made.select("invoice_id", F.col("plan.due_at").alias("time"), "plan", F.lit("due").alias("kind")), allowMissingColumns=True)
    )
    invoice = Window.partitionBy("invoice_id")
    placed = times.withColumn("place", F.dense_rank().over(invoice.orderBy("time")).cast("long")).withColumn("last", F.max("place").over(invoice))
    placed = placed.withColumn("levels", F.length(F.bin("last")))

    def place_of(kind: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col("place")))

    spans = placed.where("plan is not null").groupBy("invoice_id", "plan").agg(
        place_of("made").alias("made"), place_of("due").alias("due"), F.max("last").alias("last"), F.max("levels").alias("levels")
    )
    due = F.unix_micros("plan.due_at")
    behind = F.struct(due.alias("key"), F.col("plan.score").alias("score"))
    ahead = F.struct((-due).alias("key"), F.col("plan.score").alias("score"))
    nothing = F.lit(None).cast("struct<key:bigint,score:double>")
    runs = F.array(
        F.struct((F.col("made") + 1).alias("low"), (F.col("due") - 1).alias("high"), nothing.alias("behind"), ahead.alias("ahead")),
        F.struct(F.greatest(F.col("made") + 1, F.col("due")).alias("low"), F.col("last").alias("high"), behind.alias("behind"), nothing.alias("ahead")),
    )
    blocks = (
        spans.select("invoice_id", "levels", F.explode(runs).alias("run")).where("run.low <= run.high")
        .select("invoice_id", "run", F.explode(_halving_blocks(F.col("run.low"), F.col("run.high"), F.col("levels"))).alias("b"))
        .groupBy("invoice_id", "b").agg(F.max("run.behind").alias("behind"), F.max("run.ahead").alias("ahead"))
    )
    levels = F.transform(
        F.sequence(F.lit(0), F.col("levels")),
        lambda k: F.struct(k.alias("level"), F.floor(F.col("place") / F.pow(F.lit(2), k)).alias("block")),
    )
    looked = placed.where("kind = 'attempt'").select("invoice_id", "attempt_id", F.col("time").alias("at"), F.explode(levels).alias("b"))
    best = looked.join(blocks, ["invoice_id", "b"]).groupBy("invoice_id", "attempt_id", "at").agg(
        F.max("behind").alias("behind"), F.max("ahead").alias("ahead")
    )
    at = F.unix_micros("at")
    options = F.array(
        F.when(F.col("behind").isNotNull(), F.struct((F.col("behind.key") - at).alias("near"), F.col("behind.score").alias("score"), F.col("behind.key").alias("due"))),
        F.when(F.col("ahead").isNotNull(), F.struct((F.col("ahead.key") + at).alias("near"), F.col("ahead.score").alias("score"), (-F.col("ahead.key")).alias("due"))),
    )
    nearest = F.array_max(options)
    return best.select("invoice_id", "attempt_id", "at", F.timestamp_micros(nearest["due"]).alias("due_at"), nearest["score"].alias("score"))


def retry_timing_effect(shadow_log: DataFrame, attempts: DataFrame) -> DataFrame:
    """Success of payment attempts by their distance from the nearest retry time suggested beforehand.

    Always one row per band. Attempts without a time or an earlier suggestion are left out.
    """
    tried = attempts.groupBy(F.col("linked_invoice_id").alias("invoice_id"), F.col("txn_id").alias("attempt_id")).agg(
        F.max("updated_at").alias("at"), F.max(is_success_loose(F.col("status")).cast("long")).alias("ok")
    )
    made = shadow_log.select(
        "invoice_id", F.col("inference_run_at").alias("made_at"), F.col("suggested_optimal_retry_at").alias("due_at"),
        F.col("suggested_max_prob").cast("double").alias("score"),
    )
    keyed = tried.select("invoice_id", F.struct("attempt_id", "ok").alias("attempt_id"), "at")
    near = nearest_suggestions(keyed, made)
    hours = F.abs(F.unix_micros("at") - F.unix_micros("due_at")) / 3_600_000_000
    band = F.coalesce(*[F.when(hours <= top, name) if top else F.lit(name) for name, top in BANDS.items()])
    counted = near.groupBy(band.alias("distance_band")).agg(
        F.count("*").alias("attempts"), F.sum("attempt_id.ok").alias("succeeded"), F.avg("score").alias("mean_predicted")
    )
    names = attempts.sparkSession.createDataFrame([(name,) for name in BANDS], "distance_band string")
    return names.join(F.broadcast(counted), "distance_band", "left").select(
        "distance_band", F.coalesce("attempts", F.lit(0)).alias("attempts"), F.coalesce("succeeded", F.lit(0)).alias("succeeded"),
        (F.col("succeeded") / F.col("attempts")).alias("success_rate"), "mean_predicted",
    )
