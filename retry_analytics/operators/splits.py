"""Time-based and random splits of the training rows.

Splits are boolean or label columns computed per row from broadcast
scalars (bounds, a cut time or class counts), so no split reshuffles data.
Random membership uses a keyed hash, stable across retries and partitionings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.functions.columns import uniform, uniform_int
from retry_analytics.functions.quantiles import exact_quantiles


class EmptySplitError(ValueError):
    """A split selected no rows."""


def _date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, str):
        return dt.date.fromisoformat(d[:10])
    return d


def _midnight(d) -> dt.datetime:
    return dt.datetime.combine(_date(d), dt.time())


FIXED_BOUNDS = {
    "global_start": dt.date(2025, 1, 2),
    "train_end": dt.date(2026, 1, 31),
    "cal_start": dt.date(2026, 2, 1),
    "cal_end": dt.date(2026, 2, 14),
    "val_start": dt.date(2026, 2, 15),
    "val_end": dt.date(2026, 2, 28),
    "holdout_start": dt.date(2026, 3, 1),
}
BOUND_NAMES = list(FIXED_BOUNDS)


def rolling_bounds(day=dt.date(2026, 3, 1), **overrides) -> dict[str, dt.date]:
    """Bounds relative to retraining day T: train to T−25, calibration T−25..T−11,
    validation T−10..T−1, holdout from T."""
    t = _date(day)
    b = {
        "global_start": dt.date(2025, 1, 2),
        "train_end": t - dt.timedelta(days=25),
        "cal_start": t - dt.timedelta(days=25),
        "cal_end": t - dt.timedelta(days=11),
        "val_start": t - dt.timedelta(days=10),
        "val_end": t - dt.timedelta(days=1),
        "holdout_start": t,
    }
    b.update({k: _date(v) for k, v in overrides.items() if v is not None})
    return b


def mark_splits(rows: DataFrame, bounds: dict, ts: str = "updated_at") -> DataFrame:
    """Add ``in_train``, ``in_cal``, ``in_val`` and ``in_holdout``.

    Bounds are UTC midnights compared as instants, so an inclusive end date
    keeps only its first instant. Rows before ``global_start`` or at/after
    ``holdout_start`` are in no training split; null times are in none.
    """
    t = F.col(ts)
    m = {k: F.lit(_midnight(v)) for k, v in bounds.items()}
    live = (t >= m["global_start"]) & (t < m["holdout_start"])
    return rows.withColumns(
        {
            "in_train": F.coalesce(live & t.between(m["global_start"], m["train_end"]), F.lit(False)),
            "in_cal": F.coalesce(live & t.between(m["cal_start"], m["cal_end"]), F.lit(False)),
            "in_val": F.coalesce(live & t.between(m["val_start"], m["val_end"]), F.lit(False)),
            "in_holdout": F.coalesce(t >= m["holdout_start"], F.lit(False)),
        }
    )


def split_sizes(marked: DataFrame) -> dict[str, int]:
    row = marked.agg(
        F.count_if("in_train").alias("train"),
        F.count_if("in_cal").alias("cal"),
        F.count_if("in_val").alias("val"),
        F.count_if("in_holdout").alias("holdout"),
    ).first()
    return row.asDict()


def require_nonempty(sizes: dict[str, int], names=("train", "cal", "val")) -> None:
    empty = [n for n in names if not sizes.get(n)]
    if empty:
        raise EmptySplitError(f"empty split(s): {', '.join(empty)}")


def with_bound_text(df: DataFrame, bounds: dict) -> DataFrame:
    return df.withColumns({k: F.lit(_date(v).isoformat()) for k, v in bounds.items()})


def quantile_time_split(rows: DataFrame, q: float = 0.8, ts: str = "updated_at") -> DataFrame:
    """``train`` strictly before the q-quantile of attempt time, else ``test``."""
    cut_micros = exact_quantiles(rows.select(F.unix_micros(F.col(ts)).alias("_t")), "_t", [q])[0]
    if cut_micros is None:
        return rows.withColumn("split", F.lit("test"))
    t = F.unix_micros(F.col(ts)).cast("double")
    return rows.withColumn("split", F.when(t < F.lit(float(cut_micros)), F.lit("train")).otherwise(F.lit("test")))


def trailing_holdout_split(rows: DataFrame, days: int = 30, ts: str = "updated_at") -> DataFrame:
    """Holdout: the last ``days`` up to the newest time; validation the ``days`` before; else train."""
    m = rows.agg(F.max(ts).alias("m")).first()["m"]
    if m is None:
        return rows.withColumn("split", F.lit("train"))
    hold = F.lit(m - dt.timedelta(days=days))
    val = F.lit(m - dt.timedelta(days=2 * days))
    t = F.col(ts)
    return rows.withColumn(
        "split",
        F.when(t >= hold, F.lit("holdout")).when((t >= val) & (t < hold), F.lit("validation")).otherwise(F.lit("train")),
    )


def stratified_split(rows: DataFrame, test_share: float = 0.10, seed: int = 42, label: str = "is_success",
                     keys=("linked_invoice_id", "invoice_attempt_no")) -> DataFrame:
    """Seeded split keeping the class ratio: in each class the rows with the
    smallest keyed hash are test, a quota of them per class.

    Quotas are floors of ``share × class size`` plus the largest remainders,
    so each class is within 1 of its share and the total within 1 of
    ``share × rows``. Ranks within a class come from a distributed prefix
    count (no single-task window); the class counts are one small aggregate.
    """
    from retry_analytics.functions.ordering import running_within

    df = rows.withColumn("_h", uniform_int(seed, *keys))
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    quotas = _class_quotas(counts, test_share, sum(counts.values()))
    ranked = running_within(df, [label], [F.col("_h"), *[F.col(k) for k in keys]], rank_col="_r")
    quota = F.lit(0)
    for cls, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(cls), F.lit(int(q))).otherwise(quota)
    return ranked.withColumn("is_test", F.coalesce(F.col("_r") <= quota, F.lit(False))).drop("_h", "_r")


def _class_quotas(counts: dict, share: float, total: int) -> dict:
    """Per-class test counts: floors, then the largest remainders, so the total
    is ``round(share × total)`` and each class is within 1 of its share."""
    target = int(round(share * total))
    base = {c: int(share * n) for c, n in counts.items()}
    rem = sorted(counts, key=lambda c: -(share * counts[c] - base[c]))
    i = 0
    while sum(base.values()) < target and i < len(rem):
        base[rem[i]] += 1
        i += 1
    return base
