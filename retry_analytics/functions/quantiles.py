"""Exact quantiles without holding a whole column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not scale for timestamps or raw scores. Here a sketch
(``percentile_approx``, rank error at most n / accuracy) first brackets each
target rank in a narrow value band; a second pass counts the rows below each
band and groups the few values inside it. The order statistics, and the
linear interpolation between them, are then exact. Only the in-band distinct
values (a bounded, tiny share of the data) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = ACCURACY) -> list[float | None]:
    """Linear-interpolation quantiles of the non-null, non-NaN values of ``column``.

    Same definition as NumPy's default: position ``q × (n − 1)`` between the
    sorted values. Returns ``None`` for every quantile when there are no values.
    """
    x = F.col(column).cast("double")
    data = df.select(x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    band = 3.0 / accuracy
    edges: list[float] = []
    for q in probs:
        edges += [max(0.0, q - band), min(1.0, q + band)]
    first = data.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_x", edges, accuracy).alias("a")).first()
    n = int(first["n"])
    if n == 0:
        return [None for _ in probs]
    approx = list(first["a"])
    bands = [(approx[2 * i], approx[2 * i + 1]) for i in range(len(probs))]
    below_aggs = [F.count_if(F.col("_x") < F.lit(lo)).alias(f"b{i}") for i, (lo, _) in enumerate(bands)]
    below_row = data.agg(*below_aggs).first()
    in_band = None
    for lo, hi in bands:
        c = F.col("_x").between(F.lit(lo), F.lit(hi))
        in_band = c if in_band is None else (in_band | c)
    values = sorted((r["_x"], r["count"]) for r in data.where(in_band).groupBy("_x").count().collect())
    out: list[float | None] = []
    for i, q in enumerate(probs):
        lo, hi = bands[i]
        below = int(below_row[f"b{i}"])
        pos = q * (n - 1)
        r1 = int(math.floor(pos))
        r2 = min(r1 + 1, n - 1)
        v1 = _value_at_rank(values, lo, hi, below, r1)
        v2 = _value_at_rank(values, lo, hi, below, r2)
        if v1 is None or v2 is None:
            out.append(_fallback(data, q))
            continue
        out.append(v1 + (v2 - v1) * (pos - r1))
    return out


def _value_at_rank(values, lo, hi, below, rank):
    if rank < below:
        return None
    seen = below
    for v, c in values:
        if v < lo or v > hi:
            continue
        seen += c
        if rank < seen:
            return v
    return None


def _fallback(data: DataFrame, q: float):
    return data.agg(F.percentile("_x", F.lit(q)).alias("p")).first()["p"]
