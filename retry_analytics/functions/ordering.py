"""Global orderings and quantile bins without a single-task window.

A window with no ``partitionBy`` pulls every row into one task. The running
ranks and sums that gains curves, precision-recall curves, traffic splits
and send schedules need are instead computed in three distributed steps:

1. range-partition the rows on the sort key (Spark samples the key to pick
   balanced bounds, so equal scores are split by the unique tie-breaker and
   no partition holds a hot value alone);
2. number and sum within each range partition (a window per partition id);
3. add the totals of all earlier partitions, taken from a table with one
   row per partition (bounded by the partition count) that is broadcast.

The ranged rows are checkpointed before steps 2 and 3, so that both read the
same partitions: Spark samples the bounds anew for every exchange it plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.session import shared_dir


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def global_running(
    df: DataFrame,
    order: Sequence[Column],
    sums: dict[str, Column] | None = None,
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based global ``rank_col`` and running sums in the order ``order``.

    ``order`` must end in a unique key for the result to be deterministic;
    rows equal in every order column get consecutive ranks in any order.
    ``sums`` maps output names to numeric columns; each output is the sum of
    that column over all rows up to and including the current one.
    """
    sums = dict(sums or {})
    n = _partitions(df, partitions)
    vals = {f"_v_{k}": v.cast("double") if not isinstance(v, str) else F.col(v).cast("double") for k, v in sums.items()}
    shared_dir(df.sparkSession)
    ranged = df.withColumns(vals).repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns(
        {"_lrank": F.count(F.lit(1)).over(w), **{f"_l_{k}": F.sum(f"_v_{k}").over(w) for k in sums}}
    )
    totals = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_pn"), *[F.sum(f"_v_{k}").alias(f"_ps_{k}") for k in sums]
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_ps_{k}").over(before), F.lit(0.0)).alias(f"_off_{k}") for k in sums],
    )
    out = local.join(F.broadcast(offsets), "_pid").withColumns(
        {
            rank_col: (F.col("_lrank") + F.col("_off_n")).cast("long"),
            **{k: F.col(f"_l_{k}") + F.col(f"_off_{k}") for k in sums},
        }
    )
    drop = ["_pid", "_lrank", "_off_n"] + [f"_{p}_{k}" for k in sums for p in ("v", "l", "off")]
    return out.drop(*drop)


DECILE_PROBS = [i / 10.0 for i in range(11)]


def quantile_edges(df: DataFrame, value: str, probs: Sequence[float] = DECILE_PROBS) -> DataFrame:
    """One row holding ``edges``: the distinct sorted quantiles of ``value``.

    Quantiles use linear interpolation between order statistics (NumPy's
    default). Spark's exact ``percentile`` merges per-partition value counts,
    so its memory is bounded by the number of distinct values; scores are
    stored at 6 decimals, which caps that at about a million.
    """
    agg = df.where(F.col(value).isNotNull()).agg(
        F.percentile(F.col(value), F.array(*[F.lit(float(p)) for p in probs])).alias("_q")
    )
    return agg.select(F.array_sort(F.array_distinct(F.col("_q"))).alias("edges"))


def bin_by_edges(value: Column, edges: Column, closed: str = "right") -> Column:
    """Bin index of ``value`` among the inner ``edges`` (first and last excluded).

    ``closed='right'``: count of inner edges strictly below the value, so a
    value equal to an edge goes to the lower bin. ``closed='left'``: count of
    inner edges at or below it, so it goes to the upper bin.
    """
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    if closed == "right":
        return F.size(F.filter(inner, lambda e: e < value))
    return F.size(F.filter(inner, lambda e: e <= value))


def with_quantile_bins(df: DataFrame, value: str, out: str, closed: str = "right", null_if_constant: bool = True) -> DataFrame:
    """Add quantile bin ``out`` (0 to 9 for deciles) to rows with a non-null ``value``.

    Edges come from :func:`quantile_edges` (a one-row table, broadcast).
    With every value equal, bins are null when ``null_if_constant`` and 0
    otherwise. Rows with a null value get a null bin.
    """
    edges = F.broadcast(quantile_edges(df, value))
    joined = df.crossJoin(edges)
    b = bin_by_edges(F.col(value), F.col("edges"), closed)
    if null_if_constant:
        b = F.when(F.size("edges") > 1, b)
    return joined.withColumn(out, F.when(F.col(value).isNotNull(), b.cast("int"))).drop("edges")


def running_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """:func:`global_running` restarted in every group of ``groups``.

    Ranks and sums run over the global order (groups first), then the totals
    of all earlier groups are subtracted; those come from a table with one
    row per group, itself a running sum.
    """
    groups = list(groups)
    if not groups:
        return global_running(df, order, sums, rank_col)
    sums = dict(sums or {})
    ranked = global_running(df, [*[F.col(g) for g in groups], *order], sums, rank_col="_grank")
    totals = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_gn"), *[F.sum(v.cast("double")).alias(f"_gs_{k}") for k, v in sums.items()]
    )
    starts = global_running(
        totals, [F.col(g) for g in groups], {"_cn": F.col("_gn"), **{f"_cs_{k}": F.col(f"_gs_{k}") for k in sums}}, rank_col="_gi"
    ).select(
        *groups,
        (F.col("_cn") - F.col("_gn")).alias("_start_n"),
        *[(F.col(f"_cs_{k}") - F.coalesce(F.col(f"_gs_{k}"), F.lit(0.0))).alias(f"_start_{k}") for k in sums],
    )
    out = ranked.join(starts, groups).withColumns(
        {
            rank_col: (F.col("_grank") - F.col("_start_n")).cast("long"),
            **{k: F.col(k) - F.col(f"_start_{k}") for k in sums},
        }
    )
    return out.drop("_grank", "_start_n", *[f"_start_{k}" for k in sums])
