"""Join helpers: size-checked broadcasts and salted joins for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups whose estimated size is at most this many bytes are shipped to
# every task; larger ones are joined by shuffle (and AQE may still broadcast
# them from runtime sizes).
BROADCAST_MAX_BYTES = 32 * 1024 * 1024
# A hot key of the fact side is spread over this many reducers.
SALTS = 32


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (from file sizes and pruned columns), without running a job.

    Filters and aggregates never raise the estimate above their input's, so
    it is an upper bound for plans over file scans.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    return estimated_bytes(df) <= max_bytes


def broadcast_if_small(lookup: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast ``lookup`` only when its estimated size is within ``max_bytes``.

    Above the bound the lookup is returned unchanged and joins by shuffle.
    """
    return F.broadcast(lookup) if is_small(lookup, max_bytes) else lookup


def skew_safe_left_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    spread_by: Sequence[str],
    salts: int = SALTS,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Left-join ``fact`` to ``dim`` (unique on ``key``) without a hot reducer.

    A small ``dim`` (by its estimated size) is broadcast. Otherwise every fact row
    gets a salt from a hash of ``spread_by`` and every dim row is copied once
    per salt, so one key holding a large share of the fact rows is split over
    ``salts`` reducers; the dim side grows by that constant factor only.
    """
    if is_small(dim, max_broadcast_bytes):
        return fact.join(F.broadcast(dim), key, "left")
    salted_fact = fact.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(salts)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_fact.join(salted_dim, [key, "_salt"], "left").drop("_salt")
