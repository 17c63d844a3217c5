"""Compresses vectors to one code per part, with codebooks fitted to all vectors in whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.frames import written
from retry_analytics.operators.joins import skew_safe_left_join

#: Whole-number components beyond this size, either way, are taken as this size, so that distances stay exact.
LARGEST = 1 << 26
#: Up to this size floating-point products are exact too, and many times faster.
EXACT_IN_FLOATS = 1 << 22


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, exact, of every part (rows) to every entry (columns)."""
    small = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0)) <= EXACT_IN_FLOATS
    a, b = (parts.astype(float), entries.astype(float)) if small else (parts, entries)
    squares = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    return squares.astype(np.int64)


def nearest(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray | None, error: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part, the lowest of equally near ones, and the squared distance to it.

    ``code`` and ``error`` are the last round's answer. Where that entry has
    not moved since, no other unmoved entry can have become nearer, so only the
    ``moved`` ones are compared with the stored distance. The other parts are
    compared with all entries.
    """
    if code is None:
        found = distances(parts, entries)
        code = found.argmin(1)
        return code, found[np.arange(len(parts)), code]
    code, error = code.copy(), error.copy()
    rescan = moved[code]
    if rescan.any():
        code[rescan], error[rescan] = nearest(parts[rescan], entries, moved, None, None)
    active, kept = np.flatnonzero(moved), np.flatnonzero(~rescan)
    if len(active) and len(kept):
        found = distances(parts[kept], entries[active])
        best = found.argmin(1)
        near, entry = found[np.arange(len(kept)), best], active[best]
        better = (near < error[kept]) | ((near == error[kept]) & (entry < code[kept]))
        code[kept[better]], error[kept[better]] = entry[better], near[better]
    return code, error


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _assign(vectors: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``vectors`` with the ``codes`` and ``errors`` of their parts under ``codebooks``, stored."""
    parts, _, width = codebooks.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch["v"]).reshape(batch.num_rows, parts, width)
            known = "codes" in batch.schema.names
            before = (_matrix(batch["codes"]), _matrix(batch["errors"])) if known else None
            codes, errors = np.zeros((2, batch.num_rows, parts), np.int64)
            for p in range(parts):
                last = (before[0][:, p], before[1][:, p]) if before else (None, None)
                codes[:, p], errors[:, p] = nearest(v[:, p], codebooks[p], moved[p], *last)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["v"], _lists(codes, pa.int32()), _lists(errors, pa.int64())],
                ["vec_id", "label", "v", "codes", "errors"],
            )

    return written(vectors.mapInArrow(assign, "vec_id long, label string, v array<int>, codes array<int>, errors array<long>"))


def _means(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks with every entry that has parts moved to their mean, rounded down."""
    parts, size, width = codebooks.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            v = _matrix(batch["v"]).reshape(-1, width)
            cells = (_matrix(batch["codes"]) + np.arange(parts) * size).ravel()
            np.add.at(sums, cells, np.c_[v, np.ones(len(v), np.int64)])
        used = np.flatnonzero(sums[:, width])
        at = np.repeat(used * (width + 1), width + 1) + np.tile(np.arange(width + 1), len(used))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[used].ravel())], ["at", "total"])

    totals = assigned.select("v", "codes").mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum("total").alias("total"))
    sums = np.zeros(parts * size * (width + 1), np.int64)
    for row in totals.collect():
        sums[row["at"]] = row["total"]
    sums = sums.reshape(parts, size, width + 1)
    count = sums[..., width:]
    return np.where(count > 0, sums[..., :width] // np.maximum(count, 1), codebooks)


def compress_vectors(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Code every vector as one codebook entry for each of its equal, consecutive ``parts``.

    Components x become floor(``scale`` * x). The codebooks start as the parts
    of the vectors with the smallest ids, and each of the ``rounds`` moves every
    entry to the mean of the parts assigned to it. Returns ``vec_id``,
    ``label``, ``codes`` (entry of each part), ``error`` (squared distances
    summed over the parts), ``label_error`` (summed over equal labels, nulls
    together) and ``codebooks_sha256``, which names the codebooks.

    Left out are vectors that are null or hold a null or a component that is
    not finite, and vectors whose length is not that of the one with the
    smallest id. A length that the parts do not divide is filled up with zeros.
    With fewer vectors than entries, the codebooks are smaller. Repeated rows
    count as often as they come, and rows without an id come last. An empty
    table gives no rows.

    Every round reads a stored table that also holds the last codes and
    distances, so most parts need few comparisons once the codebooks settle.
    Only the codebooks and their sums pass through the driver.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c.cast("double") * scale))).cast("int"))
    kept = vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), whole.alias("v")
    )
    order = [F.col("vec_id").asc_nulls_last(), F.col("v")]
    first = kept.orderBy(*order).limit(entries).collect()
    length = len(first[0]["v"]) if first else parts
    if any(len(row["v"]) != length for row in first):
        first = kept.where(F.size("v") == length).orderBy(*order).limit(entries).collect()
    width = -(-length // parts)
    filled = kept.where(F.size("v") == length)
    if missing := width * parts - length:
        filled = filled.withColumn("v", F.concat("v", F.array_repeat(F.lit(0), missing)))
    start = np.zeros((len(first), width * parts), np.int64)
    start[:, :length] = np.array([row["v"] for row in first]).reshape(len(first), length)
    codebooks = start.reshape(-1, parts, width).transpose(1, 0, 2)

    assigned, moved = filled, np.ones(codebooks.shape[:2], bool)
    for _ in range(rounds):
        assigned = _assign(assigned, codebooks, moved)
        means = _means(assigned, codebooks)
        codebooks, moved = means, (means != codebooks).any(2)
    assigned = _assign(assigned, codebooks, moved)

    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    same = F.coalesce(F.concat(F.lit("="), "label"), F.lit(""))
    coded = assigned.select(
        "vec_id", "label", "codes", F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"), same.alias("same")
    )
    totals = coded.groupBy("same").agg(F.try_sum("error").alias("label_error"))
    return skew_safe_left_join(coded, totals, "same", ["vec_id"]).drop("same").withColumn("codebooks_sha256", F.lit(digest))
