"""Draws the documents most like a target corpus, at random but in proportion to how much likelier they are there."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.llm.frames import written

#: Everything but ASCII letters and digits and the bytes of other characters parts words; A-Z are lower-cased.
FOLDED = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


class FeatureBuckets(dict):
    """Bucket of each feature; at most ``limit`` features are remembered."""

    def __init__(self, buckets: int, limit: int = 400_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, feature: bytes) -> int:
        bucket = crc32(feature) % self.buckets
        if len(self) < self.limit and len(feature) <= 64:
            self[feature] = bucket
        return bucket

    def of(self, text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all runs of up to ``longest`` of them."""
        words = (text or b"").translate(FOLDED).split()
        features = chain(words, *([b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest + 1)))
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks send one row per bucket, not per feature."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(known.of(text.as_py(), longest)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, one added to every count."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
        for s, t in zip(source.tolist(), target.tolist())
    ])


def score_documents(
    docs: DataFrame, gains: np.ndarray, longest: int, seed: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``weight``, the mean gain of a document's features, and ``score``, the weight with its own Gumbel noise added."""

    def noise(doc_id: int | None) -> int:
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(gains))
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                n_words, found = known.of(text.as_py(), longest)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((n_words, len(found), weight, weight + noise(doc)))
            numbers = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, numbers.T.copy())], ["doc_id", "n_words", "n_features", "weight", "score"]
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(score, SCORED)


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """Keys that sort from the highest score down, ties by document id, rows without an id last."""
    keys = np.empty(batch.num_rows, [("score", np.int64), ("doc_id", np.int64)])
    keys["score"] = -batch["score"].to_numpy()
    keys["doc_id"] = batch["doc_id"].fill_null((1 << 63) - 1).to_numpy(zero_copy_only=False)
    return keys


def first_ranks(scored: DataFrame, share: tuple[int, int], segment_rows: int = 1_000_000) -> DataFrame:
    """Rank the given ``share`` (a fraction as two integers) of the rows that score highest; others get no rank.

    Sorting by regular sampling: every task sorts the keys it holds and sends
    one at regular distances, eight to a segment. Sorted together they part
    the keys into segments of about ``segment_rows`` rows. Each row then knows
    its segment, and the counts of the segments before give the rank that a
    segment starts with. Only segments that hold drawn rows are exchanged and
    sorted.
    """
    part, whole = share
    step = max(1, segment_rows // 8)

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_keys(batch) for batch in batches]
        keys = np.sort(np.concatenate(held))[step - 1 :: step] if held else np.zeros(0, [("score", np.int64), ("doc_id", np.int64)])
        yield pa.RecordBatch.from_arrays([pa.array(keys["score"].copy()), pa.array(keys["doc_id"].copy())], ["score", "doc_id"])

    regular = sorted(map(tuple, scored.select("score", "doc_id").mapInArrow(sample, "score long, doc_id long").collect()))
    splitters = np.array(regular[7::8], [("score", np.int64), ("doc_id", np.int64)])
    names = scored.columns

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(splitters, _keys(batch), "left")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment.astype(np.int32))], [*names, "segment"])

    placed = scored.mapInArrow(place, f"{SCORED}, segment int")
    counts = np.zeros(len(splitters) + 1, np.int64)
    for row in placed.groupBy("segment").count().collect():
        counts[row["segment"]] = row["count"]
    drawn = int(counts.sum()) * part // whole
    before = np.cumsum(counts) - counts
    reached = int(np.searchsorted(before, drawn, "left"))
    starts = scored.sparkSession.createDataFrame(
        [(i, int(n)) for i, n in enumerate(before[:reached])], "segment int, before long"
    )
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last(), "weight", "n_features")
    rank = F.row_number().over(order) + F.col("before")
    ranked = placed.where(F.col("segment") < reached).join(F.broadcast(starts), "segment").withColumn("rank", rank)
    return ranked.select(*names, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        placed.where(F.col("segment") >= reached).select(*names, F.lit(None).cast("long"))
    )


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    share: tuple[int, int] = (10, 100),
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    segment_rows: int = 1_000_000,
) -> DataFrame:
    """Draw a ``share`` of the documents so that they are distributed like the ``target`` texts.

    Features are all runs of up to ``longest`` words, hashed into ``buckets``.
    Returns every document's ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1, 2, 3 ... from the highest score down
    for those drawn, else null. The noise in a score depends on ``seed`` and
    the id alone, so a repeated run draws the same documents.

    Documents of fewer than ``min_words`` words are scored but never drawn. A
    null or empty text has no features and weight 0. Rows that share an id
    share their noise; one without an id loses ties. An empty target makes
    every bucket's gain follow from the documents alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest))
    scored = written(score_documents(docs, gains, longest, seed, id_col, text_col))
    long_enough = F.col("n_words") >= min_words
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return first_ranks(scored.where(long_enough), share, segment_rows).union(short)
