"""Packs tokenised documents into fixed-length training sequences by length patterns."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retry_analytics.llm.frames import stored
from retry_analytics.llm.word_ids import vocabulary_path, word_bpe


def token_pieces(
    docs: DataFrame,
    length: int = 4096,
    end_id: int = 1,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut every document's ids, the end id included, into pieces of at most ``length``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``. A
    null or empty text is one piece that holds the end id alone.
    """
    path = vocabulary or vocabulary_path("word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_bpe(path)
        for frame in frames:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = words.of(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2_000) -> np.ndarray:
    """x >= 0 that brings a @ x close to b, by the active-set method."""
    x = np.zeros(a.shape[1])
    free = np.zeros(a.shape[1], bool)
    slope = a.T @ b
    small = 1e-9 * max(1.0, np.abs(slope).max(initial=0))
    for _ in range(rounds):
        if free.all() or slope[~free].max() <= small:
            break
        free[np.argmax(np.where(free, -np.inf, slope))] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (trial <= 0)
            if not below.any():
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x += step * (trial - x)
            free &= x > small
            x[~free] = 0
        x = trial
        slope = a.T @ (b - a @ x)
    return x


def length_patterns(size: int, bins: int, most: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` equal parts of a sequence with up to ``most`` documents, longest first."""
    found = []
    for n in range(1, most + 1):
        for small in combinations_with_replacement(range(1, bins + 1), n - 1):
            rest = bins - sum(small)
            if rest >= max(small, default=1):
                found.append((rest, *reversed(small)))
    return found


class _Stock:
    """How many documents of each length still wait, with the longest that fits a gap."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()

    def fitting(self, room: int) -> int:
        """The greatest length of at most ``room`` in stock, or 0."""
        there = np.flatnonzero(self.counts[: room + 1])
        return int(there[-1]) if len(there) else 0


def pack_lengths(counts: np.ndarray, bins: int = 128, most: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Fill sequences from a histogram of lengths: pairs of (lengths in one sequence, how many such sequences).

    ``counts[n]`` documents have n tokens and ``len(counts) - 1`` is the size
    of a sequence. Repeat counts of the few-document patterns are fitted to the
    histogram by non-negative least squares and rounded down. Each pattern is
    then filled with lengths in stock: the longest of each part first and the
    best fit last. What the patterns leave is packed by best fit, longest
    first. The work depends on the number of lengths, not of documents: each
    step repeats one choice until a length runs out.
    """
    size = len(counts) - 1
    stock = _Stock(counts)
    packed: list[tuple[tuple[int, ...], int]] = []
    width = size / bins
    part = np.clip(np.rint(np.arange(size + 1) / width).astype(int), 1, bins)
    histogram = np.bincount(part, counts, bins + 1)[1:]
    patterns = length_patterns(size, bins, most)
    uses = np.zeros((bins, len(patterns)))
    for i, pattern in enumerate(patterns):
        np.add.at(uses[:, i], np.array(pattern) - 1, 1)
    weight = np.sqrt(np.arange(1, bins + 1))[:, None]
    repeats = np.floor(nonnegative_least_squares(uses * weight, histogram * weight[:, 0])).astype(int)
    for i in np.argsort([-p[0] for p in patterns], kind="stable"):
        left = int(repeats[i])
        while left > 0:
            times, chosen = _fill(stock, size, [int((p + 0.5) * width) for p in patterns[i][:-1]], left)
            if not times or len(chosen) < len(patterns[i]):
                break
            _take(stock, chosen, times)
            packed.append((chosen, times))
            left -= times
    while longest := stock.fitting(size):
        times, chosen = _fill(stock, size, [longest], int(stock.counts[longest]))
        _take(stock, chosen, times)
        packed.append((chosen, times))
    return packed


def _fill(stock: _Stock, size: int, wanted: list[int], times: int) -> tuple[int, tuple[int, ...]]:
    """One sequence: a document near each wanted length, then best fits until nothing fits; and how often it repeats."""
    chosen: list[int] = []
    used: dict[int, int] = {}
    room = size
    while room:
        aim = min(room, wanted[len(chosen)]) if len(chosen) < len(wanted) else room
        length = stock.fitting(aim)
        while length and stock.counts[length] <= used.get(length, 0):
            length = stock.fitting(length - 1)
        if not length:
            break
        chosen.append(length)
        used[length] = used.get(length, 0) + 1
        room -= length
    return min([times, *(int(stock.counts[n]) // k for n, k in used.items())]) if chosen else 0, tuple(chosen)


def _take(stock: _Stock, chosen: tuple[int, ...], times: int) -> None:
    for length in chosen:
        stock.counts[length] -= times


def placements(packed: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the k-th piece of each length goes: runs of ``length``, ``first`` k, ``sequence`` of that piece, ``offset``."""
    rows, taken, sequence = [], {}, 0
    for chosen, times in packed:
        offset = 0
        for length in chosen:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    plan = pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64")
    return plan.sort_values(["length", "first"], ignore_index=True)


def pack_documents(
    docs: DataFrame,
    length: int = 4096,
    end_id: int = 1,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of ``length`` tokens as the patterns allow.

    Returns a row for each piece of a document: ``doc_id``, ``piece``,
    ``start`` (its document's ids before it), ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``, its place in that sequence. Only documents
    longer than a sequence are cut. A repeated row is packed as often as it
    comes; an empty table gives no sequence.

    The driver sees only the histogram of lengths. Pieces of one length are
    numbered in slices, so that a length which most pieces share is no single
    task's work.
    """
    pieces = stored(token_pieces(docs, length, end_id, vocabulary, id_col, text_col))
    slices = max(8, pieces.rdd.getNumPartitions())
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int"))
    sizes = stored(sliced.groupBy("length", "slice").agg(F.count("*").alias("n")))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice")) - F.col("n")
    counts = np.zeros(length + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = placements(pack_lengths(counts)) if counts.any() else placements([])
    lengths, firsts = plan["length"].to_numpy(), plan["first"].to_numpy()
    sequences, offsets = plan["sequence"].to_numpy(), plan["offset"].to_numpy()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds = np.rec.fromarrays([lengths, firsts])
        for frame in frames:
            at = np.searchsorted(bounds, np.rec.fromarrays([frame["length"], frame["rank"]], dtype=bounds.dtype), "right") - 1
            frame["sequence_id"] = sequences[at] + frame["rank"] - firsts[at]
            frame["offset"] = offsets[at]
            yield frame[columns]

    order = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    ranked = sliced.join(sizes.select("length", "slice", before.alias("before")), ["length", "slice"]).withColumn(
        "rank", F.row_number().over(order) - 1 + F.col("before")
    )
    return ranked.select(*columns[:5], "rank").mapInPandas(
        place,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
