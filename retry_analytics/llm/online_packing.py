"""Packs documents into training sequences as they are read, keeping partly filled sequences few and varied."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.word_ids import vocabulary_path, word_bpe

PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    """Consecutive ids (unsigned, four bytes each) of one document, from its ``start``-th on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes


class LevelPacker:
    """Places one piece after the other into sequences of ``size`` ids, by the sum-of-squares rule.

    ``counts[r]`` sequences have room for r more ids. A piece goes where the
    sum of the squared counts is least afterwards, a new sequence being one of
    the choices; of equal choices the fullest sequence wins. Full sequences,
    and those whose length is a power of two, need no padding and count
    nothing. What is complete is handed out by ``take``.

    At most ``most_open`` sequences stay open, so memory is bounded whatever
    the lengths. Beyond that, and at the end, the open ones are laid end to
    end and cut at ``size``; what is left at the very end is cut at powers of
    two. No id is padded for then.
    """

    def __init__(self, size: int, most_open: int = 1024):
        self.size, self.most_open = size, most_open
        level = size - np.arange(size + 1)
        self.costly = (level & (level - 1)) != 0
        self.costly[0] = False
        self.counts = np.zeros(size + 1, np.int64)
        self.rise = self.costly.astype(np.int64)
        self.fall = np.full(size + 1, -(1 << 40))
        self.fall[size] = 0
        self.open: dict[int, list[list[Piece]]] = {}
        self.complete: list[list[Piece]] = []

    def _count(self, room: int, change: int) -> None:
        n = self.counts[room] = self.counts[room] + change
        if self.costly[room]:
            self.rise[room] = 2 * n + 1
        if n:
            self.fall[room] = 2 * n - 1 if self.costly[room] else 0
        else:
            self.fall[room] = -(1 << 40)

    def choose(self, length: int) -> int:
        """Room of the sequence that a piece of ``length`` ids goes to; ``size`` stands for a new one."""
        return length + int(np.argmin(self.rise[: self.size + 1 - length] - self.fall[length:]))

    def add(self, piece: Piece) -> None:
        length = len(piece.ids) // 4
        room = self.choose(length)
        if room == self.size:
            sequence: list[Piece] = []
        else:
            sequence = self.open[room].pop()
            self._count(room, -1)
        sequence.append(piece)
        if room == length:
            self.complete.append(sequence)
            return
        self.open.setdefault(room - length, []).append(sequence)
        self._count(room - length, 1)
        if self.counts.sum() > self.most_open:
            self._settle()

    def _settle(self) -> list[Piece]:
        """Lay the open sequences end to end, cut them into full ones and return the rest."""
        waiting = [p for room in sorted(self.open) for sequence in self.open[room] for p in sequence]
        for room in np.flatnonzero(self.counts):
            self._count(int(room), -int(self.counts[room]))
        self.open.clear()
        whole = sum(len(p.ids) for p in waiting) // 4 // self.size
        *full, rest = _cut(waiting, [self.size] * whole)
        self.complete += full
        if rest:
            room = self.size - sum(len(p.ids) for p in rest) // 4
            self.open[room] = [rest]
            self._count(room, 1)
        return rest

    def finish(self) -> None:
        """Complete every open sequence."""
        rest = self._settle()
        left = sum(len(p.ids) for p in rest) // 4
        powers = [1 << bit for bit in reversed(range(left.bit_length())) if left >> bit & 1]
        self.complete += _cut(rest, powers)[:-1]
        self.open.clear()

    def take(self) -> list[list[Piece]]:
        done, self.complete = self.complete, []
        return done


def _cut(pieces: list[Piece], lengths: list[int]) -> list[list[Piece]]:
    """Deal the ids of ``pieces`` in a row into parts of ``lengths``, and a last part for what is left."""
    parts: list[list[Piece]] = [[] for _ in range(len(lengths) + 1)]
    at, room = 0, (lengths or [0])[0]
    for piece in pieces:
        start, ids = piece.start, piece.ids
        while ids:
            if at < len(lengths) and not room:
                at += 1
                room = lengths[at] if at < len(lengths) else 0
                continue
            here = ids[: 4 * room] if at < len(lengths) else ids
            parts[at].append(piece._replace(start=start, ids=here))
            start, ids, room = start + len(here) // 4, ids[len(here) :], room - len(here) // 4
    return parts


def pack_online(
    docs: DataFrame,
    length: int = 4096,
    end_id: int = 2,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place the ids of all documents, ``end_id`` after each, in sequences of at most ``length`` ids.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``doc_tokens`` (ids of
    the whole document), ``sequence_id`` and ``offset``, its place there.
    ``length`` should be a power of two.

    Documents are packed where they are read, one pass and no shuffle: each
    task fills sequences of its own. Documents longer than a sequence fill
    whole ones first, and only their ends are packed. Other documents stay
    whole, but for those that wait in open sequences when a task ends (see
    ``LevelPacker``).

    A null or empty text is the end id alone. Repeated rows are packed as often
    as they come, rows without an id keep a null one, and an empty table gives
    no sequence.
    """
    path = vocabulary or vocabulary_path("word_bpe_49k.json")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_bpe(path)
        packer = LevelPacker(length)
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.of(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    packer.add(Piece(doc, start, total, ids[4 * start : 4 * (start + length)]))
            done = packer.take()
            yield _rows(done, next_id)
            next_id += len(done)
        packer.finish()
        yield _rows(packer.take(), next_id)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pack, PLACED)


def _rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for piece in pieces:
            size = len(piece.ids) // 4
            rows.append((piece.doc_id, piece.start, size, zlib.crc32(piece.ids), piece.doc_tokens, sequence_id, offset))
            offset += size
    names = [column.split()[0] for column in PLACED.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)
