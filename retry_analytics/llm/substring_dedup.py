"""Removes passages that an earlier document already holds, wherever they start."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.frames import written
from retry_analytics.llm.word_spans import by_doubling, covered, span_hashes, word_hashes

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash of a half-length run inside it; equal windows have equal anchors."""
    half = window // 2
    return by_doubling(span_hashes(hashes, half), window - half + 1, np.minimum)


def _cut(text: bytes, gone: np.ndarray) -> str:
    """The text without the marked words; what stays keeps its white space."""
    begins = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
    parts, at = [], 0
    for first, last in edges.reshape(-1, 2):
        parts.append(text[at : begins[first]])
        at = begins[last]
    return b"".join([*parts, text[at:]]).decode("utf-8", "replace")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word covered by a window of words that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, what is left.

    The search goes up in length. Runs of half a window are compared first,
    and of these only each window's anchor, the run with the smallest hash:
    equal windows have the same anchor, so none is missed, and a few percent
    of all runs are shuffled. Windows whose anchor occurs in one document
    alone are done; only the others are extended to the full length and
    compared. Of documents with the same words, the first one is searched for
    all; the later ones go whole. Hashes have 64 bits.

    A null text has no words and stays null. Texts shorter than a window are
    left alone. A row without an id counts as the last document. Rows that
    share an id are one document's copies, and neither removes the other.
    """
    last = F.lit((1 << 63) - 1)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), last).alias("doc"), F.col(text_col).alias("text"))

    def outline(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for doc, text in zip(frame["doc"], frame["text"]):
                words = (text or "").encode("utf-8", "replace").split()
                if len(words) >= window:
                    whole = xxhash.xxh3_128_hexdigest(b" ".join(words))
                    anchors = np.unique(_anchors(word_hashes(words), window))
                    found.append((doc, whole, anchors.view(np.int64)))
            yield pd.DataFrame(found, columns=["doc", "whole", "anchors"])

    outlines = written(rows.mapInPandas(outline, "doc long, whole string, anchors array<long>"))
    firsts = outlines.groupBy("whole").agg(F.min("doc").alias("first"), F.max("doc").alias("final"))
    copies = (
        outlines.select("doc", "whole").join(firsts.where("first < final"), "whole").where("doc > first")
        .select("doc").distinct()
    )
    own = outlines.join(copies, "doc", "left_anti").select("doc", F.explode("anchors").alias("anchor"))
    shared = own.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    wanted = own.join(shared.select("anchor"), "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))

    def extend(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for doc, text, anchors in zip(frame["doc"], frame["text"], frame["anchors"]):
                hashes = word_hashes(text.encode("utf-8", "replace").split())
                starts = np.flatnonzero(np.isin(_anchors(hashes, window), np.asarray(anchors, np.int64).view(np.uint64)))
                spans = span_hashes(hashes, window)[starts].view(np.int64)
                yield pd.DataFrame({"span": spans, "doc": doc, "start": starts.astype(np.int32)})

    spans = written(rows.where("text is not null").join(wanted, "doc").mapInPandas(extend, "span long, doc long, start int"))
    earliest = spans.groupBy("span").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    repeated = (
        spans.join(earliest, "span").where("doc > low").groupBy("doc").agg(F.collect_set("start").alias("starts"))
    )
    marks = repeated.unionByName(copies.withColumn("starts", F.array(F.lit(-1))))

    def clean(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, starts in zip(frame["doc"], frame["text"], frame["starts"]):
                raw = (text or "").encode("utf-8", "replace")
                n_words = removed = len(raw.split())
                if starts is None:
                    removed = 0
                elif starts[0] < 0:
                    text = ""
                else:
                    gone = covered(np.asarray(starts), window, n_words)
                    text, removed = _cut(raw, gone), int(gone.sum())
                out.append((doc, n_words, removed, text))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "text"])

    cleaned = rows.join(marks, "doc", "left").mapInPandas(clean, "doc_id long, n_words long, n_removed long, text string")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", last))
