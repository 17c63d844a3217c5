"""Near-duplicate documents by SimHash fingerprints, joined with a binary trie."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.components import connected_components
from retry_analytics.llm.frames import runs, stored, whole_groups

SEED = 42
BITS = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit fingerprint of the text's word shingles; zero for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64, count).astype(">u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, count, 65_536):
        ones += np.unpackbits(hashes[part : part + 65_536].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def compute(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([simhash(t, shingle_words) for t in frame["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "fingerprint": prints})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(compute, "doc_id long, fingerprint long")


def hamming_links(prints: DataFrame, max_bits: int = 2, node_rows: int = 50_000) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one long column, ``fingerprint``, without repeats. Two such
    fingerprints agree in at least one of ``max_bits + 1`` blocks of bits. The
    fingerprints therefore go into as many tries, each with another block as
    its top bits, and every subtree under equal top bits is joined with itself
    in one task. A subtree of more than ``node_rows`` fingerprints is split
    into pairs of deeper nodes, which are tasks of their own.
    """
    blocks = max_bits + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    top = min(b - a for a, b in zip(edges, edges[1:]))
    value = F.col("fingerprint")
    turned = [
        F.struct(
            F.lit(i).alias("trie"),
            (F.shiftleft(value, at).bitwiseOR(F.shiftrightunsigned(value, BITS - at)) if at else value).alias("bits"),
        )
        for i, at in enumerate(edges[:-1])
    ]
    node = F.shiftrightunsigned("bits", BITS - top)
    placed = prints.select(F.explode(F.array(*turned)).alias("t")).select("t.*").withColumn("node", node)
    deeper = F.least(F.ceil(F.log2(F.col("rows") / node_rows)), F.lit(12))
    sizes = (
        placed.groupBy("trie", "node").agg(F.count("*").alias("rows")).where("rows > 1")
        .select("trie", "node", F.greatest(deeper, F.lit(0)).cast("int").alias("depth"))
    )
    flips = prints.sparkSession.createDataFrame(
        [(d, m) for d in range(13) for m in range(1 << d) if m.bit_count() <= max_bits], "depth int, flip long"
    )
    child = F.expr(f"shiftrightunsigned(shiftleft(bits, {top}), 1) div shiftleft(1L, 63 - depth)")
    tasks = (
        placed.join(sizes, ["trie", "node"]).join(F.broadcast(flips), "depth").withColumn("child", child)
        .withColumn("other", F.col("child").bitwiseXOR(F.col("flip")))
        .select(
            F.xxhash64("trie", "node", F.least("child", "other"), F.greatest("child", "other")).alias("task"),
            "trie", "bits", (F.col("flip") != 0).alias("crossed"), (F.col("child") > F.col("other")).alias("second"),
        )
    )

    def join(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, "task"):
            frame = frame.assign(bits=frame["bits"].to_numpy().view(np.uint64))
            frame = frame.sort_values(["task", "trie", "second", "bits"], ignore_index=True)
            bits, trie = frame["bits"].to_numpy(), frame["trie"].to_numpy()
            start, end = runs(frame["task"].to_numpy())
            crossed = frame["crossed"].to_numpy()[start]
            firsts = np.r_[0, np.cumsum(~frame["second"].to_numpy())]
            middle = start + firsts[end] - firsts[start]
            roots = np.stack([start, np.where(crossed, middle, end), np.where(crossed, middle, start), end])
            for left, right in trie_self_join(bits, roots, top, max_bits):
                back = np.array(edges[:-1], np.uint64)[trie[left]]
                pair = [_turn_right(bits[side], back).view(np.int64) for side in (left, right)]
                yield pd.DataFrame({"a": np.minimum(*pair), "b": np.maximum(*pair)})

    parted = tasks.repartition("task").sortWithinPartitions("task")
    return parted.mapInPandas(join, "a long, b long").distinct()


def trie_self_join(
    bits: np.ndarray, roots: np.ndarray, level: int, max_bits: int, most: int = 500_000
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse pairs of trie nodes together and yield the row pairs within ``max_bits`` differing bits.

    ``bits`` holds sorted fingerprints; a node is a range of rows that share
    their first ``level`` bits, and ``roots`` has the four ends of each pair of
    ranges to start from. Each step goes one bit down on both sides, adds a
    differing bit where the branches part, and prunes pairs beyond the budget.
    At most ``most`` pairs are expanded at once; the rest wait on a stack.
    """
    zeros = {}
    roots = roots[:, (roots[0] < roots[1]) & (roots[2] < roots[3])]
    stack = [(level, np.vstack([roots, np.zeros((1, roots.shape[1]), roots.dtype)]))]
    while stack:
        level, pairs = stack.pop()
        if pairs.shape[1] > most:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        a0, a1, b0, b1, errors = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        left, right = a0[single], b0[single]
        near = (left != right) & (np.bitwise_count(bits[left] ^ bits[right]) <= max_bits)
        if near.any():
            yield left[near], right[near]
        pairs = pairs[:, ~single]
        if level == BITS or not pairs.shape[1]:
            continue
        if level not in zeros:
            zeros[level] = np.r_[0, np.cumsum((bits >> np.uint64(BITS - 1 - level)) & np.uint64(1) == 0)]
        a0, a1, b0, b1, errors = pairs
        z = zeros[level]
        am, bm = a0 + z[a1] - z[a0], b0 + z[b1] - z[b0]
        same = a0 == b0
        down = np.hstack([
            [a0, am, b0, bm, errors],
            [am, a1, bm, b1, errors],
            [a0, am, bm, b1, errors + 1],
            np.array([am, a1, b0, bm, errors + 1])[:, ~same],
        ])
        stack.append((level + 1, down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= max_bits)]))


def _turn_right(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.where(by == 0, values, (values >> by) | (values << (np.uint64(BITS) - np.maximum(by, np.uint64(1)))))


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included.

    A null or empty text has fingerprint zero and is linked like any other. A
    repeated row is returned as often as it comes. A row without an id keeps
    its fingerprint and gets the smallest id of its group, or null.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col))
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(hamming_links(classes.select("fingerprint"), max_bits))
    grouped = classes.join(reached, classes["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
