"""Importance resampling, vector codes and online packing against plain versions, with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from retry_analytics.llm import importance_sampling, online_packing, vector_codes, word_ids

SAID = "alpha Beta gamma1 delta don't ÉTÉ İx naïve x y ku".split(" ")


@pytest.fixture(scope="module")
def docs():
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(SAID, n)) for n in rng.integers(1, 60, 120)]
    texts += [None, "", " \n", "word " * 20, texts[3], texts[3], "a,b;c" * 9_000]
    return [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (None, texts[5] + " more" * 20)]


def frame(spark, rows):
    """Documents with columns that carry names used inside the operators."""
    return spark.createDataFrame([(*r, -1, "x") for r in rows], "doc_id long, text string, score int, segment string")


def plain_draw(rows, target, longest):
    """The same draw with dictionaries and one sort."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    def counted(texts):
        counts = [0] * 10_000
        for text in texts:
            for bucket in features(text)[1]:
                counts[bucket] += 1
        return counts, sum(counts)

    (s, all_s), (t, all_t) = counted(text for _, text in rows), counted(target)
    scored = []
    for doc, text in rows:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = len(long_enough) * 10 // 100
    return [(*r, i if i <= drawn else None) for i, r in enumerate(long_enough, 1)] + [(*r, None) for r in scored if r[1] < 20]


@pytest.mark.parametrize(("longest", "segment_rows"), [(1, 1_000_000), (1, 8), (2, 16)])
def test_resampling(spark, docs, longest, segment_rows):
    target = ["alpha alpha beta", None, "ku Ku", "alpha ku naïve"]
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sampling.resample_documents(frame(spark, docs), texts, longest=longest, segment_rows=segment_rows)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_draw(docs, target, longest), key=repr)


def test_resampling_of_nothing(spark, docs):
    empty = frame(spark, docs).limit(0)
    assert importance_sampling.resample_documents(empty, empty).isEmpty()
    assert importance_sampling.resample_documents(frame(spark, docs), empty).count() == len(docs)


def plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry in every round, in Python's integers."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        far = {i: [[sum((a - b) ** 2 for a, b in zip(part, e)) for e in books[p]] for p, part in enumerate(c)] for i, c in cut.items()}
        return {i: [(min(d), d.index(min(d))) for d in ds] for i, ds in far.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [cut[i][p] for i in cut if found[i][p][1] == e]
                if mine:
                    books[p][e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = assign()
    error = {i: sum(d for d, _ in found[i]) for i in cut}
    total = {label: sum(error[i] for i, _, other in kept if other == label) for _, _, label in kept}
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {i: ([e for _, e in found[i]], error[i], total[label], digest) for i, _, label in kept}


@pytest.mark.parametrize(("entries", "rounds", "scale"), [(4, 2, 1.0), (6, 9, 0.02), (500, 1, 1.0), (4, 2, 60_000.0)])
def test_vector_codes(spark, entries, rounds, scale):
    rng = np.random.default_rng(4)
    rows = [(i * 3, (rng.normal(size=12) * scale).tolist(), [None, 1, 2][i % 3]) for i in range(200)]
    rows += [(1_000 + i, rows[7][1], 1) for i in range(30)]
    odd = [(-1, None, 1), (-2, [float("nan")] * 12, None), (-3, [None] * 12, 1), (-4, [float("-inf")] + [0.0] * 11, 1), (-5, [], 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, label int, codes int")
    got = vector_codes.compress_vectors(table, 4, entries, rounds).collect()
    assert len(got) == len(rows)
    found = {r["vec_id"]: (r["codes"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in got}
    assert found == plain_codes(rows, 4, entries, rounds)


def test_vector_codes_of_odd_lengths(spark):
    rows = [(2, [1.0, 2.0, 3.0], 1), (3, [1.0], 1), (4, [1.0, 2.0, 3.0], None), (4, [1.0, 2.0, 3.0], None), (None, [0.0, 0.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_codes.compress_vectors(table, 2, 8).collect()
    assert sorted(str(r["vec_id"]) for r in got) == ["2", "4", "4", "None"] and {r["error"] for r in got} == {0}
    assert vector_codes.compress_vectors(table.limit(0)).isEmpty()


def test_unmoved_entries_are_not_compared_again(monkeypatch):
    compared = []
    real = vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda a, b: compared.append(len(a) * len(b)) or real(a, b))
    parts, entries = np.arange(100)[:, None], np.array([[10], [50], [90]])
    first = vector_codes.nearest(parts, entries, np.ones(3, bool), None, None)
    entries = np.array([[10], [50], [80]])
    again = vector_codes.nearest(parts, entries, np.array([False, False, True]), *first)
    whole = vector_codes.nearest(parts, entries, np.ones(3, bool), None, None)
    assert all((a == b).all() for a, b in zip(again, whole))
    assert compared == [300, 3 * 29, 71, 300]


def test_online_packing_rows(spark, docs):
    words = word_ids.word_bpe(word_ids.vocabulary_path("word_bpe_49k.json"))
    rows = online_packing.pack_online(frame(spark, docs), length=256).toPandas()
    filled = rows.sort_values(["sequence_id", "offset"])
    ends = filled.groupby("sequence_id")["length"].cumsum()
    assert (ends - filled["length"] == filled["offset"]).all()
    sizes = filled.groupby("sequence_id")["length"].sum()
    assert all(n <= 256 and n & (n - 1) == 0 for n in sizes) and (sizes < 256).sum() <= 8 * 4
    wanted = {}
    for doc, text in docs:
        wanted.setdefault(doc, []).append(words.of(text) + b"\2\0\0\0")
    for doc, found in rows.groupby("doc_id", dropna=False):
        copies = wanted.pop(None if doc != doc else doc)
        assert found["length"].sum() == sum(len(ids) // 4 for ids in copies)
        assert (found["doc_tokens"] == len(copies[0]) // 4).all()
        for piece in found.itertuples():
            assert zlib.crc32(copies[0][4 * piece.start : 4 * (piece.start + piece.length)]) == piece.ids_crc32
        if len(copies) == 1:
            ordered = found.sort_values("start")
            assert (ordered["length"].cumsum() - ordered["length"] == ordered["start"]).all()
    assert not wanted and online_packing.pack_online(frame(spark, docs).limit(0)).isEmpty()


def test_pieces_go_where_squared_counts_are_least():
    rng = np.random.default_rng(1)
    packer = online_packing.LevelPacker(64, most_open=10_000)

    def squares(counts):
        return sum(int(n) ** 2 for room, n in enumerate(counts) if room and (64 - room) & (63 - room))

    for length in rng.integers(1, 50, 2_000):
        choices = {}
        for room in [*np.flatnonzero(packer.counts), 64]:
            if room >= length:
                after = packer.counts.copy()
                after[room] -= room < 64
                after[room - length] += 1
                choices[int(room)] = squares(after)
        best = min(choices.values())
        assert packer.choose(int(length)) == min(room for room, cost in choices.items() if cost == best)
        packer.add(online_packing.Piece(0, 0, int(length), bytes(4 * int(length))))


def test_open_sequences_are_bounded():
    packer = online_packing.LevelPacker(100, most_open=5)
    for i in range(1_000):
        packer.add(online_packing.Piece(i, 0, 60, bytes(240)))
        assert packer.counts.sum() <= 5
    packer.finish()
    done = packer.take()
    assert sum(len(p.ids) for s in done for p in s) == 240_000 and len(done) == 600
