"""Corpus operators against brute-force versions, on small tables with null, empty and repeated rows."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest
import xxhash

from retry_analytics.llm import (
    components, lattice_dedup, packing, piece_lattice, preferences, simhash_dedup, substring_dedup, token_files,
    tokenizer_quality, toxicity, word_ids,
)

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so") for b in ("ta", "ven", "dor", "li", "mas", "pek", "st")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts):
    """Documents with two columns whose names the operators use themselves."""
    rows = [(i, t, "en", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, doc string, fingerprint long")


@pytest.fixture(scope="module")
def texts():
    passage = prose(1, 70)
    long = " ".join(prose(s, 3_000) for s in range(40, 44))
    made = [prose(s, 120) for s in range(10, 30)]
    copies = [made[0], made[0], made[1] + " end", f"{made[2]} {passage} {made[3]}", f"{passage}\n{made[4]}", f"a  b {passage}", long]
    return [*made, *copies, None, "", " \n ", "one", "Straße, don't ¿qué?  naïve\n" * 30]


def groups(n, linked):
    low = list(range(n))
    for _ in range(n):
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_trie_join_finds_all_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 60)
    near = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base[:20] for i, j in rng.integers(0, 63, (15, 2))]
    prints = sorted({*map(int, base), *near})
    wanted = {(a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 2}
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for node_rows in (50_000, 2):
        assert {tuple(r) for r in simhash_dedup.hamming_links(rows, 2, node_rows).collect()} == wanted


def test_simhash_groups(spark, texts):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    low = groups(len(texts), [(a, b) for a, b in combinations(range(len(texts)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash_dedup.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", low[i]) for i, p in enumerate(prints)}


def test_repeated_passages(spark, texts):
    first, wanted = {}, {}
    words = [(t or "").encode().split() for t in texts]
    for i, own in enumerate(words):
        gone = set()
        for s in range(len(own) - 49):
            if first.setdefault(tuple(own[s : s + 50]), i) < i:
                gone.update(range(s, s + 50))
        wanted[i] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    rows = substring_dedup.remove_repeated_passages(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], (r["text"] or "").encode().split()) for r in rows} == wanted
    assert sum(n for _, n, _ in wanted.values()) > 300


def test_word_ids_equal_whole_text_ids(texts):
    from tokenizers import Tokenizer

    path = word_ids.vocabulary_path("word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), word_ids.word_bpe(path)
    for text in [*texts, "a<|endoftext|>b I'LL 12ab \x1c \x85 é Σας ﬁ İx ŒUVRE, x., (y)!"]:
        assert np.frombuffer(words.of(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, texts, tmp_path):
    docs, path = table(spark, texts), f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, path)
    words = word_ids.word_bpe(word_ids.vocabulary_path("word_bpe_49k.json"))
    start, wanted = 0, []
    for i, text in enumerate(texts):
        ids = words.of(text) + b"\2\0\0\0"
        wanted.append((i, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(map(tuple, token_files.token_index(token_files.read_token_files(spark, path)).collect())) == wanted


def test_token_files_are_placed_by_their_ids_not_their_names(spark, tmp_path):
    """A stored folder whose later file sorts first by name, as happens from 100,000 files on; and one without rows."""
    for name, rows in (("part-99999", [(1, [5, 2]), (2, [2])]), ("part-100000", [(3, [7, 8, 2])]), ("part-3", [])):
        spark.createDataFrame(rows, "doc_id long, ids array<int>").coalesce(1).write.orc(f"file://{tmp_path}/{name}")
        for part in (tmp_path / name).glob("*.orc"):
            part.rename(tmp_path / f"{name}.orc")
    files = token_files.read_token_files(spark, f"file://{tmp_path}/*.orc")
    assert sorted((r["doc_id"], r["start"]) for r in token_files.token_index(files).collect()) == [(1, 0), (2, 2), (3, 3)]
    token_files.write_token_files(table(spark, []), f"file://{tmp_path}/none")
    assert token_files.token_index(token_files.read_token_files(spark, f"file://{tmp_path}/none")).isEmpty()


def test_packing_is_gapless_and_dense(spark, texts):
    rows = packing.pack_documents(table(spark, texts)).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= 4096
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 4096) + 1
    assert set(rows["doc_id"]) == set(range(len(texts)))
    words, cut = word_ids.word_bpe(word_ids.vocabulary_path("word_bpe_49k.json")), {}
    for doc, text in enumerate(texts):
        ids = words.of(text) + b"\1\0\0\0"
        for piece, at in enumerate(range(0, len(ids), 4 * 4096)):
            part = ids[at : at + 4 * 4096]
            cut[doc, piece] = (at // 4, len(part) // 4, zlib.crc32(part))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows.itertuples()} == cut


def test_quality_counts(spark):
    texts = ["a b c a b c\nx #1\nx #1", None, prose(9, 80), "w " * 60]
    rows = {r["doc_id"]: r for r in tokenizer_quality.quality_rules(table(spark, texts)).collect()}
    assert [rows[0][c] for c in tokenizer_quality.COUNTS] == [10, 12, 2, 1, 6]
    assert [rows[i]["kept"] for i in range(4)] == [False, False, True, False] and rows[1]["n_words"] == 0


def test_quality_bands_equal_plain_medians(spark):
    """One group of peers with a few misfits, and one too small to judge by."""
    texts = [prose(s, 70) for s in range(50)] + ["\u16a0\u16b1 " * 5 + prose(s, 60) for s in range(3)] + ["qzx" * 9 + f"{i} " for i in range(1)]
    texts += [" ".join(f"{x:x}" for x in np.random.default_rng(s).integers(1 << 30, size=70)) for s in range(3)] + [prose(60, 300)]
    rows = tokenizer_quality.quality_rules(table(spark, texts), width=4).collect()
    sound = [r for r in rows if not r["base_failed"]]
    peers = [r for r in sound if r["n_words"] < 128]
    assert len(peers) == len(texts) - 2
    wanted = {r["doc_id"]: True for r in sound}
    for c in tokenizer_quality.FIT:
        values = np.array([r[c] for r in peers])
        gap = np.abs(values - np.median(values))
        for r, far in zip(peers, gap > 4 * max(np.median(gap), tokenizer_quality.LEAST_DEVIATION)):
            wanted[r["doc_id"]] &= not far
    assert {r["doc_id"]: r["kept"] for r in sound} == wanted and 0 < sum(wanted.values()) < len(sound)


def test_toxicity_on_held_out_rows(spark):
    # Insults in made-up prose, invented for this test.
    texts = [prose(s, 60) + (" you idiot, pathetic moron" if s % 3 == 0 else "") for s in range(600)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(table(spark, texts), labels, trees=5).where("held_out and doc_id < 600").collect()
    assert len(rows) > 80 and np.mean([r["predicted"] == (r["doc_id"] % 3 == 0) for r in rows]) > 0.95
    none = toxicity.score_toxicity(table(spark, texts), labels.limit(0)).agg({"score": "max"}).first()[0]
    assert none == 0


def test_lattice_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 24))
    vectors = [v + rng.normal(size=24) * 0.12 * (k > 0) for v in base for k in range(4)] + [base[0], base[0] * 2]
    rows = [(i, v.tolist(), i % 2 if i < 160 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] * 24, 1), (903, base[0].tolist(), None), (904, [1.0, 2.0], 1)]
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    linked = [(a, b) for a, b in combinations(range(len(rows)), 2) if unit[a] @ unit[b] >= 0.98 and rows[a][2] == rows[b][2]]
    low = groups(len(rows), linked)
    table_ = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    for block in (2_000, 2):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in lattice_dedup.near_duplicate_vectors(table_, block_rows=block).collect()}
        assert got == {i: (sum(i in p for p in linked), low[i]) for i in range(len(rows))} | {i: (0, i) for i, _, _ in odd}


def test_pieces_round_trip_and_equal_a_unigram_model(spark, texts):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = word_ids.vocabulary_path("piece_bpe_32k.model")
    pieces = piece_lattice.piece_table(spark)
    encoded = piece_lattice.encode_texts(table(spark, texts[-8:]), pieces, common=20)
    back = {r["doc_id"]: r["text"] for r in piece_lattice.decode_texts(encoded, pieces).collect()}
    assert back == {i: " ".join(w.decode() for w in (t or "").encode().split()) for i, t in enumerate(texts[-8:])}
    model = sentencepiece_model_pb2.ModelProto.FromString(open(path, "rb").read())
    model.trainer_spec.model_type = 1
    for piece, row in zip(model.pieces, pieces.orderBy("id").collect()):
        piece.score = -1e6 if row["cost"] is None else -row["cost"]
    unigram = SentencePieceProcessor(model_proto=model.SerializeToString())
    words = spark.createDataFrame([(w,) for w in WORDS + ["internationalization", "naïve"]], "word string")
    cost = {r["id"]: r["cost"] for r in pieces.collect()}
    for row in piece_lattice.encode_words(words, pieces).collect():
        assert sum(cost[i] for i in row["ids"]) == pytest.approx(sum(cost[i] for i in unigram.encode(row["word"])))


def test_long_words_and_bytes_are_spelled(spark):
    """Words of several parts, and characters that are spelled by their bytes."""
    pieces = piece_lattice.piece_table(spark)
    texts = ["internationalization" * 40 + " 𓀀x\x01 日本" * 3, "no\u2028break " + "東京" * 200]
    back = piece_lattice.decode_texts(piece_lattice.encode_texts(table(spark, texts), pieces, common=2), pieces)
    assert {r["doc_id"]: r["text"] for r in back.collect()} == dict(enumerate(t.strip() for t in texts))


def test_preferences_share_one_prompt(spark):
    # Made-up chat turns.
    schema = "pair_id long, turn long, role string, text string"
    shared = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello <|im_end|>")]
    chosen = spark.createDataFrame([*shared, shared[0], (1, 2, "assistant", "good"), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame([*shared, (1, 2, "assistant", "bad"), (1, 3, "user", "why")], schema)
    rows = {r["pair_id"]: r for r in preferences.preference_rows(chosen, rejected).collect()}
    assert rows[1]["prompt"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <| im_end|><|im_end|>\n"
    (span,) = rows[1]["rejected_loss"]
    assert rows[1]["rejected"][span["start"] : span["end"]] == "bad<|im_end|>" and rows[2]["prompt"] == ""
    split = preferences.preference_rows(chosen, rejected, turns_per_row=1).orderBy("part").where("pair_id = 1").collect()
    assert "".join(r["prompt"] for r in split) == rows[1]["prompt"] and "".join(r["rejected"] for r in split) == rows[1]["rejected"]

