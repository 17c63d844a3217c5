"""SentencePiece encoding and decoding as relational steps over a word lattice."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retry_analytics.llm.frames import written
from retry_analytics.llm.word_ids import vocabulary_path

MARK = "▁"


def piece_table(spark: SparkSession, model: str | None = None) -> DataFrame:
    """``piece``, ``id`` and ``cost`` of a model's vocabulary; ``spelled`` pieces stand for single bytes.

    The cost is the piece's negative log probability. A vocabulary built by
    merges only ranks its pieces, and their probabilities then follow Zipf's
    law. Pieces that the model marks as unused are left out of encoding by a
    null cost.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model or vocabulary_path("piece_bpe_32k.model"))
    rows = []
    for i in range(pieces.get_piece_size()):
        piece, score = pieces.id_to_piece(i), pieces.get_score(i)
        usable = not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i)) and score > -1e8
        cost = float(np.log(2.0 - score) + np.log(np.log(pieces.get_piece_size()))) if usable else None
        rows.append((piece, i, 25.0 if pieces.is_byte(i) else cost, pieces.is_byte(i)))
    return spark.createDataFrame(rows, "piece string, id int, cost double, spelled boolean")


def encode_words(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """The cheapest way to spell each word with pieces: ``word`` and ``ids``.

    ``words`` has distinct, non-empty words. Each, with the word mark before
    it, is exploded into substrings no longer than the longest piece, which are
    joined to the piece table. The pieces found are the edges of the word's
    lattice. They are grouped by word and folded in order of their ends, which
    leaves the last edge of the cheapest path to each place; a second fold
    follows these edges back from the end. A character that is no piece gets an
    edge of its bytes. Of paths with one cost, the one whose last piece is
    longest wins.

    Long words are exploded in parts that overlap by a piece, so that no row
    but the word's own holds all of it.
    """
    normal, spelled = pieces.where("not spelled and cost is not null"), pieces.where("spelled")
    byte_ids = F.array(*(F.lit(r["id"]) for r in spelled.orderBy("piece").collect()))
    longest = normal.agg(F.max(F.length("piece"))).first()[0] or 1
    numbered = written(words.select("word").withColumn("key", F.monotonically_increasing_id()))
    marked = numbered.repartition(numbered.rdd.getNumPartitions(), "key").select("key", F.concat(F.lit(MARK), "word").alias("text"))
    part = 64
    parts = marked.select("key", "text", F.explode(F.sequence(F.lit(0), F.length("text") - 1, F.lit(part))).alias("at")).select(
        "key", "at", F.least(F.lit(part), F.length("text") - F.col("at")).alias("places"),
        F.col("text").substr(F.col("at") + 1, F.lit(part + longest - 1)).alias("text"),
    )
    starts = parts.select("key", "at", "text", F.explode(F.sequence(F.lit(1), "places")).alias("start"))
    room = F.least(F.lit(longest), F.length("text") - F.col("start") + 1)
    spans = starts.select("key", "at", "text", "start", F.explode(F.sequence(F.lit(1), room)).alias("size"))
    cut = spans.select("key", (F.col("at") + F.col("start") - 1).alias("start"), "size", F.col("text").substr(F.col("start"), F.col("size")).alias("piece"))
    # An edge of bytes is known by them: the negative of the number they form.
    spelling = F.hex(F.encode("piece", "UTF-8"))
    edges = cut.join(F.broadcast(normal.select("piece", "id", "cost")), "piece", "left").where("id is not null or size = 1").select(
        "key",
        F.struct(
            (F.col("start") + F.col("size")).alias("end"), "start",
            F.coalesce("cost", 25.0 * F.length(spelling) / 2).alias("cost"),
            F.coalesce(F.col("id").cast("long"), -F.conv(spelling, 16, 10).cast("long") - 1).alias("id"),
        ).alias("edge"),
    )
    lattice = edges.groupBy("key").agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    edge_type = "struct<end:int,start:int,cost:double,id:bigint>"
    origin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("start"), F.lit(0.0).alias("cost"), F.lit(0).cast("long").alias("id")).cast(edge_type)
    state = F.struct(F.array().cast(f"array<{edge_type}>").alias("done"), origin.alias("last"))

    def step(state: Column, edge: Column) -> Column:
        """``done`` holds the best edge into each finished place, ``last`` the one into the place at hand."""
        done, last = state["done"], state["last"]
        before = F.when(edge["start"] == last["end"], last["cost"]).otherwise(F.get(done, edge["start"])["cost"])
        here = F.struct(edge["end"].alias("end"), edge["start"].alias("start"), (before + edge["cost"]).alias("cost"), edge["id"].alias("id"))
        return (
            F.when(edge["end"] > last["end"], F.struct(F.concat(done, F.array(last)).alias("done"), here.alias("last")))
            .when(here["cost"] < last["cost"], F.struct(done.alias("done"), here.alias("last"))).otherwise(state)
        )

    def back(path: Column, edge: Column) -> Column:
        taken = F.struct(edge["start"].alias("at"), F.concat(path["ids"], F.array(edge["id"])).alias("ids"))
        return F.when((edge["end"] == path["at"]) & (edge["end"] > 0), taken).otherwise(path)

    best = F.aggregate("edges", state, step, lambda s: F.reverse(F.concat(s["done"], F.array(s["last"]))))
    walk = F.struct(F.get("best", F.lit(0))["end"].alias("at"), F.array().cast("array<bigint>").alias("ids"))
    path = F.aggregate("best", walk, back, lambda p: F.reverse(p["ids"]))

    def spell(number: Column) -> Column:
        digits = F.hex(-number - 1)
        even = F.lpad(digits, (F.length(digits) + 1).bitwiseAND(-2), "0")
        places = F.sequence(F.lit(1), F.length(even), F.lit(2))
        return F.transform(places, lambda i: F.get(byte_ids, F.conv(even.substr(i, F.lit(2)), 16, 10).cast("int")))

    whole = F.flatten(F.transform("path", lambda i: F.when(i < 0, spell(i)).otherwise(F.array(i.cast("int")))))
    ids = F.when(F.exists("path", lambda i: i < 0), whole).otherwise(F.col("path").cast("array<int>"))
    found = lattice.select("key", best.alias("best")).select("key", path.alias("path")).select("key", ids.alias("ids"))
    return found.join(numbered, "key").select("word", "ids")


def _packed(ids: str) -> Column:
    """The ids in a row as big-endian 32-bit integers, which tasks hold in far less memory than arrays."""
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.lpad(F.hex(i), 8, "0")), ""))


def encode_texts(
    docs: DataFrame, pieces: DataFrame, common: int = 50_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, with white space taken as single spaces.

    Each distinct word of the corpus is encoded once. The ids of the
    ``common`` most frequent words are sent to every task; those of the other
    words are joined to the documents that hold them. A null or empty text has
    no ids. Rows that share an id may hold different texts.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def table(seen: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series([w.decode() for w in seen], dtype=object), "n": list(seen.values())})

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update((text or "").encode("utf-8", "replace").split())
            if len(seen) > 500_000:
                yield table(seen)
                seen.clear()
        yield table(seen)

    words = written(rows.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))
    spread = 8 * max(1, rows.rdd.getNumPartitions())
    ids = encode_words(words.repartition(spread), pieces).select("word", _packed("ids").alias("ids"))
    spelled = written(ids.join(words, "word"))
    top = spelled.orderBy(F.desc("n"), "word").limit(common).select("word", "ids").toPandas()
    known = {w.encode(): bytes(ids) for w, ids in zip(top["word"], top["ids"])}
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def uncommon(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rare = [sorted({w for w in (t or "").encode("utf-8", "replace").split() if w not in shared.value}) for t in frame["text"]]
            yield pd.DataFrame({
                "doc_id": np.repeat(frame["doc_id"].to_numpy(), [len(r) for r in rare]),
                "word": pd.Series([w.decode() for r in rare for w in r], dtype=object),
            })

    found = (
        rows.where("doc_id is not null").mapInPandas(uncommon, "doc_id long, word string").join(spelled.drop("n"), "word")
        .groupBy("doc_id").agg(F.collect_list("word").alias("words"), F.collect_list("ids").alias("word_ids"))
    )

    def look_up(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = []
            for text, words, word_ids in zip(frame["text"], frame["words"], frame["word_ids"]):
                own = {} if words is None else {w.encode(): i for w, i in zip(words, word_ids)}
                parts = (shared.value.get(w) or own[w] for w in (text or "").encode("utf-8", "replace").split())
                ids.append(np.frombuffer(b"".join(parts), ">i4").astype(np.int32))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": ids})

    return rows.join(found, "doc_id", "left").mapInPandas(look_up, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of encoded texts: the pieces' bytes in a row, with word marks as spaces."""
    table = [
        r["piece"][3:5] if r["spelled"] else r["piece"].encode().hex() for r in pieces.orderBy("id").collect()
    ]
    shown = F.split(F.lit(" ".join(table)), " ")
    joined = F.decode(F.unhex(F.array_join(F.transform("ids", lambda i: F.get(shown, i)), "")), "UTF-8")
    return encoded.select("doc_id", F.ltrim(F.translate(joined, MARK, " ")).alias("text"))
