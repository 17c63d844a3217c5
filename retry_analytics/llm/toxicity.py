"""Toxicity scores from boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.frames import stored

#: Common English insults.
INSULTS = (
    "idiot idiots moron morons stupid dumb fool loser losers pathetic worthless scum trash garbage disgusting "
    "clown jerk creep coward liar pig rat freak ugly imbecile cretin dimwit halfwit braindead"
).split()
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself ur u du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti tus usted".split()
LETTERS = re.compile(r"[^\W\d_]+")
#: Signs and digits written in place of letters.
DISGUISED = str.maketrans("013457@$!", "oleastasi")
STEMS = (4, 5, 6)
INSULT, LEARNED, ADDRESS, DISGUISE, SHOUT, STRETCH = (1 << i for i in range(6))
FEATURES = (
    "insult_density learned_density any_insult any_learned near_address address_density disguise_density "
    "shout_share stretch_density capital_share sign_share exclamation_share digit_share log_words"
).split()


def terms(word: str) -> list[str]:
    """The word itself and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) >= n)]


class WordMarks(dict):
    """Which of the lexicons and patterns a word (UTF-8 bytes) meets, as bits."""

    def __init__(self, learned: Iterable[str], limit: int = 400_000):
        super().__init__()
        self.learned, self.limit = frozenset(learned), limit

    def __missing__(self, word: bytes) -> int:
        text = word.decode("utf-8", "replace")
        marks = SHOUT if len(text) > 2 and text.isupper() else 0
        low = text.lower()
        for part in LETTERS.findall(low):
            marks |= INSULT * (part in INSULTS) | ADDRESS * (part in SECOND_PERSON)
            marks |= LEARNED * (not self.learned.isdisjoint(terms(part)))
        core = low.strip(".,;:!?\"'()")
        if core and not core.isalpha():
            plain = "".join(LETTERS.findall(core.translate(DISGUISED)))
            if plain in INSULTS and not marks & INSULT:
                marks |= INSULT | DISGUISE
        if re.search(r"([^\W\d_])\1\1", low):
            marks |= STRETCH
        if len(self) < self.limit and len(word) <= 64:
            self[word] = marks
        return marks


def text_features(text: str | None, marks: WordMarks) -> list[float]:
    """The features of ``FEATURES`` over a whole text; a text without words has only zeros."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    bits = np.fromiter(map(marks.__getitem__, words), np.uint8, n)
    share = {m: np.count_nonzero(bits & m) / n for m in (INSULT, LEARNED, ADDRESS, DISGUISE, SHOUT, STRETCH)}
    hits, address = np.flatnonzero(bits & (INSULT | LEARNED)), np.flatnonzero(bits & ADDRESS)
    near = 0.0
    if len(hits) and len(address):
        at = np.searchsorted(address, hits)
        gap = np.minimum(
            np.abs(address[np.minimum(at, len(address) - 1)] - hits), np.abs(address[np.maximum(at - 1, 0)] - hits)
        )
        near = float((1 / (1 + gap)).max())
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals, small, digits = chars[65:91].sum(), chars[97:123].sum(), chars[48:58].sum()
    signs = chars[33:48].sum() + chars[58:65].sum() + chars[91:97].sum() + chars[123:127].sum()
    return [
        share[INSULT], share[LEARNED], float(share[INSULT] > 0), float(share[LEARNED] > 0), near, share[ADDRESS],
        share[DISGUISE], share[SHOUT], share[STRETCH], capitals / max(1, capitals + small), signs / len(raw),
        chars[33] / len(raw), digits / len(raw), float(np.log(n)),
    ]


def learn_terms(labelled: DataFrame, min_docs: int = 5, min_lift: float = 20.0, most: int = 5_000) -> list[str]:
    """Words and word beginnings found far more often in toxic texts than in others.

    ``labelled`` has ``text`` and ``toxic``. A term needs ``min_docs`` toxic
    texts and a smoothed share of them ``min_lift`` times that of other texts.
    """

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(frame["text"], frame["toxic"]):
                found[int(toxic)].update({t for w in set(LETTERS.findall((text or "").lower())) for t in terms(w)})
            yield pd.DataFrame([(t, n, found[0][t]) for t, n in found[1].items()], columns=["term", "toxic", "other"])
            rest = [(t, 0, n) for t, n in found[0].items() if t not in found[1]]
            yield pd.DataFrame(rest, columns=["term", "toxic", "other"])

    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    lift = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1) / ((F.col("other") + 0.5) / (sizes.get(0, 0) + 1))
    counted = labelled.mapInPandas(count, "term string, toxic long, other long").groupBy("term")
    chosen = (
        counted.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(F.col("toxic") >= min_docs)
        .withColumn("lift", lift).where(F.col("lift") >= min_lift).orderBy(F.desc("lift"), "term").limit(most)
    )
    return [r["term"] for r in chosen.select("term").collect()]


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    trees: int = 20,
    depth: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text for toxicity with a model learnt from ``labels``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with neither are
    skipped). Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.5). Documents whose id has a CRC-32
    divisible by 5 are held out: nothing is learnt from their labels.

    The model is fitted on at most ``max_training_rows`` labelled documents,
    taken by the hash of their id. Half of them teach which words are toxic,
    then other rows fit the trees and the rest the calibration, so that no
    step is judged on rows it has learnt from. The features are the only input
    of a score. If the labels hold a single class, every score is that class;
    without labels it is 0. A null or empty text gets the score of its zeros.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    turn = F.xxhash64(F.lit("toxicity"), "doc_id")
    sample = stored(
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic in (0, 1) and doc_id is not null")
        .where(~held_out).dropDuplicates(["doc_id"]).orderBy(turn, "doc_id").limit(max_training_rows)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)).cast("int"))
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    readers = texts.join(F.broadcast(sample.where("part < 5")), "doc_id").select("text", "toxic")
    learned = learn_terms(readers)

    def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = WordMarks(learned)
        for frame in frames:
            rows = [text_features(text, marks) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "features": rows})

    measured = stored(texts.mapInPandas(measure, "doc_id long, features array<double>"))
    result = measured.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), array_to_vector("features").alias("features"))
    known = stored(
        measured.join(F.broadcast(sample.where("part >= 5")), "doc_id")
        .select(array_to_vector("features").alias("features"), F.col("toxic").cast("double").alias("label"), "part")
    )
    classes = {(r["tree"], r["label"]) for r in known.select((F.col("part") < 8).alias("tree"), "label").distinct().collect()}
    if len(classes) < 4:
        only = max((label for _, label in classes), default=0.0)
        score = F.lit(only)
    else:
        model = GBTClassifier(maxIter=trees, maxDepth=depth, minInstancesPerNode=5, seed=7).fit(known.where("part < 8"))
        chance = vector_to_array("probability")[1]
        judged = model.transform(known.where("part >= 8")).select("label", chance.alias("raw"))
        steps = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(judged)
        result = steps.transform(model.transform(result).withColumn("raw", chance))
        score = F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))
    return result.select("doc_id", "held_out", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
