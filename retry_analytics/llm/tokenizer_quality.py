"""Quality rules: repetition and length limits, then how well a public vocabulary fits a text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retry_analytics.llm.frames import stored, written
from retry_analytics.llm.word_ids import sentence_pieces, vocabulary_path
from retry_analytics.llm.word_spans import covered, span_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
FIT = ["chars_per_token", "byte_share", "token_entropy"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The ids of the pieces <0x00> to <0xFF>, which spell out what the vocabulary lacks.
BYTE_IDS = (3, 258)
#: Peers that are all alike leave this much room.
LEAST_DEVIATION = 0.01


def text_measures(text: str | None, pieces) -> tuple:
    """Counts of words, their characters, symbols, repeated lines and repeated words; then the vocabulary's fit."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    _, which, often = np.unique(span_hashes(word_hashes(words), 3), return_inverse=True, return_counts=True)
    repeated = int(covered(np.flatnonzero(often[which] > 1), 3, n).sum()) if n else 0
    counts = (n, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated)
    ids = np.frombuffer(pieces.of(text), "<u4")
    if not len(ids):
        return *counts, None, None, None
    share = np.bincount(ids)
    spelled = share[BYTE_IDS[0] : BYTE_IDS[1] + 1].sum() / len(ids)
    share = share[share > 0] / len(ids)
    entropy = float(-(share * np.log2(share)).sum() / np.log2(max(2, len(ids))))
    return *counts, chars / len(ids), float(spelled), entropy


def _bands(sound: DataFrame, peers: list[str]) -> DataFrame:
    """Number, medians and median deviations of each group of ``peers``.

    Equal values are counted before they meet, so a group that holds most texts
    is no larger than the values it has at four decimals.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("measure"), F.round(c, 4).alias("value")) for c in FIT)))
    values = written(sound.select(*peers, cells.alias("c")).groupBy(*peers, "c.measure", "c.value").agg(F.count("*").alias("n")))
    middle = values.groupBy(*peers, "measure").agg(F.percentile("value", F.lit(0.5), F.col("n")).alias("mid"))
    gap = F.round(F.abs(F.col("value") - F.col("mid")), 4)
    spread = values.join(middle, [*peers, "measure"]).groupBy(*peers, "measure").agg(
        F.sum("n").alias("peers"), F.first("mid").alias("mid"), F.percentile(gap, F.lit(0.5), F.col("n")).alias("dev")
    )
    each = [F.max(F.when(F.col("measure") == c, F.col(kind))).alias(f"{kind}_{c}") for c in FIT for kind in ("mid", "dev")]
    return spread.groupBy(peers).agg(F.max("peers").alias("peers"), *each)


def quality_rules(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_pct: int = 50,
    width: float = 6.0,
    min_peers: int = 30,
    vocabulary: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Measure every whole text and say whether to keep it.

    Returns ``doc_id``, the five counts, ``base_failed``, the measures of the
    vocabulary's fit (characters per token, share of tokens that spell out
    single bytes, entropy of the tokens as a share of its greatest value) and
    ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or when
    more than ``max_repeat_pct`` percent of them lie in three-word runs found
    more than once. Any other text is judged against its peers, the texts of
    the same language and size (powers of two of its word count) that pass the
    base rules: each measure must lie within ``width`` median deviations of
    the peers' median. With fewer than ``min_peers`` there is no band to judge
    by, and the text is kept. Medians are exact to four decimals, so any order
    of the rows gives the same verdicts, and few values are counted. Texts without a language are one another's peers.

    A null text has no words. A repeated row is returned as often as it comes.
    """
    path = vocabulary or vocabulary_path("piece_bpe_32k.model")

    def measure(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sentence_pieces(path)
        for frame in frames:
            rows = [text_measures(text, pieces) for text in frame["text"]]
            yield pd.concat([frame[["doc_id", "lang"]], pd.DataFrame(rows, columns=COUNTS + FIT)], axis=1)

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
        F.col(text_col).alias("text"),
    )
    schema = "doc_id long, lang string, " + ", ".join(
        [f"{c} long" for c in COUNTS] + [f"{c} double" for c in FIT]
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words"))
    size = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).alias("size")
    measured = stored(texts.mapInPandas(measure, schema).select("*", size, failed.alias("base_failed")))
    bands = written(_bands(measured.where("not base_failed"), ["lang", "size"]))
    fits = F.lit(True)
    for c in FIT:
        fits &= F.abs(F.col(c) - F.col(f"mid_{c}")) <= width * F.greatest(F.col(f"dev_{c}"), F.lit(LEAST_DEVIATION))
    judged = F.when(F.col("peers") >= min_peers, fits)
    return measured.join(bands, ["lang", "size"], "left").select(
        "doc_id", *COUNTS, "base_failed", *FIT, (~F.col("base_failed") & F.coalesce(judged, F.lit(True))).alias("kept")
    )
