"""Token ids of whole texts, looked up word by word.

The vocabularies used here never form a token across white space, so a text's
ids are the ids of its words in a row. Natural text repeats its words, and a
table of the words seen so far is many times faster than encoding each text.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache


class WordIds(dict):
    """Maps a word (UTF-8 bytes) to its ids (little-endian unsigned 32-bit).

    With ``split_stops``, for vocabularies that always part a letter from the
    stop after it, "word," is looked up as "word" and ",". At most ``limit``
    words are remembered, which bounds the memory of a worker; any other word
    is encoded each time it comes.
    """

    def __init__(self, encode, split_stops: bool = False, limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.stops = b".,;:!?" if split_stops else b""

    def __missing__(self, word: bytes) -> bytes:
        if word[-1] in self.stops and word[:-1].decode("utf-8", "replace")[-1:].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        ids = array("I", self.encode(word.decode("utf-8", "replace"))).tobytes()
        if len(self) < self.limit and len(word) <= 64:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text is an empty one."""
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordIds:
    """Ids of a tokenizers file whose vocabulary marks word ends and drops white space.

    A word of Latin letters is one unit for such a vocabulary, so its merges
    are applied straight away; other words take the tokenizer's full path.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    merges = tokenizer.model.tokenize
    shown = _byte_letters()

    def encode(word: str) -> list[int]:
        if word.isalpha() and max(word) < "İ":
            return [t.id for t in merges(word.lower().encode().decode("latin-1").translate(shown))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return WordIds(encode, split_stops=True)


@lru_cache(maxsize=2)
def sentence_pieces(path: str) -> WordIds:
    """Ids of a SentencePiece model, each word taken with the word mark before it."""
    from sentencepiece import SentencePieceProcessor

    return WordIds(SentencePieceProcessor(model_file=path).encode)


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies show for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}
