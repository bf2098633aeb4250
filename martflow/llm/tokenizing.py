"""Token ids of whole texts, with the ids of each word looked up once.

Byte-level vocabularies split a text before every blank that precedes a word, so a text
whose words are set apart by single blanks has the ids of its words, one after the other.
Texts with other white space beside a blank are encoded as they are.
"""

from __future__ import annotations

import base64
from array import array

import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How byte-level BPE vocabularies of this family cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Words remembered in one Python process, about 100 MB.
REMEMBERED = 500_000

_OPEN: dict[int, TextIds] = {}


class TextIds(dict):
    """Maps a word to the ids (four bytes each, little-endian) it has after a blank."""

    def __init__(self, ranks: bytes):
        super().__init__()
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})

    def __missing__(self, word: str) -> bytes:
        if not word or word != word.strip():
            raise KeyError(word)
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.encode(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        special = END_OF_TEXT in text
        ids = self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *words = text.split(" ")
        try:
            return self.encode(first) + b"".join(map(self.__getitem__, words))
        except KeyError:
            return self.encode(text)


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary's rank file (about 1 MB), sent once to every executor."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def text_ids(ranks: Broadcast) -> TextIds:
    """The encoder of this Python process, kept between tasks."""
    key = hash(ranks.value)
    if key not in _OPEN:
        _OPEN.clear()
        _OPEN[key] = TextIds(ranks.value)
    return _OPEN[key]
