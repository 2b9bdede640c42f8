"""Packing: cut every document's tokens into pieces whose lengths are powers of two.

A document of 2,900 tokens becomes pieces of 2048, 512, 256, 64, 16 and 4.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding; a trainer
reads one length at a time and takes as many pieces as fill its batch.

The job has no shuffle: each task tokenizes and cuts its own documents.  The tokenizers
this is made for handle every word (run of non-white-space) by itself, so a task remembers
the ids of the words it has met instead of running the tokenizer over each text again.
"""

from __future__ import annotations

import unicodedata
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchform.llm.text import blocks, keyed_texts

MAX_TOKENS = 2048
END_ID = 1
#: Words whose ids a task remembers; bounds its memory, not what it can read.
REMEMBERED = 400_000

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def byte_names() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters for themselves, the others as the characters from U+0100 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds(dict):
    """Looks up a word's ids (little-endian 32-bit numbers), tokenizing it on first sight."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.names = byte_names()
        self.before: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if 2 * len(self) >= REMEMBERED:  # forget words that the last half of the memory has not met
            self.before = dict(self)
            self.clear()
        ids = self.before.pop(word, None) or self._parts(word) or self._letters(word) or self._whole(word)
        self[word] = ids
        return ids

    def _parts(self, word: bytes) -> bytes | None:
        """The ids of a word and of the marks after it: a letter or digit and an ASCII mark never share a token."""
        head = word.rstrip(_MARKS)
        if not head or len(head) == len(word) or b"|>" in word:  # the tokenizer's own marks end like this
            return None
        last = chr(head[-1]) if head[-1] < 128 else head.decode("utf-8", "replace").lower()[-1]
        if not last.isalpha() and last not in "0123456789":  # also a letter whose lower case ends in an accent
            return None
        return self[head] + self[word[len(head) :]]

    def _letters(self, word: bytes) -> bytes | None:
        """The ids of a word of Latin letters, which need no normalizing but lower case."""
        if word.isalpha():
            low = word.lower()
            return self[low] if low != word else self._model(word.decode())
        text = word.decode("utf-8", "replace")
        low = text.lower()
        if not text.isalpha() or max(low) >= "\u0250" or not unicodedata.is_normalized("NFC", low):
            return None
        return self[low.encode()] if low != text else self._model("".join(map(self.names.__getitem__, word)))

    def _model(self, piece: str) -> bytes:
        return array("I", [x.id for x in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _whole(self, word: bytes) -> bytes:
        return array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()


def binary_lengths(tokens: int, most: int = MAX_TOKENS) -> list[int]:
    """Powers of two up to ``most`` that add up to ``tokens``, longest first."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << b for b in reversed(range(most.bit_length() - 1)) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, most: int = MAX_TOKENS) -> DataFrame:
    """One row per piece: ``doc_id, start, length, doc_tokens, ids, sequence_id, offset``.

    ``tokenizer`` is the path of a vocabulary file that every executor can read; ``most``
    is a power of two.  Each document's ids end with ``END_ID``, so an empty or null text
    is one piece of one token.  ``ids`` holds the piece's ids as little-endian 32-bit
    numbers.  Each piece is a sequence (``offset`` 0); ``length`` is its bucket.
    """

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordIds(tokenizer)  # gone with the task, as other jobs use the same Python worker
        end = np.array([END_ID], "<u4").tobytes()
        for frame in blocks(frames):
            rows = []
            for doc, text in zip(frame["doc_id"].array, frame["text"], strict=True):
                ids = b"".join(map(known.__getitem__, text.split())) + end
                start = 0
                for length in binary_lengths(len(ids) // 4, most):
                    rows.append((doc, start, length, len(ids) // 4, ids[4 * start : 4 * (start + length)]))
                    start += length
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
            yield out.astype({"doc_id": "Int64"})

    pieces = keyed_texts(docs).mapInPandas(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store pieces by length, one folder for each, so that a trainer reads batches of one length."""
    pieces.write.partitionBy("length").parquet(path)
