"""Words, hashes and word windows of whole texts, for functions that run inside tasks.

Texts arrive as UTF-8 bytes (Spark's ``binary``), so a word is a run of bytes and
nothing is decoded.  A task joins a quarter of a megabyte of texts, whose arrays stay small beside it, and finds and hashes all
their words with array operations.  A hash is a 64-bit number that depends on the
word alone: it is the same in every task, executor and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a task works on in one go (a single longer text still goes through whole).
BLOCK_BYTES = 1 << 18

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 256


def kinds(*groups: bytes) -> np.ndarray:
    """A table byte -> kind: bytes of the first group are kind 1, and so on; all others separate words."""
    table = np.zeros(256, np.uint8)
    for i, group in enumerate(groups, 1):
        table[list(group)] = i
    return table


SPACE = b" \t\n\v\f\r"
#: Words end at ASCII white space only.
SPACED = kinds(bytes(set(range(256)) - set(SPACE)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """All words of some texts, in order.

    ``doc`` is the number of a word's text, ``start`` and ``length`` say which bytes of
    ``data`` it is, ``hash`` identifies it.  Text ``i`` begins at byte ``begin[i]`` of
    ``data``; its words are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes], table: np.ndarray = SPACED, lower: bool = False):
        self.data = b"\n".join(texts) + b"\n" * 8
        if lower:
            self.data = self.data.lower()
        self.begin = np.cumsum([0] + [len(x) + 1 for x in texts])
        kind = table[np.frombuffer(self.data, np.uint8)]
        edges = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1, [len(kind)]])
        own = kind[edges[:-1]] > 0
        self.start, self.length = edges[:-1][own], np.diff(edges)[own]
        self.first = np.searchsorted(self.start, self.begin)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.hash = self._hashes()

    def _eights(self) -> np.ndarray:
        """The eight bytes from every byte on, as one number."""
        return np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words longer than ``size`` bytes (at most 7), and a hash of so many first bytes."""
        longer = np.flatnonzero(self.length > size)
        head = self._eights()[self.start[longer]] & np.uint64((1 << 8 * size) - 1)
        return longer, mixed(head * _STEP + np.uint64(size))

    def _hashes(self) -> np.ndarray:
        eights = self._eights()
        hashes = mixed(self.length.astype(np.uint64) * _STEP)
        todo = np.flatnonzero(self.length <= _LONG_WORD)
        at, left = self.start[todo], self.length[todo]
        while len(todo):
            unused = np.uint64(8) * (8 - np.minimum(left, 8)).astype(np.uint64)
            part = (eights[at] << unused) >> unused
            hashes[todo] = mixed((hashes[todo] ^ part) * _STEP)
            more = left > 8
            todo, at, left = todo[more], at[more] + 8, left[more] - 8
        for i in np.flatnonzero(self.length > _LONG_WORD):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i] : self.start[i] + self.length[i]])
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Every run of ``width`` consecutive words of one text: its first word's number and its hash."""
        count = len(self.hash) - width + 1
        if count <= 0:
            return np.zeros(0, np.int64), self.hash[:0]
        total = self.hash[:count].copy()
        for i in range(1, width):
            total = total * _STEP + self.hash[i : i + count]
        inside = np.flatnonzero(self.doc[:count] == self.doc[width - 1 :])
        return inside, mixed(total[inside])

    def per_text(self, values: np.ndarray, doc: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``values`` by text (``doc``: the text of each value; by default one value a word)."""
        return np.bincount(self.doc if doc is None else doc, values, len(self.begin) - 1)


def covered(starts: np.ndarray, widths: np.ndarray | int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a run that begins at one of ``starts``."""
    steps = np.bincount(starts, minlength=length + 1) - np.bincount(starts + widths, minlength=length + 1)
    return np.cumsum(steps)[:length] > 0


def filled(texts: Iterable[bytes | None]) -> list[bytes]:
    """The texts, with empty ones for nulls."""
    return [b"" if x is None else bytes(x) for x in texts]


def blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows (column ``text``, as bytes), in frames of about ``BLOCK_BYTES``; null texts become empty."""
    for frame in frames:
        if len(frame):
            texts = filled(frame["text"])
            frame = frame.assign(text=pd.Series(texts, index=frame.index, dtype=object))
            part = np.cumsum([len(x) for x in texts]) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(frame)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                yield frame.iloc[a:b]


def as_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, under its own name."""
    return F.col(name).cast("binary").alias(name)


def keyed_texts(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id``, ``more`` and the text as bytes; other columns of ``docs`` are not read."""
    return docs.select("doc_id", *more, as_bytes())
