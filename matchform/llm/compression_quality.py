"""Quality classifier that only compresses: good text is what a dictionary of good text shortens.

Two zstandard dictionaries are trained, one from text labelled good and one from text
labelled bad.  A document is cut into short blocks; each is compressed once with
either dictionary.  What the good dictionary saves over the bad one, per byte of text,
is turned into a probability by a logistic curve fitted on labelled documents that the
dictionaries have not seen.  Per byte (not per compressed byte), because text that
repeats itself compresses to nothing with any dictionary and should score low.

The fit reads a bounded sample of labelled rows; scoring reads every byte of every text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import filled

#: Labelled rows that a fit uses at most.
SAMPLE_ROWS = 6_000
DICTIONARY_BYTES = 112_640
BLOCK = 1_000
#: Shorter texts count as this long, as a few bytes say little.
LEAST_BYTES = 40


@dataclass(frozen=True)
class Model:
    """Dictionaries for good and bad text, and the curve from saving to probability."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, savings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * savings + self.intercept, -500, 500)))


def dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]


def savings(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for empty texts."""

    def compressor(data: bytes) -> zstandard.ZstdCompressor:
        if not data:
            return zstandard.ZstdCompressor(level=3, write_content_size=False)
        own = zstandard.ZstdCompressionDict(data)
        own.precompute_compress(level=3)
        return zstandard.ZstdCompressor(level=3, dict_data=own, write_content_size=False, write_dict_id=False)

    with_good, with_bad = compressor(good).compress, compressor(bad).compress
    out = np.zeros(len(texts))
    for i, text in enumerate(texts):
        saved = 0
        for at in range(0, len(text), BLOCK):
            block = text[at : at + BLOCK]
            saved += len(with_bad(block)) - len(with_good(block))
        out[i] = saved / max(len(text), LEAST_BYTES)
    return out


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the likeliest logistic curve, with a weak pull to 0."""
    rows = np.column_stack([x * 10, np.ones(len(x))])
    at, pull = np.zeros(2), np.diag([0.01, 0.01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        slope = rows.T @ (y - p) - pull @ at
        at = at + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull, slope)
        at = np.clip(at, -200, 200)
    return at[0] * 10, at[1]


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    The sample is the labelled rows whose hashed ids come first, with their whole texts (the first in
    byte order where documents repeat an id).  Two thirds make the dictionaries, the others the curve.
    Without rows of both kinds every document scores the share of good rows (a half without any).
    """
    order = F.xxhash64("doc_id", F.lit(7))
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(order, "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    found = sorted(texts.select("doc_id", "quality", F.col("text").cast("binary").alias("text")).collect(), key=lambda r: r.doc_id)
    good = np.array([r.quality for r in found])
    text = filled(r.text for r in found)
    teach = np.array([zlib.crc32(t) % 3 > 0 for t in text], bool)  # copies of a text stay on one side
    sides = [dictionary([t for t, g, d in zip(text, good, teach, strict=True) if g == kind and d and t]) for kind in (1, 0)]
    if not all(sides):
        share = np.clip(good.mean() if len(good) else 0.5, 0.001, 0.999)
        return Model(b"", b"", 0.0, float(np.log(share / (1 - share))))
    rest = [t for t, d in zip(text, teach, strict=True) if not d]
    return Model(*sides, *map(float, logistic(savings(rest, *sides), good[~teach])))


def classify(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts save nothing and get the score of that.
    """

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            yield pd.Series(model.score(savings(filled(texts), model.good, model.bad)))

    scored = docs.select("doc_id", score(F.col("text").cast("binary")).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
