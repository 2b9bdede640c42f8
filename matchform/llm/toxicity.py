"""Toxicity: how severe a text is, by ordinal regression on the words in it.

The model is a cumulative-link regression: for every grade k from 1 on,
P(grade >= k) = logistic(w . x - t_k), where x marks the hashed words and word stems of the
text, the weights w are shared by all grades and only the thresholds t_1 <= t_2 <= ... differ.  The
expected severity is the sum of these probabilities.  Only words that toxic texts
clearly have more often take part, so long harmless texts don't add up.

The fit reads a bounded sample of labelled rows; scoring reads every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import Words, blocks, keyed_texts, kinds
from matchform.plans.workspace import checkpoint_root

#: Labelled rows that a fit uses at most.
SAMPLE_ROWS = 12_000
#: A longer word also counts by its first bytes, so that inflected forms share their evidence.
STEM_BYTES = 6
#: Words and stems found in fewer sampled texts get no weight, nor do those whose number of toxic texts is not
#: by so many standard deviations above what chance gives; else the noise of long harmless texts adds up.
LEAST_TEXTS = 3
LEAST_EVIDENCE = 4.0
GRADES = 3  # clean, toxic, severely toxic

#: Words are runs of ASCII letters, digits and characters beyond ASCII.
LETTERS = kinds(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


@dataclass(frozen=True)
class Model:
    """The hashes that have a weight, in order, their weights, and the threshold of every grade above 0."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def totals(self, doc: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
        """Sum of the weights in each text, given the text number and hash of all its words."""
        if not len(self.hashes):
            return np.zeros(texts)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        once = np.unique(doc[found] * len(self.hashes) + at[found])
        return np.bincount(once // len(self.hashes), self.weights[once % len(self.hashes)], texts)

    def severity(self, totals: np.ndarray) -> np.ndarray:
        """Expected grade of texts with these sums."""
        return logistic(totals[:, None] - self.thresholds).sum(axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word, and then of every word stem, of some texts."""
    words = Words(texts, LETTERS, lower=True)
    longer, stems = words.stems(STEM_BYTES)
    return np.concatenate([words.doc, words.doc[longer]]), np.concatenate([words.hash, stems])


def regress(doc: np.ndarray, hashes: np.ndarray, grade: np.ndarray, grades: int = GRADES, penalty: float = 0.0001, steps: int = 400) -> Model:
    """Fit weights and thresholds to graded texts; ``doc`` and ``hashes`` name each word of a text once.

    Adaptive gradient steps on the mean loss over texts and thresholds; after each one
    the weights shrink by the penalty, those that reach 0 stay there.
    """
    used, column, texts = np.unique(hashes, return_inverse=True, return_counts=True)
    share = (grade > 0).mean() if len(grade) else 0.0
    excess = np.bincount(column, grade[doc] > 0, len(used)) - texts * share
    common = (texts >= LEAST_TEXTS) & (excess > LEAST_EVIDENCE * np.sqrt(texts * share * (1 - share)))
    doc, column, used = doc[common[column]], (np.cumsum(common) - 1)[column[common[column]]], used[common]
    reached = (grade[:, None] >= np.arange(1, grades)).astype(float)
    weights, thresholds = np.zeros(len(used)), np.arange(1.0, grades)
    pace_w, pace_t = np.full(len(used), 1e-8), np.full(grades - 1, 1e-8)
    for _ in range(steps if len(grade) else 0):
        total = np.bincount(doc, weights[column], len(grade))
        miss = logistic(total[:, None] - thresholds) - reached
        slope = np.bincount(column, miss.sum(axis=1)[doc], len(used)) / len(grade)
        pace_w += slope**2
        rate = 1 / np.sqrt(pace_w)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        slope = -miss.mean(axis=0)
        pace_t += slope**2
        thresholds = np.maximum.accumulate(thresholds - 0.5 / np.sqrt(pace_t) * slope)
    told = weights != 0
    return Model(used[told], weights[told], thresholds)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``rows`` documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    The labels only say yes or no.  A first regression on that tells how much of what
    marks toxic text each toxic document holds; the upper half of them is graded as
    severe, and the final regression learns all grades.  Words without evidence are dropped before the
    sample reaches the driver.
    """
    chosen = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(rows)

    def mark(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in blocks(frames):
            own = [np.unique(word_hashes([text])[1]).view(np.int64) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "words": pd.Series(own, index=frame.index, dtype=object)})

    checkpoint_root(docs.sparkSession)
    texts = keyed_texts(docs).join(F.broadcast(chosen), "doc_id")
    marked = texts.mapInPandas(mark, "doc_id long, toxic int, words array<long>").checkpoint()
    count, toxic = marked.agg(F.count("*"), F.sum("toxic")).first()
    share = (toxic or 0) / max(count, 1)
    by_word = marked.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("texts"), F.sum("toxic").alias("bad"))
    excess = F.col("bad") - F.col("texts") * share
    telling = by_word.where((F.col("texts") >= LEAST_TEXTS) & (excess > LEAST_EVIDENCE * F.sqrt(F.col("texts") * share * (1 - share))))
    known = np.array([r.word for r in telling.select("word").collect()], np.int64)

    @F.pandas_udf("array<long>")
    def keep(words: pd.Series) -> pd.Series:
        return words.map(lambda own: np.intersect1d(own, known))

    found = marked.select("doc_id", "toxic", keep("words").alias("words")).toPandas().sort_values("doc_id", ignore_index=True)
    doc = np.repeat(np.arange(len(found)), found["words"].map(len).astype(int))
    hashes = np.concatenate([np.zeros(0, np.int64), *(np.asarray(own, np.int64) for own in found["words"])]).view(np.uint64)
    grade = found["toxic"].to_numpy(np.int64)
    if grade.any():
        total = regress(doc, hashes, grade, grades=2).totals(doc, hashes, len(grade))
        grade = grade + (grade > 0) * (total > np.median(total[grade > 0]))
    return regress(doc, hashes, grade)


def toxicity(docs: DataFrame, model: Model, toxic_from: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``severity`` (0 to 2), ``grade`` (rounded) and ``toxic``.

    Null and empty texts have no words and so the lowest severity.
    """

    @F.pandas_udf("double")
    def severity(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            totals = [np.zeros(0)]
            for frame in blocks([pd.DataFrame({"text": texts})]):
                totals.append(model.totals(*word_hashes(list(frame["text"])), len(frame)))
            yield pd.Series(model.severity(np.concatenate(totals)))

    scored = docs.select("doc_id", severity(F.col("text").cast("binary")).alias("severity"))
    return scored.select("doc_id", "severity", F.round("severity").cast("int").alias("grade"), (F.col("severity") >= toxic_from).alias("toxic"))
