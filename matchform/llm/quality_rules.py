"""Quality rules: drop documents that are short, repetitive or unlike trusted text.

Every document gets plain counts (words, symbols, repeated lines and passages) and a
likelihood ratio: how much likelier its hashed word pieces and pairs of pieces are
under a multinomial of trusted text than under one of the whole corpus, per n-gram so
that long and short texts compare.  A document is kept when it passes the base
rules and its ratio reaches a fixed threshold: nothing is sampled, so the same
document always gets the same verdict.

The counts cover all documents, each distinct text once: a text is no less trustworthy
for having many copies.  Copies are dropped within each task before the texts are
shuffled; then each task adds up its own texts and hands on one row per bucket, so the
model stays small however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import SPACE, Words, blocks, covered, filled, keyed_texts, kinds, mixed
from matchform.operators.lookups import small_side

BUCKETS = 1 << 14
#: Least mean log-likelihood ratio of a kept document, per n-gram.
THRESHOLD = -0.15
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_WORD_BYTES = bytes(b for b in range(256) if chr(b).isalnum() and b < 128 or b >= 128 or b == ord("_"))
#: Pieces are runs of word characters and runs of other visible characters.
PIECES = kinds(_WORD_BYTES, bytes(set(range(256)) - set(_WORD_BYTES) - set(SPACE)))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def hashed_ngrams(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every single piece and every pair of neighbouring pieces."""
    pieces = Words(texts, PIECES)
    first, pairs = pieces.windows(2)
    hashes = np.concatenate([mixed(pieces.hash), pairs])
    return np.concatenate([pieces.doc, pieces.doc[first]]), (hashes % np.uint64(buckets)).astype(np.int64)


def fit_ratio(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Log-likelihood ratio of every bucket: trusted documents against all documents.

    ``trusted`` holds the ``doc_id`` of the trusted ones.  Copies of a text count once, as
    trusted if any of them is.  Both multinomials get one extra count per bucket.  Without
    any trusted n-gram there is nothing to compare with, and all ratios are 0.
    """
    ids = small_side(trusted.where("doc_id is not null").select("doc_id").distinct(), 1_000_000)
    flagged = keyed_texts(docs).join(ids.withColumn("trusted", F.lit(True)), "doc_id", "left")
    distinct = flagged.groupBy("text").agg(F.max("trusted").alias("trusted"))

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, buckets), np.int64)
        for frame in blocks(frames):
            doc, bucket = hashed_ngrams(list(frame["text"]), buckets)
            total[0] += np.bincount(bucket, minlength=buckets)
            total[1] += np.bincount(bucket[frame["trusted"].notna().to_numpy()[doc]], minlength=buckets)
        seen = np.flatnonzero(total[0])
        yield pd.DataFrame({"bucket": seen, "corpus": total[0][seen], "trusted": total[1][seen]})

    parts = distinct.mapInPandas(count, "bucket long, corpus long, trusted long")
    rows = parts.groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect()
    counts = np.ones((2, buckets))
    for bucket, corpus, good in rows:
        counts[:, bucket] += corpus, good
    if counts[1].sum() == buckets:
        return np.zeros(buckets)
    shares = np.log(counts / counts.sum(axis=1, keepdims=True))
    return shares[1] - shares[0]


def base_counts(texts: list[bytes]) -> pd.DataFrame:
    """The counts of ``COUNTS`` for every text; an empty text has zeros."""
    words = Words(texts)
    first, hashes = words.windows(REPEAT_WINDOW)
    keys = hashes ^ mixed(words.doc[first].astype(np.uint64))  # a window repeats only within its text
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.union1d(order[1:][same], order[:-1][same])
    repeated = covered(first[again], REPEAT_WINDOW, len(words.doc))
    rows = []
    for text in texts:
        lines = [x for x in text.split(b"\n") if x.strip()] if b"\n" in text else []
        rows.append((
            len(text.translate(None, _FOLLOWING + SPACE)),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
        ))
    out = pd.DataFrame(rows, columns=["word_chars", "n_symbols", "n_dup_lines"], dtype="int64")
    return out.assign(n_words=np.diff(words.first), n_repeat_words=words.per_text(repeated).astype("int64"))


def judge(docs: DataFrame, ratio: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with a struct column ``verdict``: the counts, ``base_failed``, ``ratio`` and ``kept``.

    A null or empty text has no words, so it fails the base rules.  Repeated rows each
    get the same verdict; a column already called ``verdict`` is replaced.
    """

    fields = ", ".join(f"{x} long" for x in COUNTS) + ", base_failed boolean, ratio double, kept boolean"

    @F.pandas_udf(fields)
    def verdict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            done = [pd.DataFrame(columns=COUNTS, dtype="int64").assign(ratio=0.0)]
            for frame in blocks([pd.DataFrame({"text": filled(texts)}, dtype=object)]):
                block = list(frame["text"])
                doc, bucket = hashed_ngrams(block, len(ratio))
                total = np.bincount(doc, ratio[bucket], len(block))
                done.append(base_counts(block).assign(ratio=total / np.maximum(np.bincount(doc, minlength=len(block)), 1)))
            out = pd.concat(done[1:] or done, ignore_index=True)
            failed = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEATED_PERCENT * out.n_words)
            yield out.assign(base_failed=failed, kept=~failed & (out.ratio >= threshold))[[*COUNTS, "base_failed", "ratio", "kept"]]

    return docs.withColumn("verdict", verdict(F.col("text").cast("binary")))


def quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its counts, ``base_failed``, ``ratio`` and ``kept``."""
    return judge(docs.select("doc_id", "text"), fit_ratio(docs, trusted)).select("doc_id", "verdict.*")


def passing(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that are kept, with the columns they came with."""
    judged = judge(docs.select(F.struct("*").alias("doc"), "text"), fit_ratio(docs, trusted))
    return judged.where("verdict.kept").select("doc.*")
