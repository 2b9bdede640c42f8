"""Exact copies of whole texts, found by fingerprints that add up and proved byte by byte.

A fingerprint is the value of a text's bytes as a polynomial, modulo four primes (120 bits).
Chunks are hashed independently of each other, as one matrix product, and their hashes are put
together by shifting each by the length of what follows, so a huge text needs no more
arithmetic at once than a chunk and gets the same fingerprint however it is cut.

Equal fingerprints are only a proposal.  All texts of a proposed group are compared chunk by
chunk: the smallest and the largest content at every place must be the same.  Spark takes both within
each task first, so a group of any size sends one chunk per task and place, and the chunks of a
huge text are compared in many tasks.  Should texts differ under one fingerprint, they are grouped by
the texts themselves.

Null texts count as empty, and all empty texts are copies.  Rows that repeat a ``doc_id`` and its text
count as copies and get the same verdict.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import filled
from matchform.plans.workspace import checkpoint_root

#: Bytes of a chunk.  Sums over one stay below 2^53, so a product of doubles gives them exactly.
CHUNK = 1 << 15
#: Primes below 2^30 whose halves are prime too, so that powers of the base repeat late.
PRIMES = np.array([1073740439, 1073740127, 1073739179, 1073739167])
BASE = 65_537
#: Texts with the same values here are proposed as equal.
KEY = ["_size", "_print"]


def _power(exponent: int) -> np.ndarray:
    """``BASE ** exponent`` modulo each prime."""
    return np.array([pow(BASE, exponent, int(p)) for p in PRIMES])


def _powers() -> np.ndarray:
    """The weight of each byte of a chunk, by prime: its last byte counts once."""
    out = np.ones((CHUNK, len(PRIMES)), np.int64)
    for i in range(CHUNK - 2, -1, -1):
        out[i] = out[i + 1] * BASE % PRIMES
    return out.astype(np.float64)


def joined(first: np.ndarray, second: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of two stretches in a row, from theirs and the second one's length."""
    return (first * _power(length) + second) % PRIMES


def fingerprinter() -> Callable[[bytes], bytes]:
    """A function from a text's bytes to its fingerprint."""
    weights, whole = _powers(), _power(CHUNK)

    def hashed(chunks: np.ndarray) -> np.ndarray:
        return (chunks.astype(np.float64) @ weights[CHUNK - chunks.shape[-1] :]).astype(np.int64) % PRIMES

    def fingerprint(text: bytes) -> bytes:
        data = np.frombuffer(text, np.uint8)
        full = len(data) // CHUNK
        value = np.zeros(len(PRIMES), np.int64)
        for at in range(0, full, 64):  # 2 MiB of text at a time
            for chunk in hashed(data[at * CHUNK : min(at + 64, full) * CHUNK].reshape(-1, CHUNK)):
                value = (value * whole + chunk) % PRIMES
        rest = data[full * CHUNK :]
        if full == 0:
            value = hashed(rest)
        elif len(rest):
            value = joined(value, hashed(rest), len(rest))
        return value.astype("<u4").tobytes()

    return fingerprint


def fingerprint(text: Column) -> Column:
    """The fingerprint of a column of bytes (null: as of empty ones)."""

    @F.pandas_udf("binary")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = fingerprinter()
        for texts in batches:
            yield pd.Series([of(x) for x in filled(texts)], dtype=object)

    return prints(text)


def _differing(texts: DataFrame, shared: DataFrame) -> DataFrame:
    """Those keys in ``shared`` under which ``texts`` has more than one text."""
    inside = texts.join(shared.select(KEY), KEY, "left_semi")
    places = F.sequence(F.lit(0), F.greatest(F.col("_size") - 1, F.lit(0)), F.lit(CHUNK))
    chunks = inside.select(*KEY, "_text", F.explode(places).alias("_at"))
    # one key made of all columns, so that a large group is dealt anew by place after the join
    place = F.struct(*KEY, "_at").alias("place")
    chunk = F.substring("_text", F.col("_at") + 1, F.lit(CHUNK)).alias("chunk")
    ends = chunks.select(place, chunk).groupBy("place").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
    return ends.where("a <> b").select("place.*").select(KEY).distinct()


def exact_groups(docs: DataFrame, *more: str | Column, of: Callable[[Column], Column] = fingerprint) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``more`` of its columns, and its group of equal texts.

    ``keep_id`` is the largest ``doc_id`` of the group (null if it has none), ``group_size`` its number of
    rows, and ``kept`` tells whether the row is the one that stays.  ``of`` makes the fingerprints; the
    result doesn't depend on it.
    """
    checkpoint_root(docs.sparkSession)
    named = docs.select(*more).columns
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", *more, text.alias("_text"), F.octet_length(text).alias("_size"))
    printed = sized.withColumn("_print", of(F.col("_text")))
    rows = printed.drop("_text").checkpoint()
    group = [F.count(F.lit(1)).alias("_rows"), F.max("doc_id").alias("_last")]
    shared = rows.groupBy(KEY).agg(*group).where("_rows > 1").checkpoint()
    differing = _differing(printed.select("_text", *KEY), shared).checkpoint()
    found = rows.join(shared, KEY, "left")
    if not differing.isEmpty():
        apart = printed.join(differing, KEY, "left_semi")
        by_text = apart.join(apart.groupBy("_text").agg(*group), "_text")
        found = found.join(differing, KEY, "left_anti").select("doc_id", *named, "_rows", "_last").union(by_text.select("doc_id", *named, "_rows", "_last"))
    keep = F.when(F.col("_rows") > 1, F.col("_last")).otherwise(F.col("doc_id"))
    return found.select("doc_id", *named, keep.alias("keep_id"), F.coalesce("_rows", F.lit(1)).alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"))
