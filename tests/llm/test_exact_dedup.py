"""Exact copies: against grouping in plain Python, with true and with poor fingerprints."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform.llm import exact_dedup, queries
from matchform.llm.exact_dedup import CHUNK


def grouped(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    ids = defaultdict(list)
    for doc_id, text in rows:
        ids[text or ""].append(doc_id)
    keep = {text: max((x for x in found if x is not None), default=None) for text, found in ids.items()}
    return [(i, keep[t or ""], len(ids[t or ""]), keep[t or ""] == i) for i, t in rows]


def in_order(rows) -> list[str]:
    return sorted(map(repr, map(tuple, rows)))


#: Texts around the edges of chunks, some of which differ in their last or first letter only.
LONG = ["a" * n for n in (CHUNK - 1, CHUNK, CHUNK + 1)] + ["b" + "é" * CHUNK, "c" + "é" * CHUNK, "b" + "é" * CHUNK]


@pytest.mark.parametrize("of", [exact_dedup.fingerprint, lambda text: F.lit(b"same")], ids=["true", "poor"])
def test_groups_equal_those_of_plain_python(odd_docs, spark, of):
    more = [(100 + i, text) for i, text in enumerate(LONG)] + [(None, "only null ids"), (None, "only null ids")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    rows = [tuple(r) for r in docs.collect()]
    assert in_order(exact_dedup.exact_groups(docs, of=of).collect()) == in_order(grouped(rows))


def test_fingerprints_of_parts_add_up():
    of = exact_dedup.fingerprinter()
    text = np.random.default_rng(5).integers(0, 256, 3 * CHUNK + 77, np.uint8).tobytes()

    def value(part: bytes) -> np.ndarray:
        return np.frombuffer(of(part), "<u4").astype(np.int64)

    for cut in (0, 1, 500, CHUNK, 2 * CHUNK + 5, len(text)):
        assert (exact_dedup.joined(value(text[:cut]), value(text[cut:]), len(text) - cut) == value(text)).all()
    number = int.from_bytes(b"\0" * 3 + text[:90])
    digits = [number >> 8 * i & 255 for i in range(93)]
    assert value(text[:90]).tolist() == [sum(d * pow(exact_dedup.BASE, i, int(p)) for i, d in enumerate(digits)) % int(p) for p in exact_dedup.PRIMES]


def test_no_rows_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, "x", "own"), (2, "x", "own")], "doc_id long, text string, kept string")
    assert exact_dedup.exact_groups(docs.limit(0)).count() == 0
    assert in_order(exact_dedup.exact_groups(docs).collect()) == in_order([(1, 2, 2, False), (2, 2, 2, True)])


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_copies_of_the_given_documents(spark, data_root, size):
    folder = str(data_root / size)
    rows = [tuple(r) for r in queries.read(spark, folder, "documents").select("doc_id", "text").collect()]
    digests = [hashlib.sha256((text or "").encode()).hexdigest() for _, text in rows]
    want = [(*row, digest) for row, digest in zip(grouped(rows), digests, strict=True)]
    assert in_order(queries.exact_copies(spark, folder).collect()) == in_order(want)
