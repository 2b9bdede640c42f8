"""Near words and their forms against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from matchform.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, letters: int, least: int, factor: int) -> list[tuple]:
    known = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    beside = {w: [v for v in known if near(w, v)] for w in known}
    forms = {}
    for word, found in beside.items():
        best = min(found, key=lambda v: (-known[v], v), default=None)
        forms[word] = best if best and known[best] >= factor * known[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return sorted((w, forms[w], root(w), n, len(beside[w]), known.get(forms[w])) for w, n in known.items())


def vocabulary(kind: str) -> Counter:
    draw = random.Random(kind)
    if kind == "none":
        return Counter()
    if kind == "dense":  # three letters, so that many words are near and runs of equal letters are common
        return Counter({"".join(draw.choices("aàb", k=draw.randint(1, 6))): 6 ** draw.randint(0, 4) for _ in range(250)})
    long = ["x" * n for n in (46, 47, 48, 49, 50, 3_000, 3_001)] + ["x" * 1_500 + "é" + "x" * 1_500, "ab" * 24, "ab" * 23 + "aab", "ba" * 24]
    return Counter({w: 6**i for i, w in enumerate(long)})


@pytest.mark.parametrize("kind", ["none", "dense", "long"])
@pytest.mark.parametrize("letters", [1, 4])
def test_variants_equal_a_comparison_of_all_pairs(spark, kind, letters):
    counts = Counter({w: min(n, 1_500) for w, n in vocabulary(kind).items()})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    got = spelling.variants(spark.createDataFrame(rows, "word string"), letters, 2, 5)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(counts, letters, 2, 5)


def test_words_are_runs_of_letters(spark, odd_docs):
    extra = spark.createDataFrame([(90, "Ähre×ÄRGER naïve's x2y ŒUVRE ÿ_Z")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(extra)
    want = []
    for doc_id, text in docs.collect():
        found = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        want += [(doc_id, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for w in found]
    assert sorted(map(repr, map(tuple, spelling.words(docs).collect()))) == sorted(map(repr, want))
