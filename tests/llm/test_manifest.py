"""The manifest against one built leaf by leaf in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from matchform.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each given hash those beside its path."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        runs = [hashes[i : i + 8] for i in range(0, len(hashes), 8)]
        for path, i in zip(paths, at, strict=True):
            run = runs[i // 8]
            path.append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
        hashes, at = [digest(*run) for run in runs], [i // 8 for i in at]
    return hashes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    """``doc_id, leaf, subroot, root, path`` of rows ``(doc_id, source, lang, n_chars, text)``."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0], leaf(*row)))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    subroots, out = [], []
    for name in names:
        seen, order = defaultdict(int), []
        for i, own in sorted(groups[name], key=lambda x: (x[0] is not None, x[0] or 0, x[1])):
            order.append((seen[i], i is not None, i or 0, i, own))
            seen[i] += 1
        order.sort(key=lambda x: x[:3])
        subroot, paths = tree([x[-1] for x in order])
        subroots.append(subroot)
        out.append([(x[3], x[-1], subroot, path) for x, path in zip(order, paths, strict=True)])
    if not rows:
        return []
    root, above = tree(subroots)
    return [(i, own, subroot, root, path + up) for found, up in zip(out, above, strict=True) for i, own, subroot, path in found]


def rows_of(sizes: dict[str | None, int], step: int = 1) -> list[tuple]:
    return [(i * step - 70, "s", lang, None if i % 5 else i, f"É text {i}" if i % 7 else None) for lang, n in sizes.items() for i in range(n)]


CASES = {
    "none": [],
    "one": rows_of({"en": 1}),
    "all heights": rows_of({"en": 700, None: 8, "": 1, "é": 65, "z": 9}),
    "many groups": rows_of({f"l{i}": 1 + i % 3 for i in range(70)}),
    "far ids": rows_of({"en": 40, "de": 3}, 1 << 55),
    "repeated and null ids": rows_of({"en": 20}) * 3 + [(None, None, "en", None, None), (None, "s", "en", 4, "x"), (5, "s", "en", 4, "other")],
}


@pytest.mark.parametrize("case", CASES)
def test_proofs_equal_those_of_plain_python(spark, case):
    rows = CASES[case]
    docs = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)
    got = manifest.audit(docs.withColumn("received", F.col("text")), "received").collect()
    assert all(r.verified for r in got)
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in got]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def test_any_change_of_a_text_is_found(spark):
    docs = spark.createDataFrame([(*r, "own") for r in rows_of({"en": 100, "de": 5})], SCHEMA)
    changed = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" "))).otherwise(F.col("text"))
    found = manifest.audit(docs.withColumn("received", changed), "received").join(docs.select("doc_id", "lang", "text"), "doc_id")
    bad = {r.doc_id for r in found.where("not verified").collect()}
    assert bad == {r.doc_id for r in docs.where("doc_id % 4 = 0 and text is not null").collect()}
