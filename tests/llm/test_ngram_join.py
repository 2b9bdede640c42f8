"""The similarity join against comparing all pairs, and components against a search."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from matchform.llm import ngram_join
from matchform.llm.components import components

from .conftest import prose


def by_all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of every document, from the definition."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}
    root = {doc: doc for doc in sets}

    def top(doc: int) -> int:
        while root[doc] != doc:
            doc = root[doc]
        return doc

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {doc: (len(s), top(doc)) for doc, s in sets.items()}


def near_copies() -> list[tuple[int, str]]:
    """Families of edited copies, around the limit of similarity, and a passage that many texts share."""
    draw, rows = random.Random(4), []
    passage = prose(99, 30)
    for family in range(12):
        base = prose(family, draw.choice([5, 8, 12, 40, 120]))
        for copy in range(9):
            words = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
                words[draw.randrange(len(words))] = f"edit{draw.randrange(6)}"
            if copy == 8:
                words += prose(1000 + family, 3)
            rows.append(" ".join(words).title() if copy % 3 == 0 else " ".join(words))
    rows += [" ".join(passage + prose(200 + i, draw.choice([2, 6, 60]))) for i in range(25)]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [1_500, 8])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rows = near_copies()
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = by_all_pairs(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert 20 < len({c for _, c in expected.values()}) < len(rows)


def test_hot_shingles_change_no_group(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "HOT_SAMPLE", 2)
    monkeypatch.setattr(ngram_join, "HOT_LEAST", 3)
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    postings = ngram_join.signatures(docs).select("node", F.explode("first").alias("shingle"))
    hot = ngram_join.hot_shingles(postings)
    assert 0 < hot.count() < postings.select("shingle").distinct().count() / 4
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs).collect()} == by_all_pairs(rows)


def test_odd_rows_and_empty_tables(spark, odd_docs, odd_texts):
    found = [r for r in ngram_join.similar_groups(odd_docs).collect()]
    expected = by_all_pairs(list(enumerate(odd_texts)))
    assert len(found) == odd_docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected
    kept = ngram_join.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({c for _, c in expected.values()})
    assert ngram_join.one_of_each_group(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("hub", [500, 5])
def test_components_of_a_chain_a_star_and_a_ring(spark, monkeypatch, hub):
    monkeypatch.setattr("matchform.llm.components.LEAST_HUB", hub)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 209), 200)}


def test_a_common_passage_chains_no_texts(spark, monkeypatch):
    """Texts around one passage are first taken for one cluster, and none of them is compared in the end."""
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 20)
    compared = []
    placed = ngram_join.placed
    monkeypatch.setattr(ngram_join, "placed", lambda clusters: compared.append(clusters.count()) or placed(clusters))
    passage = prose(99, 60)
    rows = [(i, " ".join(passage + prose(500 + i, 60))) for i in range(60)]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i, _ in rows}
    assert compared == [0]
