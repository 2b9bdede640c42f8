"""Every column of the text queries against plain Python, over the odd tables and the smallest ones."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from matchform.llm import pii, queries

from .test_text_operators import LOWER, PLAIN_PATTERNS, WORD

BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    rows = queries.read(spark, folder, "documents").select("doc_id", "text").collect()
    found = {r.doc_id: r.text or "" for r in rows}
    assert len(found) == len(rows)
    return found


def columns(table, *names: str) -> dict:
    """Rows by their first column; each occurs once."""
    rows = [tuple(r) for r in table.select(*names).collect()]
    found = {r[0]: r[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_personal_data(spark, folder, texts):
    got = columns(queries.personal_data(spark, folder), "doc_id", *[f"n_{k}" for k in pii.PLAIN], "base_sha256", "spans")
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PLAIN_PATTERNS.items()) for m in re.finditer(p, text) if pii.passes(k, m[0])]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        counts = Counter(x[-1] for x in spans)
        assert got[doc_id][:-1] == (*(counts[k] for k in pii.PLAIN), sha256(",".join(listed).encode()).hexdigest())
        assert set(listed) <= set(got[doc_id][-1].split(","))


def test_packed_pieces(spark, folder, texts, vocabularies):
    own = Tokenizer.from_file(queries.vocabulary(queries.WORD_VOCABULARY))
    pieces, sequences = defaultdict(list), Counter()
    for r in queries.packed_pieces(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.ids_crc32, r.doc_tokens))
        sequences[r.sequence_id] += 1
        assert r.offset == 0 and 0 < r.length <= 2048 and r.length & (r.length - 1) == 0
    assert set(sequences.values()) == {1} and pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = np.array([*own.encode(text, add_special_tokens=False).ids, 1], "<u4"), 0
        for start, length, crc, tokens in sorted(pieces[doc_id]):
            assert (start, tokens, crc) == (at, len(ids), crc32(ids[at : at + length].tobytes()))
            at += length
        assert at == len(ids)


def test_similar_documents(spark, folder, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}

    def first(i: int) -> int:
        return i if group[i] == i else first(group[i])

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((first(a), first(b)))
            group[high] = low
    want = {i: (len(s), first(i)) for i, s in sets.items()}
    assert columns(queries.similar_documents(spark, folder), "doc_id", "n_shingles", "component_id") == want


def test_benchmark_overlap(spark, folder, texts):
    items = defaultdict(set)  # windows, and the items that have them
    for r in queries.read(spark, folder, "benchmark").collect():
        words = BENCHMARK_WORD.findall((r.text or "").translate(LOWER))
        for i in range(max(1, len(words) - 9) if words else 0):
            items[tuple(words[i : i + 10])].add(r.item_id)
    got = columns(queries.benchmark_overlap(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    lengths = {len(w) for w in items}
    for doc_id, text in texts.items():
        words, hit, found = BENCHMARK_WORD.findall(text.translate(LOWER)), set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                if own := items.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= own
        names = sorted(str(x) for x in found if x is not None)
        assert got[doc_id] == (len(words), len(hit), len(names), sha256(",".join(names).encode()).hexdigest(), bool(hit)), doc_id


def test_document_rules(spark, folder, texts):
    got = columns(queries.document_rules(spark, folder), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert got.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert got[doc_id][:-1] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and got[doc_id][-1])


def test_document_quality(spark, folder, texts):
    got = columns(queries.document_quality(spark, folder), "doc_id", "held_out", "score", "predicted")
    assert got.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in got.items():
        assert held_out == (crc32(str(doc_id).encode()) % 4 == 2) and 0 <= score <= 1 and predicted == (score >= 0.7)


def test_the_pipeline_packs_clean_documents(spark, folder, texts, vocabularies):
    own = Tokenizer.from_file(queries.vocabulary(queries.WORD_VOCABULARY))
    tokens = defaultdict(dict)
    for r in corpus_pipeline.run(spark, folder).collect():
        tokens[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
    rules = columns(queries.document_rules(spark, folder), "doc_id", "kept")
    good = {i for i, (kept,) in rules.items() if kept}
    assert tokens and tokens.keys() <= good
    for doc_id, pieces in tokens.items():
        ids = [x for _, piece in sorted(pieces.items()) for x in piece]
        assert ids[-1] == 1
        if not pii.proposals(texts[doc_id]):  # nothing to redact
            assert ids[:-1] == own.encode(texts[doc_id], add_special_tokens=False).ids


def test_long_texts_reach_python_workers_in_small_batches(spark, vocabularies):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 60, numPartitions=1).selectExpr("id doc_id", "repeat('word ', 20000) text")
    corpus_pipeline.pack_sequences(spark, docs, "")

    def sizes(frames):
        for frame in frames:
            yield frame.assign(size=frame["text"].str.len().sum())[["size"]]

    got = [r["size"] for r in docs.mapInPandas(sizes, "size long").collect()]
    assert len(got) == 60 and max(got) <= 1_200_000
