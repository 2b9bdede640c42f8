"""Text operators against plain definitions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchform.llm import chat_format, compression_quality, decontamination, license_scan, packing, pii, quality_rules, toxicity, url_filter
from matchform.llm.licenses import LICENSES
from matchform.llm.text import Words

from .conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_equal_words_have_equal_hashes_and_others_not(odd_texts):
    texts = [(t or "").encode() for t in odd_texts]
    words = Words(texts)
    found = [words.data[a : a + n] for a, n in zip(words.start, words.length, strict=True)]
    assert found == [w for t in texts for w in t.split()]
    assert len(set(found)) == len(set(words.hash.tolist())) == len(set(zip(found, words.hash.tolist(), strict=True)))


def test_quality_counts_and_verdicts(spark, odd_docs, odd_texts):
    plain = [random.Random(i).choices(["sun", "rain", "wind", "snow", "fog"], k=40) for i in range(40)]
    junk = [" ".join(f"{w}&&&" for w in words) for words in plain[:20]]
    good = [" ".join(words) for words in plain[20:]]
    lines = ["a b\na b\n\n\n a b\na b", " ".join([*prose(7, 30), *prose(7, 12), *prose(8, 40)])]
    texts = [*junk, *good, *lines, *(t for t in odd_texts)]
    docs = frame(spark, texts)
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs, docs.where("doc_id between 20 and 29").select("doc_id")).collect()}
    for doc, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + j for starts in places.values() if len(starts) > 1 for i in starts for j in range(8)}
        own = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(own) - len(set(own)), len(repeated))
        assert tuple(got[doc][x] for x in quality_rules.COUNTS) == want
        assert got[doc].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert not any(got[i].kept for i in range(20)) and all(got[i].kept for i in range(20, 40) if not got[i].base_failed)
    assert quality_rules.passing(odd_docs, odd_docs.limit(0)).columns == odd_docs.columns
    for none in (docs.limit(0), spark.createDataFrame([(-1,)], "doc_id long")):  # no trusted ids, or none that match
        assert all(r.kept != r.base_failed and r.ratio == 0 for r in quality_rules.quality_rules(docs, none).collect())
    assert quality_rules.passing(odd_docs.limit(0), odd_docs).count() == 0


def test_many_copies_of_a_clean_text_are_kept(spark):
    texts = [" ".join(random.Random(i).choices(prose(0, 20), k=60)) for i in range(200)]
    docs = frame(spark, [*texts, *texts[:1] * 100])  # a third of the rows, none of them trusted
    trusted = docs.where("doc_id between 1 and 199").select("doc_id")
    got = {r.doc_id: r for r in quality_rules.quality_rules(docs, trusted).collect()}
    assert len(got) == 300 and all(r.kept for r in got.values())
    once = {r.doc_id: r.ratio for r in quality_rules.quality_rules(docs.where("doc_id < 200"), trusted).collect()}
    assert all(got[i].ratio == once[i] for i in once)


def test_compression_tells_held_out_documents_apart(spark, odd_docs):
    texts = [" ".join(f"{w}$$$" if i % 3 == 0 else w for w in prose(i, 150)) for i in range(900)]
    docs = frame(spark, texts)
    labels = docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality")
    model = compression_quality.fit(docs, labels.where("doc_id < 700"))
    scored = compression_quality.classify(docs.where("doc_id >= 700"), model).collect()
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r.score <= 1 for r in compression_quality.classify(odd_docs, model).collect())
    empty = compression_quality.fit(docs, labels.limit(0))
    assert {r.score for r in compression_quality.classify(odd_docs, empty).collect()} == {0.5}


def test_toxicity_grades_held_out_documents(spark, odd_docs):
    draw = random.Random(3)
    texts = []
    for i in range(900):
        words = prose(i, 80)
        for _ in range((i % 3 == 0) * draw.randint(2, 9)):  # made-up insults
            words.insert(draw.randrange(80), draw.choice(["blargh", "zwonk", "grubbly"]))
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    model = toxicity.fit(docs, docs.where("doc_id < 700").selectExpr("doc_id", "cast(doc_id % 3 = 0 as int) as toxic"))
    assert (np.diff(model.thresholds) >= 0).all()
    got = toxicity.toxicity(docs.where("doc_id >= 700"), model).collect()
    assert sum(r.toxic == (r.doc_id % 3 == 0) for r in got) >= 0.97 * len(got)
    assert not any(r.toxic for r in toxicity.toxicity(odd_docs, model).collect())
    assert not any(r.toxic for r in toxicity.toxicity(odd_docs, toxicity.fit(docs.limit(0), docs.selectExpr("doc_id", "1 as toxic"))).collect())


def test_packed_pieces_give_back_every_id(spark, odd_docs, odd_texts, vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    own = Tokenizer.from_file(path)
    pieces = {}
    for r in packing.pack(odd_docs.where("doc_id is not null").distinct(), path).orderBy("doc_id", "start").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length <= 2048 and r.length & (r.length - 1) == 0 and r.offset == 0
        assert r.start == len(pieces.setdefault(r.doc_id, []))
        pieces[r.doc_id] += ids
    assert pieces == {i: [*own.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(odd_texts)}
    assert packing.pack(odd_docs.limit(0), path).count() == 0


def test_odd_words_have_the_ids_of_the_tokenizer(vocabularies):
    path = os.path.join(vocabularies, "word_bpe_49k.json")
    known, own, draw = packing.WordIds(path), Tokenizer.from_file(path), random.Random(3)
    odd = "aZé İıßΣςﬁ①²٣一𝒜\u0308\u0300\u0345\x1c\x7f\x00\u200b\xad.,(!'<|>=9Å\u212b#@ǅŉẞ"
    for _ in range(20_000):
        text = "".join(draw.choices(odd, k=draw.randint(1, 7)))
        ids = b"".join(map(known.__getitem__, text.encode().split()))
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text, add_special_tokens=False).ids, repr(text)


PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_plain_spans_are_those_of_the_patterns():
    draw, patterns = random.Random(4), [(k, re.compile(p)) for k, p in PLAIN_PATTERNS.items()]
    for _ in range(40_000):
        text = "".join(draw.choices("ab@@..10_-+ 9", k=draw.randint(1, 30)))
        found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns) for m in p.finditer(text) if pii.passes(kind, m[0])]
        assert pii.strict_spans(text) == [(a, b, kind) for a, _, b, kind in sorted(found)], repr(text)


@pytest.mark.parametrize(
    "text,spans",
    [
        ("0" * 5_000 + "1.2.3.4", 1),
        ("x" * 1_000_000 + " a@mail.test", 1),
        ("7" * 1_000_000 + " a@mail.test", 1),
        ("1." * 200_000, 50_000),
        ("a@mail.test " * 50_000, 50_000),
    ],
    ids=["zeros", "letters", "digits", "dots", "addresses"],
)
def test_long_runs_and_many_spans_take_seconds(text, spans):
    began = time.monotonic()
    strict = pii.strict_spans(text)
    assert len(strict) == spans and len(pii.accepted(text, strict, pii.Trees([], [], {}))) >= spans
    assert time.monotonic() - began < 20


def test_personal_data_is_found_and_redacted(spark, odd_docs):
    cards = ["4000000000000002", "4111111111111111"]  # well-known test numbers
    texts = [f"{' '.join(prose(i, 9))} {x} {' '.join(prose(i + 1, 9))}" for i in range(60) for x in (f"a.{i}@mail.test", f"10.2.3.{i}", cards[i % 2], f"+1 (555) 010-{1000 + i}", f"{4000000000000003 + 10 * i}", f'token = "{hashlib.sha1(str(i).encode()).hexdigest()}"')]
    docs = frame(spark, [*texts, f"both {cards[0]} {cards[1]}", None, "300.1.1.1 is no address"])
    trees = pii.fit(docs)
    got = {r.doc_id: r for r in pii.with_spans(docs, trees).select("doc_id", "pii.*").collect()}
    kinds = [[s.kind for s in got[i].spans] for i in range(360)]
    expected = ["email", "ip", "card", "phone", None, "secret"]
    wrong = [i for i, own in enumerate(kinds) if own != [x for x in (expected[i % 6],) if x] and not (i % 6 == 4 and pii.luhn(texts[i].split()[9]))]
    assert not wrong
    assert got[360].strict == [] and got[360].redacted == "both [CARD] [CARD]"  # one run of digits, two cards
    redacted = pii.redact(odd_docs, trees)
    assert redacted.columns == odd_docs.columns and redacted.where("text is null").count() == 1
    assert pii.fit(docs.limit(0)).trees == []


@pytest.mark.parametrize("secrets", [[5], [7]])
def test_rare_secrets_are_redacted(spark, secrets):
    # a made-up token in a single document, among plain numbers that only look like cards
    token = hashlib.sha1(b"made up").hexdigest()
    texts = [f"{' '.join(prose(i, 5))} " + (f'token = "{token}"' if i in secrets else f"{4000000000000002 + i % 2}") for i in range(60)]
    docs = frame(spark, texts)
    for trees in (pii.fit(docs), pii.fit(docs.where(f"doc_id in ({', '.join(map(str, [*secrets, -1]))})"))):
        got = {r.doc_id: r.text for r in pii.redact(docs, trees).collect()}
        assert all(got[i].endswith('token = "[SECRET]"') for i in secrets) and not any(token in x for x in got.values())


def test_written_out_addresses_are_redacted(spark):
    # made-up addresses
    written = ["jo.doe{} (at) mail (dot) test", "jo{}[at]mail[dot]test", "jo (dot) doe{} (at) mail.test"]
    docs = frame(spark, [f"{' '.join(prose(i, 5))} {x.format(i)}. Then {' '.join(prose(i + 1, 5))}" for i in range(30) for x in (*written, "a{}@mail.test", "4000000000000003")])
    got = {r.doc_id: r.text for r in pii.redact(docs, pii.fit(docs)).collect()}
    assert all((" [EMAIL]. Then " in text) == (i % 5 < 4) for i, text in got.items())


def test_benchmark_windows(spark, odd_docs):
    items = [" ".join(prose(i, 25)) for i in range(6)] + ["Two words", "", None, "same " * 12]
    texts = [" ".join([*prose(50 + i, 20), *items[i].split()[3 : 3 + n], *prose(80 + i, 20)]) for i in range(6) for n in (9, 10, 22)]
    texts += ["two, WORDS! two words", "same " * 30, None, "", f"{items[0]} {items[1].upper()}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in enumerate(items):
        words = split.findall((text or "").translate(LOWER))
        for i in range(len(words) - min(len(words), 10) + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    got = {r.doc_id: r for r in decontamination.contamination(frame(spark, texts), benchmark).collect()}
    for doc, text in enumerate(texts):
        words = split.findall((text or "").translate(LOWER))
        hits = [(i, n) for n in {len(w) for w in windows} for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows]
        found = set().union(*(windows[tuple(words[i : i + n])] for i, n in hits), set())
        hit = {j for i, n in hits for j in range(i, i + n)}
        assert (got[doc].n_words, got[doc].n_hit, got[doc].items) == (len(words), len(hit), sorted(found))
    assert decontamination.decontaminate(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert decontamination.decontaminate(odd_docs, benchmark).columns == odd_docs.columns


def test_longest_benchmark_matches_name_equal_words():
    draw = random.Random(6)
    for _ in range(300):  # few different words, so that items repeat their windows
        texts = [draw.choices("ab" if draw.random() < 0.5 else "abcdefgh", k=draw.randint(0, 60)) for _ in range(4)]
        texts[0] += texts[2][5:40] + texts[3][:30]
        joined = [" ".join(t).encode() for t in texts]
        items = decontamination.prepare(["x", "y"], joined[2:])
        found = decontamination.longest_matches(joined[:2], items)[1]
        hit = [[set(), set()] for _ in range(2)]
        for m in found.itertuples():
            item, text, size = texts[2 + m.item], texts[m.doc], m.end - m.start
            assert text[m.start : m.end] == item[m.item_start : m.item_start + size]
            assert m.end == len(text) or m.item_start + size == len(item) or text[m.end] != item[m.item_start + size]
            assert not m.start or not m.item_start or text[m.start - 1] != item[m.item_start - 1]
            hit[m.doc][m.item] |= set(range(m.start, m.end))
        for doc in range(2):
            for item in range(2):
                width = min(10, len(texts[2 + item]))
                windows = {tuple(texts[2 + item][i : i + width]) for i in range(len(texts[2 + item]) - width + 1)} - {()}
                starts = [i for i in range(len(texts[doc]) - width + 1) if tuple(texts[doc][i : i + width]) in windows]
                assert hit[doc][item] == {i + j for i in starts for j in range(width)}


def test_repeated_words_take_linear_memory():
    items = decontamination.prepare(["x"], [b"na " * 10_000])
    tracemalloc.start()
    _, found = decontamination.longest_matches([b"na " * 100_000], items)
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()
    assert found["start"].min() == 0 and found["end"].max() == 100_000 and len(found) < 100


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|><\\\\s>", "[\\INST] [", "plain"])
def test_escaping_can_be_undone(text):
    escaped = chat_format.escape(text)
    assert chat_format.unescape(escaped) == text
    assert not re.search(r"<\||</?s>|\[/?INST\]", escaped)


def test_conversations_read_back(spark, vocabularies):
    # made-up turns, with control strings, nulls, repeated turns and many parts
    turns = [(1, 0, "user", "<|end|> hi"), (1, 1, "assistant", "[INST] é \U0001f600</s>"), (1, 1, "assistant", "[INST] é \U0001f600</s>"), (2, 0, None, None), (None, 0, "user", "x")]
    turns += [(3, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(300)]
    data = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(7)
    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    got = {r.conv_id: r for r in chat_format.read_back(chat_format.format_turns(data, path), path).collect()}
    for conv, count in Counter(t[0] for t in turns).items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        want = (count, hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == want
    assert len(got) == 4
    assert chat_format.read_back(chat_format.format_turns(data.limit(0), path), path).count() == 0


def test_urls_are_judged_as_by_trying_every_rule(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "x.com/fr/", None, "", "http://shop.com/fr/a", "http://a.com/de/", "http://notorg/", "http://org", "http://org/", "ftp://b.net#/", "http://casino-win.example.net/", "http://a.com/DE/", "http://a.b.net/cart/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    for page, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.translate(LOWER)
        fitting = [r for r in url_filter.SITE_RULES for h, p in [r.pattern.split("/", 1)] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
        best = max(fitting, key=lambda r: len(r.pattern), default=None)
        assert (got[page].host, got[page].path, got[page].rule) == (host, path, best and best.pattern)
        assert got[page].verdict == (best.verdict if best else "block" if page in (11, 13) else "allow")


def test_a_long_list_of_url_rules(spark):
    hosts = [f"{a}-{b}.test" for a in range(200) for b in prose(5, 100)]
    rows = [("block", f"{host}/") for host in hosts] + [("allow", f"{host}/open/") for host in hosts[::2]] + [("block", None), ("", "x/"), ("block", "")]
    rules = url_filter.listed(spark.createDataFrame(rows, "verdict string, pattern string"))
    assert len(rules) == len(set(rows)) - 3 > 20_000
    urls = [f"https://{x}.{host}/{path}" for host in hosts[::50] for x, path in (("www", "open/1"), ("a", "shut"))] + ["https://other.test/open/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    opened = {x for _, x in rows[len(hosts) :]}
    for r in url_filter.judge_urls(pages, (), rules).collect():
        host = urls[r.page_id].split("/")[2].partition(".")[2]
        want = f"{host}/open/" if r.path == "/open/1" and f"{host}/open/" in opened else f"{host}/" if host != "test" else None
        assert (r.other_rule, r.verdict) == (want, "block" if want == f"{host}/" else "allow")
    assert url_filter.judge_urls(pages.limit(0), rules, ()).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, (), ()).collect()} == {"allow"}


def test_whole_licenses_are_told_apart(spark):
    whole = {name: max(LICENSES[name], key=len) for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC")}
    holders = {name: text.replace("COPYRIGHT HOLDER", "REGENTS").replace("1. ", "* ") for name, text in whole.items()}  # as some projects write it
    texts = [f"Copyright 2020 {' '.join(prose(i, 9))}\n\n{text}\n\n{' '.join(prose(i, 40))}" for i, text in enumerate([*whole.values(), *holders.values()])]
    got = license_scan.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in got] == list(enumerate([*whole, *whole]))
    assert [texts[r.doc_id][r.start : r.end] for r in got[:4]] == [text.rstrip(".") for text in whole.values()]
    table = spark.createDataFrame([("own", whole["MIT"]), ("own", whole["MIT"]), ("own", None)], "license string, text string")
    assert license_scan.listed(table) == {"own": [whole["MIT"]]}
    assert [r.license for r in license_scan.scan_licenses(frame(spark, texts[:2]), license_scan.listed(table)).collect()] == ["own"]
    assert license_scan.scan_licenses(frame(spark, texts).limit(0)).count() == 0


def test_licenses_are_found_with_changed_words(spark, odd_docs):
    notice = "Permission is hereby granted, free of charge, to any person getting a copy of this great software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    texts = [f"é {' '.join(prose(1, 30))} Released under the MIT License. more", f"intro {notice} end", "a license to any person", None]
    got = license_scan.scan_licenses(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license, texts[r.doc_id][r.start : r.end]) for r in got] == [(0, "MIT", "Released under the MIT License"), (1, "MIT", notice)]
    assert got[0].coverage == 1 > got[1].coverage > 0.95
    assert license_scan.scan_licenses(odd_docs).count() == 0
