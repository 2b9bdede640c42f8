"""Benchmark decontamination: find benchmark passages that occur word for word in documents.

Each task sorts the word suffixes of its own documents, a shard of the training suffix
array, and looks up every suffix of every benchmark item in it by binary search.  Equal
stretches that follow each other are joined, which gives the longest verbatim matches
with their places in document and item.

A word that no item has cannot be part of a match, so a shard holds only suffixes that begin
in a long enough run of benchmark words: building it costs little more than reading the
texts.  There is no shuffle, and a passage that thousands of documents share is found in
each of them by itself.  Items go to the tasks in blocks of bounded size, and every
block meets all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.text import Words, blocks, filled, kinds, mixed

WINDOW = 10
#: Bytes of item text that one lookup carries to the tasks.
ITEM_BLOCK_BYTES = 8 << 20

#: Words are runs of ASCII digits and letters (in lower case) and characters beyond ASCII.
ALPHANUMERIC = kinds(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

MATCHES = "array<struct<item_id: string, item_start: long, start: long, end: long>>"


@dataclass(frozen=True)
class Items:
    """Benchmark items as numbers: ``codes`` are places in the sorted ``vocabulary``, ``-1`` ends an item."""

    ids: list[str]
    vocabulary: np.ndarray
    codes: np.ndarray
    window: np.ndarray  # of every suffix that starts one: the number of its window, equal for equal ones of an item
    first: np.ndarray  # of every item: its first suffix
    item: np.ndarray  # of every window, where it first stands: the item
    start: np.ndarray  # its place in ``codes``
    position: np.ndarray  # its place in the item
    width: np.ndarray  # WINDOW words, or the whole of a shorter item


def prepare(ids: list[str], texts: list[bytes], window: int = WINDOW) -> Items:
    words = Words(texts, ALPHANUMERIC, lower=True)
    vocabulary, codes = np.unique(words.hash, return_inverse=True)
    lengths = np.diff(words.first)
    codes = np.insert(codes, words.first[1:], -1) if len(texts) else codes
    widths = np.minimum(lengths, window)
    starts = np.where(lengths > 0, lengths - widths + 1, 0)
    item = np.repeat(np.arange(len(texts)), starts)
    position = np.arange(len(item)) - np.repeat(np.cumsum(starts) - starts, starts)
    start, width = words.first[item] + item + position, widths[item]
    value = mixed(item.astype(np.uint64))
    for i in range(window):
        use = np.flatnonzero(width > i)
        value[use] = mixed(value[use] * np.uint64(3) + vocabulary[codes[start[use] + i]])
    _, once, number = np.unique(value, return_index=True, return_inverse=True)
    return Items(ids, vocabulary, codes, number, np.cumsum(starts) - starts, item[once], start[once], position[once], width[once])


def suffix_order(words: np.ndarray, depth: int) -> np.ndarray:
    """Places in ``words`` sorted by the ``depth`` words from there on, by doubling the compared length."""
    rank, size = np.unique(words, return_inverse=True)[1], 1
    while size < depth:
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:] + 1
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        size *= 2
    return np.argsort(rank, kind="stable")


def bound(words: np.ndarray, order: np.ndarray, items: Items, after: bool) -> np.ndarray:
    """Where each item suffix's window belongs among the sorted suffixes: before or after equal ones."""
    low, high = np.zeros(len(items.item), np.int64), np.full(len(items.item), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        place = order[np.minimum(middle, len(order) - 1)]
        sign = np.zeros(len(low), np.int64)
        for i in range(int(items.width.max())):
            use = np.flatnonzero((sign == 0) & (items.width > i) & open_)
            ours = words[np.minimum(place[use] + i, len(words) - 1)]
            sign[use] = np.sign(ours - items.codes[items.start[use] + i])
        right = (sign <= 0 if after else sign < 0) & open_
        low = np.where(right, middle + 1, low)
        high = np.where(~right & open_, middle, high)
    return low


def longest_matches(texts: list[bytes], items: Items) -> tuple[np.ndarray, pd.DataFrame]:
    """Words of each text, and its longest stretches shared with items, of a window's length at least."""
    words = Words(texts, ALPHANUMERIC, lower=True)
    none = pd.DataFrame({x: np.zeros(0, np.int64) for x in ("doc", "item", "item_start", "start", "end")})
    counts = np.diff(words.first)
    if not len(items.item) or not len(words.hash):
        return counts, none
    code = np.searchsorted(items.vocabulary, words.hash)
    known = items.vocabulary[np.minimum(code, len(items.vocabulary) - 1)] == words.hash
    breaks = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (words.doc[1:] != words.doc[:-1])]))
    lengths = np.diff(np.append(breaks, len(known)))
    kept = known[breaks] & (lengths >= items.width.min())
    breaks, lengths = breaks[kept], lengths[kept]
    if not len(breaks):
        return counts, none
    # the kept runs one after the other, each followed by -1
    ends = np.cumsum(lengths + 1)
    source = np.arange(ends[-1]) + np.repeat(breaks - (ends - lengths - 1), lengths + 1)
    shard = code[np.minimum(source, len(code) - 1)]
    shard[ends - 1] = -1
    order = suffix_order(shard, int(items.width.max()))
    first, last = bound(shard, order, items, False), bound(shard, order, items, True)
    found = last - first
    suffix = np.repeat(np.arange(len(found)), found)
    place = order[np.arange(len(suffix)) + np.repeat(first - (np.cumsum(found) - found), found)]
    if not len(place):
        return counts, none
    start = source[place]
    doc = words.doc[start]
    start = start - words.first[doc]
    by = np.lexsort((start, items.item[suffix], doc))
    return counts, stretches(doc[by], start[by], suffix[by], items)


def stretches(doc: np.ndarray, start: np.ndarray, window: np.ndarray, items: Items) -> pd.DataFrame:
    """Joins windows found in texts, sorted by text, item and ``start``, into the longest stretches that an item has too.

    A window that an item repeats was found once, at its first place there, so that repeated words don't multiply.
    Where the next window stands elsewhere in the item, the stretch may still go on, or the next one begin earlier.
    """
    item, position = items.item[window], items.position[window]
    near = (np.diff(doc) == 0) & (np.diff(item) == 0) & (np.diff(start) == 1)
    runs = np.flatnonzero(np.concatenate([[True], ~near]))
    jumps = np.flatnonzero(near & (np.diff(position) != 1)) + 1
    jumpy = np.zeros(len(runs), bool)
    jumpy[np.searchsorted(runs, jumps, "right") - 1] = True
    ends = np.append(runs[1:], len(doc))
    rows = [np.stack([runs, ends - 1, position[runs]], axis=1)[~jumpy]]
    for a, b in zip(runs[jumpy].tolist(), ends[jumpy].tolist(), strict=True):
        own = items.first[item[a]]
        there = items.window[own : items.first[item[a] + 1] if item[a] + 1 < len(items.first) else None].tolist()
        rows.append(np.array(followed(window[a:b].tolist(), position[a:b].tolist(), there)) + [a, a, 0])
    head, tail, at = np.concatenate(rows).T
    return pd.DataFrame({"doc": doc[head], "item": item[head], "item_start": at, "start": start[head], "end": start[tail] + items.width[window[tail]]})


def followed(windows: list[int], places: list[int], there: list[int]) -> list[tuple[int, int, int]]:
    """First and last of each stretch of ``windows`` that ``there`` has in the same order, and its place there.

    ``places`` says where each window first stands in ``there``.
    """
    found, begin, at = [], 0, places[0]
    for i in range(1, len(windows) + 1):
        after = at + i - begin
        if i < len(windows) and after < len(there) and there[after] == windows[i]:
            continue
        found.append((begin, i - 1, at))
        if i < len(windows):
            begin, at = i, places[i]
            while begin and at and there[at - 1] == windows[begin - 1]:
                begin, at = begin - 1, at - 1
            while found and begin <= found[-1][0]:
                found.pop()  # the new stretch holds it
    return found


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark (``item_id``, ``text``) in blocks of bounded size."""
    ids, texts, size = [], [], 0
    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    for item_id, text in rows.toLocalIterator():
        ids.append(item_id)
        texts.append(bytes(text or b""))
        size += len(texts[-1])
        if size >= ITEM_BLOCK_BYTES:
            yield prepare(ids, texts)
            ids, texts, size = [], [], 0
    yield prepare(ids, texts)


def lookup(items: Items) -> Column:
    """Struct of ``n_words`` and the ``matches`` of column ``text`` with one block of items."""

    @F.pandas_udf(f"n_words long, matches {MATCHES}")
    def find(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in series:
            n_words, matches = [], []
            for frame in blocks([pd.DataFrame({"text": filled(texts)}, dtype=object)]):
                counts, found = longest_matches(list(frame["text"]), items)
                own = [[] for _ in counts]
                for doc, item, item_start, start, end in found.itertuples(index=False):
                    own[doc].append({"item_id": items.ids[item], "item_start": item_start, "start": start, "end": end})
                n_words += counts.tolist()
                matches += own
            yield pd.DataFrame({"n_words": pd.Series(n_words, dtype="int64"), "matches": pd.Series(matches, dtype=object)})

    return find(F.col("text").cast("binary"))


def with_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``: item, and first and following word of each longest match.

    Null and empty texts have no words and no matches; items without words or id are
    never found; an item that is there twice is found twice.  Repeated documents each get their matches.
    Of several places where an item has the same stretch, one is named.
    """
    parts = [lookup(items) for items in item_blocks(benchmark)]
    found = docs.withColumns({f"_found_{i}": part for i, part in enumerate(parts)})
    matches = F.concat(*(F.col(f"_found_{i}.matches") for i in range(len(parts))))
    found = found.withColumns({"n_words": F.col("_found_0.n_words"), "matches": matches})
    return found.drop(*(f"_found_{i}" for i in range(len(parts))))


def words_hit() -> Column:
    """Words of a document inside any of its ``matches``, each counted once."""
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    begin = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("hit"))

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["upto"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(state["upto"], span["end"]).alias("upto"), (state["hit"] + new).alias("hit"))

    return F.aggregate(spans, begin, add, lambda state: state["hit"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items, contaminated, matches``."""
    found = with_matches(docs.select("doc_id", "text"), benchmark)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    rows = found.select("doc_id", "n_words", words_hit().alias("n_hit"), items.alias("items"), "matches")
    return rows.withColumn("contaminated", F.col("n_hit") > 0)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with the columns they came with."""
    clean = with_matches(docs.select(F.struct("*").alias("doc"), "text"), benchmark).where(F.size("matches") == 0)
    return clean.select("doc.*")
