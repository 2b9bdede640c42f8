"""License scans: which known license texts a document carries, where, and how completely.

Every template is cut into runs of three words.  Winnowing keeps the smallest hash of each
few neighbouring runs as a fingerprint; an inverted index says where in which template a
fingerprint stands.  A document's runs that the index knows point to a template and a place.
Where enough of them agree, a banded alignment compares word by word, which bears changed,
missing and added words.

Templates are a small list given by the caller, or a table of them (``listed``), so the index
goes to every task and documents are never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from matchform.llm.licenses import LICENSES
from matchform.llm.text import Words, blocks, keyed_texts, kinds

RUN = 3
NEIGHBOURS = 3
#: Least share of a template's words, in order, that make a match.
LEAST_COVERAGE = 0.8
#: Of so many fingerprints of a template, one must agree on the place (in a text with every fifth word changed, two in five do).
FINGERPRINTS_A_HIT = 10

WORDS = kinds(bytes(b for b in range(256) if b >= 128 or chr(b).isalnum()))


def listed(table: DataFrame) -> dict[str, list[str]]:
    """The texts of each license in a table with columns ``license`` and ``text``, for ``scan_licenses``.

    Repeated rows count once; rows with a null are left out.  Tasks hold all of them.
    """
    texts = defaultdict(list)
    for name, text in sorted(map(tuple, table.select("license", "text").dropna().distinct().collect())):
        texts[name].append(text)
    return dict(texts)


class Templates:
    """Templates as word hashes, with the winnowed fingerprints of all of them."""

    def __init__(self, licenses: Mapping[str, Iterable[str]]):
        named = [(name, text) for name, texts in licenses.items() for text in texts]
        words = Words([text.encode() for _, text in named], WORDS, lower=True)
        self.names = [name for name, _ in named]
        self.words = [words.hash[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        first, runs = words.windows(RUN)
        index = defaultdict(set)
        for template in range(len(named)):
            own = np.flatnonzero(words.doc[first] == template)
            for at in range(max(len(own) - NEIGHBOURS + 1, min(len(own), 1))):
                some = own[at : at + NEIGHBOURS]
                least = some[np.argmin(runs[some])]
                index[int(runs[least])].add((template, int(first[least] - words.first[template])))
        self.index = dict(index)
        counts = Counter(template for places in index.values() for template, _ in places)
        self.least_hits = [-(-counts[template] // FINGERPRINTS_A_HIT) for template in range(len(named))]
        self.fingerprints = np.array(sorted(index), np.uint64)


def align(text: np.ndarray, template: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Most template words found in order near the diagonal, and the first and last word of ``text`` used.

    Word ``i`` of the template may only meet words ``i + shift - band`` to ``i + shift + band`` of the
    text.  Of equally good alignments the shortest stretch of text counts.
    """
    width = 2 * band + 1
    before = [(0, 0, -1)] * (width + 1)  # matches, minus the length of the stretch, its start
    best = (0, 0, -1, -1)
    for i, word in enumerate(template):
        row = []
        for j in range(width):
            at = i + shift - band + j
            options = [before[j + 1], row[-1] if row else (0, 0, -1)]  # leave out a word of the template, of the text
            if 0 <= at < len(text) and text[at] == word:
                found, _, start = before[j]
                start = at if start < 0 else start
                options.append((found + 1, start - at, start))
                best = max(best, (*options[-1], at))
            row.append(max(options))
        before = [*row, (0, 0, -1)]
    return best[0], best[2], best[3]


def found_licenses(texts: list[bytes], templates: Templates, least: float) -> list[tuple]:
    """Text number, license, coverage, matched words, and first and following character of each match."""
    words = Words(texts, WORDS, lower=True)
    first, runs = words.windows(RUN)
    hits = np.flatnonzero(np.isin(runs, templates.fingerprints))
    places = defaultdict(list)
    for at, run in zip(first[hits].tolist(), runs[hits].tolist(), strict=True):
        for template, position in templates.index[run]:
            places[int(words.doc[at]), template].append(at - position)
    matches = []
    for (doc, template), starts in places.items():
        own = templates.words[template]
        band, done = max(2, len(own) // 10), -1
        begin, end = words.first[doc], words.first[doc + 1]
        starts.sort()
        for start in sorted(set(starts)):
            if start <= done or bisect_right(starts, start + band) - bisect_left(starts, start - band) < templates.least_hits[template]:
                continue
            matched, a, b = align(words.hash[begin:end], own, int(start - begin), band)
            if matched >= least * len(own):
                done = begin + b
                matches.append((doc, template, matched / len(own), matched, int(begin + a), int(begin + b)))
    # where templates overlap, the one with more matched words tells more
    kept = []
    for match in sorted(matches, key=lambda m: (m[0], -m[3], -m[2], m[1], m[4])):
        if not any(k[0] == match[0] and k[4] <= match[5] and match[4] <= k[5] for k in reversed(kept)):
            kept.append(match)
    rows = []
    for doc, template, coverage, matched, a, b in sorted(kept, key=lambda m: (m[0], m[4])):
        origin = words.begin[doc]
        characters = lambda upto: len(texts[doc][: upto - origin].decode("utf-8", "replace"))
        rows.append((doc, templates.names[template], coverage, matched, characters(words.start[a]), characters(words.start[b] + words.length[b])))
    return rows


def scan_licenses(docs: DataFrame, licenses: Mapping[str, Iterable[str]] = LICENSES, least: float = LEAST_COVERAGE) -> DataFrame:
    """One row per license text found: ``doc_id, license, coverage, matched_words, start, end``.

    ``licenses`` gives the texts of each license.  ``start`` and ``end`` count characters, the
    end excluded.  Documents without any, empty and null texts among them, have no row; a repeated
    document has its rows as often.
    """
    templates = Templates(licenses)

    def scan(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in blocks(frames):
            ids = frame["doc_id"].array
            rows = [(ids[doc], *rest) for doc, *rest in found_licenses(list(frame["text"]), templates, least)]
            out = pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "matched_words", "start", "end"])
            yield out.astype({"doc_id": "Int64"})

    return keyed_texts(docs).mapInPandas(scan, "doc_id long, license string, coverage double, matched_words long, start long, end long")
