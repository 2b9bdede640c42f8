"""Personal data: find and redact e-mail and IP addresses, card and phone numbers, and secrets.

Strict patterns with checks (octets, check digits, number lengths) find the plain cases; these
always count.  Generators with high recall then propose more spans, which may overlap: numbers
inside longer ones, addresses written out, keys.  Gradient-boosted trees judge each
proposal by its format and its surroundings, a threshold per kind turns the score into a
decision, and among overlapping spans the likeliest wins.

The trees and thresholds learn from the proposals of all documents, labelled by checks that
can settle them, so a kind that is rare in a large corpus counts too.  Equal proposals are
counted together, which leaves few rows.  A kind without a threshold is left to those checks.
Finding and redacting read every text whole, without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds that plain patterns find, and all kinds.
PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, "secret")
#: Share of right ones among accepted proposals that a threshold must reach.
PRECISION = 0.98
#: Scores are counted in so many steps to set thresholds; a power of two, so that no score is rounded.
STEPS = 1 << 12

#: What may stand before the @ of a plain address, and what must follow it.
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
STRICT = {
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    # where the @ is written out, a plain dot before a space ends the sentence
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]++(?: ?[(\[]dot[)\]] ?[\w.%+-]+)*(?: ?@ ?[\w-]+(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]+)+| ?[(\[]at[)\]] ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)+)"),
    "ip": re.compile(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"),
    "phone": re.compile(r"(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}"),
    "secret": re.compile(r"[A-Za-z0-9_/+-]{24,}"),
}
#: A text without these can't hold the kind, which saves looking for it.
_NEEDS = {"email": re.compile(r"@|[(\[]at[)\]]"), "ip": re.compile("[0-9]"), "card": re.compile("[0-9]"), "phone": re.compile("[0-9]"), "secret": re.compile("[A-Za-z0-9_/+-]{24}")}
_WRITTEN_OUT = {"@": re.compile(r" ?[(\[]at[)\]] ?"), ".": re.compile(r" ?[(\[]dot[)\]] ?")}
_NAMES_SECRET = re.compile(r"(?:token|secret|passw(?:or)?d|api.?key|credential)\W{0,6}$", re.IGNORECASE)
_NAMES_NUMBER = re.compile(r"(?:phone|tel|call|fax|card|visa|ip|mail|address|contact)\W{0,6}$", re.IGNORECASE)

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes(kind: str, text: str) -> bool:
    """The check of a kind; for secrets, a mix of digits and letters."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = [x.lstrip("0") for x in text.split(".")]
        return all(len(x) <= 3 and int(x or 0) <= 255 for x in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "secret":
        return 4 <= len(digits) < len(text) - 3
    for sign, written in _WRITTEN_OUT.items():
        text = written.sub(sign, text)
    return "@" in text and "." in text


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Plain e-mail addresses, found from each @ outwards, so that long runs of letters are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        own = len(before) - len(before.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at + 1) if own else None
        if found:
            yield at - own, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def dotted_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Numbers joined by dots, four by four."""
    for found in _DOTTED.finditer(text):
        ends = [found.start() - 1]
        for part in found[0].split("."):
            ends.append(ends[-1] + 1 + len(part))
        for i in range(0, len(ends) - 4, 4):
            yield ends[i] + 1, ends[i + 4]


def strict_spans(text: str) -> list[Span]:
    """Plain spans that pass their check, by start and then kind."""
    plain = {"email": addresses(text), "ip": dotted_numbers(text)}
    plain |= {kind: (m.span() for m in pattern.finditer(text)) for kind, pattern in STRICT.items()}
    found = [(start, order, end, kind) for order, (kind, spans) in enumerate(plain.items()) for start, end in spans if kind == "email" or passes(kind, text[start:end])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def proposals(text: str) -> list[Span]:
    """Spans of the loose patterns, overlapping or not."""
    return [(m.start(), m.end(), kind) for kind, pattern in LOOSE.items() if _NEEDS[kind].search(text) for m in pattern.finditer(text)]


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a proposal."""
    start, end, kind = span
    own, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    digits = sum(c.isdigit() for c in own)
    return [
        *(float(kind == k) for k in KINDS),
        float(passes(kind, own)),
        float(len(own)),
        float(digits),
        float(sum(c.isalpha() for c in own)),
        float(len(set(own))),
        float(own.startswith("+")),
        float(before[-1:].isalnum() or before[-1:] in (".", "-", "_")),
        float(after.isalnum()),
        float(bool(_NAMES_SECRET.search(before))),
        float(bool(_NAMES_NUMBER.search(before))),
    ]


def settled(text: str, span: Span) -> int:
    """The label that checks give a proposal: a passed check and a free-standing span; for secrets, their name."""
    start, end, kind = span
    free = not text[max(0, start - 1) : start].isalnum() and not text[end : end + 1].isalnum()
    named = kind != "secret" or bool(_NAMES_SECRET.search(text[max(0, start - 24) : start]))
    return int(passes(kind, text[start:end]) and free and named)


@dataclass(frozen=True)
class Trees:
    """Boosted trees as nested tuples (feature, limit, if at most, if above), with a weight for each."""

    trees: list
    weights: list[float]
    thresholds: dict[str, float]

    def score(self, row: list[float]) -> float:
        total = 0.0
        for weight, node in zip(self.weights, self.trees, strict=True):
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += weight * node
        return float(1 / (1 + np.exp(-2 * total)))


def nested(node) -> tuple | float:
    """A fitted tree's node as a tuple, or the prediction of a leaf."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), nested(node.leftChild()), nested(node.rightChild())


def fit(docs: DataFrame) -> Trees:
    """Fit on the proposals of all documents.

    A quarter of the documents is kept back: there, each kind's threshold is the lowest score from
    which on ``PRECISION`` of the proposals are right.  A kind that has no such score, for one because
    no right proposal was kept back, gets no threshold.
    """

    @F.pandas_udf("array<struct<row: array<double>, label: double, kind: string>>")
    def propose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"row": features(t, s), "label": float(settled(t, s)), "kind": s[2]} for s in proposals(t or "")])

    held = (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3).alias("held")
    # equal proposals are one row with a weight, which is all that trees and thresholds need
    counted = docs.select(held, F.explode(propose("text")).alias("p")).groupBy("held", "p.kind", "p.label", "p.row").agg(F.count("*").cast("double").alias("weight")).persist()
    try:
        taught = counted.where("not held")
        if taught.select("label").distinct().count() < 2:
            return Trees([], [], {})
        learner = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=5, weightCol="weight")
        ordered = taught.repartition(1).sortWithinPartitions("row", "label")  # the same trees in every run
        model = learner.fit(ordered.select(array_to_vector("row").alias("features"), "label", "weight"))
        fitted = Trees([nested(tree._call_java("rootNode")) for tree in model.trees], list(model.treeWeights), {})

        @F.pandas_udf("long")
        def step(rows: pd.Series) -> pd.Series:
            return rows.map(lambda row: int(fitted.score(row) * STEPS)).astype("int64")

        judged = counted.where("held").select("kind", step("row").alias("step"), "weight", (F.col("weight") * F.col("label")).alias("right"))
        steps = judged.groupBy("kind", "step").agg(F.sum("weight").alias("all"), F.sum("right").alias("right")).toPandas()
    finally:
        counted.unpersist()
    thresholds = {}
    for kind, own in steps.sort_values("step", ascending=False).groupby("kind"):
        good = own["step"][own["right"].cumsum() >= PRECISION * own["all"].cumsum()]
        if len(good):
            thresholds[kind] = float(good.iloc[-1]) / STEPS
    return Trees(fitted.trees, fitted.weights, thresholds)


def accepted(text: str, strict: list[Span], trees: Trees) -> list[Span]:
    """``strict`` and the accepted proposals that overlap neither these nor a likelier proposal.

    Proposals of a kind without a threshold are accepted when the checks of ``settled`` say so.
    """
    taken = bytearray(len(text))

    def free(span: Span) -> bool:
        return 1 not in taken[span[0] : span[1]]

    def take(span: Span) -> None:
        taken[span[0] : span[1]] = b"\1" * (span[1] - span[0])

    for span in strict:
        take(span)
    scored = []
    for span in filter(free, proposals(text)):
        limit = trees.thresholds.get(span[2])
        score = float(settled(text, span)) if limit is None else trees.score(features(text, span))
        if score >= (1 if limit is None else limit):
            scored.append((-score, span[0] - span[1], span))
    kept = list(strict)
    for _, _, span in sorted(scored):
        if free(span):
            take(span)
            kept.append(span)
    return sorted(kept, key=lambda s: (s[0], KINDS.index(s[2])))


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the name of its first kind."""
    parts, upto = [], 0
    for start, end, kind in spans:
        if start >= upto:
            parts += [text[upto:start], f"[{kind.upper()}]"]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def with_spans(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with a struct column ``pii``: ``strict`` and ``spans`` (arrays of start, end and kind, in
    characters) and the ``redacted`` text.  Null texts count as empty; a column ``pii`` is replaced."""
    span = "array<struct<start: long, end: long, kind: string>>"

    @F.pandas_udf(f"strict {span}, spans {span}, redacted string")
    def find(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        listed = lambda spans: [{"start": a, "end": b, "kind": kind} for a, b, kind in spans]
        for texts in series:
            rows = []
            for text in texts:
                text = text or ""
                strict = strict_spans(text)
                spans = accepted(text, strict, trees)
                rows.append((listed(strict), listed(spans), redacted(text, spans)))
            yield pd.DataFrame(rows, columns=["strict", "spans", "redacted"], dtype=object)

    return docs.withColumn("pii", find("text"))


def redact(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``; null texts stay null."""
    found = with_spans(docs.select(F.struct("*").alias("doc"), "text"), trees)
    text = F.when(F.col("text").isNotNull(), F.col("pii.redacted"))
    return found.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
