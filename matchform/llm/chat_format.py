"""Chat formatting: conversations as token ids with a loss mask.

Each turn becomes ``TURN role TEXT text END``.  The three marks are reserved ids beyond the
vocabulary; role and text are encoded by themselves and the marks spliced in between, so
no content can produce a mark.  The mask is 1 on the text of assistant turns; it is the running
sum of +1 where such a text starts and -1 where it ends.

Formatted turns are also plain text, in which the marks are strings.  Control strings of this
and of other common templates that occur in content are escaped there with a backslash
after their first character; ``unescape`` takes it away again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Openings of <|any|>, <s>, </s>, [INST] and [/INST], with the backslashes that escaping put there.
_CONTROL = re.compile(r"([<\[])(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a file of ranks, kept for later tasks of a Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def assemble(roles: list[str], texts: list[str], vocabulary: tiktoken.Encoding) -> list[tuple[np.ndarray, np.ndarray]]:
    """Token ids and loss mask of every turn."""
    reserved = vocabulary.n_vocab
    segments = [
        part
        for role, text in zip(roles, texts, strict=True)
        for part in ([reserved], vocabulary.encode_ordinary(escape(role)), [reserved + 1], vocabulary.encode_ordinary(escape(text)), [reserved + 2])
    ]
    ends = np.cumsum([len(x) for x in segments])
    ids = np.concatenate([np.zeros(0, np.int32), *(np.asarray(x, np.int32) for x in segments)])
    learned = np.array([role == LEARNED_ROLE for role in roles], np.int64)
    steps = np.zeros(len(ids) + 1, np.int64)
    np.add.at(steps, ends[2::5], learned)
    np.add.at(steps, ends[3::5], -learned)
    mask = np.cumsum(steps)[:-1].astype(np.int8)
    cuts = ends[4::5][:-1]
    return list(zip(np.split(ids, cuts), np.split(mask, cuts), strict=True)) if roles else []


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """One row per turn: ``conv_id, turn, start, ids, loss_mask, formatted``.

    ``vocabulary`` is the path of a file of byte-level ranks that every executor can read.
    ``start`` is the turn's first token in its conversation, whose turns follow each other by
    ``turn`` (nulls first), then role and text.  Null roles and texts count as empty,
    repeated rows are turns of their own, and rows with a null ``conv_id`` form one
    conversation.  Turns are encoded where they are read; only the running sum needs a
    conversation's rows together, and holds one of them at a time.
    """

    @F.pandas_udf("ids array<int>, loss_mask array<byte>, formatted string")
    def encode(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        own = encoding(vocabulary)
        turn, text_mark, end = MARKS
        for roles, texts in series:
            whole = [f"{turn}{escape(r)}{text_mark}{escape(t)}{end}" for r, t in zip(roles, texts, strict=True)]
            done = assemble(list(roles), list(texts), own)
            yield pd.DataFrame({"ids": [x for x, _ in done], "loss_mask": [x for _, x in done], "formatted": whole}, columns=["ids", "loss_mask", "formatted"])

    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    coded = filled.withColumn("made", encode("role", "text"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    length = F.size("made.ids").cast("long")
    return coded.select("conv_id", "turn", (F.sum(length).over(so_far) - length).alias("start"), "made.*")


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What formatted conversations hold, decoded from their ids and masks: one row per ``conv_id``.

    Turns and their total ``n_turns``, ``turns_sha256`` over role, line feed, text, line feed of
    every turn; ``loss_chars`` and ``loss_sha256`` of all text under the mask; and
    ``formatted_chars``.  A conversation streams through its task turn by turn.
    """
    fields = [("n_turns", "long"), ("turns_sha256", "string"), ("loss_chars", "long"), ("loss_sha256", "string"), ("formatted_chars", "long")]

    def digest(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoding(vocabulary)
        at, state = object(), None
        row = lambda: [at, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
        decode = lambda ids: unescape(own.decode_bytes(ids).decode())
        for frame in frames:
            rows = []
            for conv, ids, mask, text in zip(frame["conv_id"], frame["ids"], frame["loss_mask"], frame["formatted"], strict=True):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != at:
                    rows += [row()] if state else []
                    at, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                middle = int(np.flatnonzero(ids == own.n_vocab + 1)[0])
                learned = decode(ids[np.asarray(mask) == 1].tolist())
                state[0] += 1
                state[1].update(f"{decode(ids[1:middle].tolist())}\n{decode(ids[middle + 1 : -1].tolist())}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(text)
            yield pd.DataFrame(rows, columns=["conv_id", *(x for x, _ in fields)]).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([row()], columns=["conv_id", *(x for x, _ in fields)]).astype({"conv_id": "Int64"})

    schema = T.StructType([T.StructField("conv_id", T.LongType())])
    for name, kind in fields:
        schema = schema.add(name, kind)
    together = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return together.select("conv_id", "ids", "loss_mask", "formatted").mapInPandas(digest, schema)
