"""Made-up documents with odd rows, and the folder of vocabularies."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sha", "vel", "or", "an", "die", "é", "ñu"]


def prose(seed: int, words: int) -> list[str]:
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, very short, very long, repeated and unusual texts."""
    long = " ".join(prose(1, 30_000))
    return [None, "", " \n\t ", "one", "One one ONE", "x" * 5_000, long, long, "a b c \x1cd", "\U0001f600 ok\r\nok\r\n", " ".join(["same"] * 300), "<|endoftext|> it's “q’s” x̸= É"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts, with a repeated row, a null id and columns whose names operators use too."""
    rows = [(i, text, "x", 1) for i, text in enumerate(odd_texts)] + [(3, "one", "x", 1), (None, "no id", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, verdict string, matches int")
