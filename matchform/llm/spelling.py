"""Spelling variants: frequent words that differ by one letter, and the common form of each.

Two words are near if one inserted, deleted or replaced letter makes one of them the other.  They are found
by walking all words through one trie, kept as a table of edges, level by level: a state is a word, how
much of it is read, the node that it has reached and whether it has used up its one edit.  Each level joins
the states with the edges that leave their nodes; a state that reads a whole word with one edit has found a
neighbour.

A word's own way through the trie is known, so states begin where edits do.  They do so in its second half
only, and words are walked backwards too, which covers the first half: the few nodes near the root, where every word
would branch into every letter, are never visited.  An edge knows the letters after it, so a state that could
not go on is never made.

Words of ``LONG`` letters or more, such as repeated letters or encoded data, would need a level each letter.
They are joined on the hashes of all strings that leaving out one letter gives, which is as exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.plans.workspace import checkpoint_root, run_folder

#: ASCII letters and the block from À to ÿ.
WORD = "[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How much more frequent a word must be to count as the form of a near one.
FACTOR = 5
LONG = 48
#: Marks the end of a word in the trie.
END = "."


def words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in every text, with ASCII letters in lower case."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    # lower() would also change letters beyond ASCII
    small = F.when(plain, F.lower("word")).otherwise(F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return found.select("doc_id", small.alias("word"))


def _letter(text: str, at: Column | int) -> Column:
    return F.substring(F.col(text), F.lit(at) if isinstance(at, int) else at, F.lit(1))


def _walks(vocabulary: DataFrame) -> DataFrame:
    """Every word forwards and backwards: ``text`` with a mark of direction in front and of its end, and where edits begin."""
    size = F.length("word")
    half = F.floor(size / 2).cast("int")
    forwards = F.struct(F.concat(F.lit(">"), "word", F.lit(END)).alias("text"), (half + 1).alias("from"))
    backwards = F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit(END)).alias("text"), (size - half + 1).alias("from"))
    return vocabulary.select(F.inline(F.array(forwards, backwards)))


def _word_of(text: str) -> Column:
    inner = F.substring(F.col(text), F.lit(2), F.length(text) - 2)
    return F.when(F.col(text).startswith(">"), inner).otherwise(F.reverse(inner))


def _edges(walks: DataFrame, first: int) -> DataFrame:
    """The trie from depth ``first`` on: ``depth``, ``node`` (the letters up to it), ``letter`` and ``next``, the letters after it."""
    at = F.explode(F.sequence(F.lit(first), F.length("text") - 1)).alias("depth")
    steps = walks.select("text", at).select(
        "depth", F.substring(F.col("text"), F.lit(1), F.col("depth")).alias("node"), _letter("text", F.col("depth") + 1).alias("letter"), _letter("text", F.col("depth") + 2).alias("after")
    )
    return steps.groupBy("depth", "node", "letter").agg(F.array_join(F.collect_set("after"), "").alias("next"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level down, from ``text``, ``read`` (how many of its letters), ``node`` and ``edited``."""
    ahead = states.select("*", *[_letter("text", F.col("read") + i).alias(f"here{i}") for i in (1, 2, 3)])
    here, second, third = (F.col(f"here{i}") for i in (1, 2, 3))
    letter, done = F.col("letter"), F.col("letter") == END

    def then(coming: Column) -> Column:
        return F.instr(F.col("next"), coming) > 0

    same = F.col("edited") & (letter == here) & (done | then(second))
    fresh = ~F.col("edited") & (letter != here)
    replaced = fresh & ~done & (here != END) & then(second)
    inserted = fresh & ~done & then(here)
    deleted = fresh & (here != END) & (letter == second) & (done | then(third))
    moved = ahead.join(edges.drop("depth"), "node").where(same | replaced | inserted | deleted)
    read = F.array(F.when(same | replaced, F.col("read") + 1), F.when(inserted, F.col("read")), F.when(deleted, F.col("read") + 2))
    return moved.select("text", F.concat("node", "letter").alias("node"), F.explode(F.array_compact(read)).alias("read")).select("text", "read", "node", F.lit(True).alias("edited"))


def _short_neighbours(vocabulary: DataFrame) -> DataFrame:
    spark = vocabulary.sparkSession
    shortest, longest = vocabulary.agg(F.min(F.length("word")), F.max(F.length("word"))).first()
    if shortest is None:
        return spark.createDataFrame([], "word string, near string")
    folder = run_folder(spark, "spelling")
    walks, first = _walks(vocabulary), shortest // 2 + 1
    _edges(walks, first).write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")
    edited = None
    for depth in range(first, longest + 2):
        own = walks.where((F.col("from") <= depth) & (F.length("text") > depth))
        states = own.select("text", F.lit(depth).alias("read"), F.substring("text", 1, depth).alias("node"), F.lit(False).alias("edited"))
        if edited is not None:
            states = states.unionByName(edited.where(~F.col("node").endswith(END)))
        _step(states, edges.where(F.col("depth") == depth)).write.parquet(f"{folder}/states/depth={depth + 1}")
        edited = spark.read.parquet(f"{folder}/states/depth={depth + 1}")
    found = spark.read.parquet(f"{folder}/states").where(F.col("node").endswith(END))
    return found.select(_word_of("text").alias("word"), _word_of("node").alias("near"))


def shortened(word: str) -> np.ndarray:
    """Hashes of ``word`` and of every string that is left when one letter of it is taken out."""
    letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.cumprod(np.full(len(letters), base))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(letters * powers)])
    back = np.uint64(pow(int(base), -1, 1 << 64))  # moves the letters behind a gap up by one
    without = sums[:-1] + (sums[-1] - sums[1:]) * back
    return np.unique(np.append(without, sums[-1])).view(np.int64)


def _long_neighbours(vocabulary: DataFrame) -> DataFrame:
    @F.pandas_udf("array<long>")
    def keys(series: pd.Series) -> pd.Series:
        return series.map(shortened)

    keyed = vocabulary.select("word", F.explode(keys("word")).alias("key"))
    pairs = keyed.join(keyed.withColumnRenamed("word", "near"), "key").where("word <> near")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(vocabulary: DataFrame) -> DataFrame:
    """``word`` and ``near`` for all pairs of distinct words in ``vocabulary`` that one edit parts, both ways round."""
    short = vocabulary.where(F.length("word") <= LONG)
    long = vocabulary.where(F.length("word") >= LONG)
    return _short_neighbours(short).unionByName(_long_neighbours(long)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.  Counts grow on the way, so it does end."""
    at = forms.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = at.join(on, "root", "left").checkpoint()
        at = moved.select("word", F.coalesce("further", "root").alias("root"))
        if moved.where("further is not null").isEmpty():
            return at


def variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, factor: int = FACTOR) -> DataFrame:
    """Groups the spellings of ``words`` (a column ``word``, one row per occurrence; nulls don't count).

    One row per distinct word of at least ``least_letters`` letters that occurs ``least_count`` times: ``word``; ``form``, its
    most frequent near word (the first in code-point order among equals), if that occurs ``factor`` times as
    often, else null; ``root``, where following forms ends (the word itself if it has none); ``n``, how
    often it occurs; ``n_near``, its number of near words; and ``form_n``, how often its form occurs.
    """
    checkpoint_root(words.sparkSession)
    known = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    known = known.where(F.col("n") >= least_count).checkpoint()
    near = neighbours(known.select("word")).join(known.withColumnRenamed("word", "near"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= factor * F.col("n")
    forms = known.join(best, "word", "left").select(
        "word", F.when(often, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, -F.col("best.less")).alias("form_n")
    ).checkpoint()
    found = forms.join(_roots(forms), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
