"""Landed documents -> the current version of each match.

A match id can land several times (re-deliveries, corrections).  The current
version is the landing with the latest ``received_at`` (ties broken by the
larger path, so the choice is deterministic).  Files still being written end
in ``.json.part`` and are not documents.

Scale notes: the dedup is one shuffle on ``match_id``, a near-unique key, so it
cannot skew.  Callers that only need per-match scalars should project those
first (``latest(assess(docs))``): the heavy nested arrays then never cross the
shuffle.  Callers that need the arrays use ``current_documents``, which finds the replaced
landings by their names alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.lookups import small_side
from matchform.plans.workspace import checkpoint_root

#: What names one landing.
LANDING = ["match_id", "received_at", "path"]


def match_id(path: Column) -> Column:
    """The file name without ``.json``."""
    return F.regexp_extract(path, r"([^/]*)\.json$", 1)


def landed_documents(docs: DataFrame) -> DataFrame:
    """Rows whose path ends in ``.json``, with ``match_id`` in front.

    Input that already carries ``match_id`` (the compacted copy) keeps it.
    """
    landed = docs.where(F.col("path").endswith(".json"))
    if "match_id" in docs.columns:
        return landed
    return landed.select(match_id(F.col("path")).alias("match_id"), *docs.columns)


def latest(df: DataFrame, key: str = "match_id") -> DataFrame:
    """Keep, per ``key``, the row with the latest ``received_at`` (then path)."""
    w = Window.partitionBy(key).orderBy(F.col("received_at").desc(), F.col("path").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_current(df: DataFrame, already_current: bool = False, key: str = "match_id") -> DataFrame:
    """``latest(df)``, or ``df`` as it is when it already holds one current row per key.

    The compacted document copy holds exactly one version per match, so
    tables built from it skip the dedup shuffle.
    """
    return df if already_current else latest(df, key)


def landings(landed: DataFrame) -> DataFrame:
    """One thin row per landing: what names it, ``keep`` (it is its match's latest) and ``copies``, its number of rows."""
    order = Window.partitionBy("match_id").orderBy(F.col("received_at").desc(), F.col("path").desc())
    copies = F.count(F.lit(1)).over(Window.partitionBy(*LANDING))
    return landed.select(*LANDING).select(*LANDING, (F.rank().over(order) == 1).alias("keep"), copies.alias("copies"))


def kept_landings(landed: DataFrame, marked: DataFrame) -> DataFrame:
    """The rows of ``landed`` that ``marked`` (as ``landings`` gives them) keeps, one for each landing.

    Few landings are ever replaced, so those are taken out by a join with their names, and the
    nested innings of all others stay where they were read.  Only more of them than a broadcast may hold, or
    rows that repeat a landing, are shuffled.
    """
    checkpoint_root(landed.sparkSession)
    marked = marked.checkpoint()

    def named(rows: DataFrame, how: str) -> DataFrame:
        names = small_side(rows.select(*[F.col(c).alias(f"_{c}") for c in LANDING]).distinct())
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LANDING]
        return landed.join(names, same, how)

    kept = named(marked.where("not keep or copies > 1"), "left_anti")
    repeated = marked.where("keep and copies > 1")
    return kept if repeated.isEmpty() else kept.unionByName(latest(named(repeated, "left_semi")))


def current_documents(docs: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """The current version of every landed match document, for callers that need large columns.

    ``columns`` picks what is returned (default: all) besides ``match_id``, ``path`` and ``received_at``.
    """
    landed = landed_documents(docs)
    if columns is not None:
        landed = landed.select("match_id", "path", "received_at", *columns)
    return kept_landings(landed, landings(landed))


def well_formed(df: DataFrame) -> DataFrame:
    """Documents that parsed: ``info`` and ``innings`` are both present."""
    return df.where(F.col("info").isNotNull() & F.col("innings").isNotNull())


def is_malformed() -> Column:
    return F.col("info").isNull() | F.col("innings").isNull()
