"""Nested documents -> deliveries, overs, innings scorecards, fall of wickets.

All of these read the current well-formed version of each match.  Tables
that reduce a document (per-innings scorecards, per-over summaries) score
every landing inside its own row first and only then drop superseded
landings, so the dedup shuffle on ``match_id`` carries small arrays of
numbers instead of the nested innings; the fall of wickets is reduced the
same way, to the short list of wicket balls of each innings.  The
ball-level ``deliveries`` table is as large as the input, so it takes out superseded
landings by name first, which leaves the innings where they were read, and explodes after.

Every table takes ``already_current=True`` for input that already holds one
current version per match (the compacted document copy); the dedup shuffle is
then skipped, and each table is a map-only job over its input files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions import scoring
from matchform.operators import documents as docs_ops


def current_innings(docs: DataFrame, already_current: bool = False) -> DataFrame:
    """``match_id, innings`` of the current version of every well-formed match; the innings aren't shuffled."""
    columns = ["innings", docs_ops.is_malformed().alias("_malformed")]
    if already_current:
        current = docs_ops.landed_documents(docs).select("match_id", *columns)
    else:
        current = docs_ops.current_documents(docs, columns)
    return current.where(~F.col("_malformed")).select("match_id", "innings")


def innings_rows(docs: DataFrame, already_current: bool = False) -> DataFrame:
    """One row per listed innings: ``match_id, innings_no`` (from 1), ``inn``."""
    return current_innings(docs, already_current).select(
        "match_id", F.posexplode("innings").alias("_pos", "inn")
    ).select("match_id", (F.col("_pos") + 1).cast("int").alias("innings_no"), "inn")


def over_rows(docs: DataFrame, already_current: bool = False) -> DataFrame:
    """One row per listed over: ``match_id, innings_no, team, over_pos, over_no, ov``."""
    return innings_rows(docs, already_current).select(
        "match_id",
        "innings_no",
        F.col("inn.team").alias("team"),
        F.posexplode("inn.overs").alias("over_pos", "ov"),
    ).select(
        "match_id",
        "innings_no",
        "team",
        F.col("over_pos").cast("int").alias("over_pos"),
        F.col("ov.over").alias("over_no"),
        "ov",
    )


def deliveries(docs: DataFrame, already_current: bool = False) -> DataFrame:
    """One row per listed delivery with its innings, over and ball positions."""
    return over_rows(docs, already_current).select(
        "match_id",
        "innings_no",
        "team",
        "over_pos",
        "over_no",
        F.posexplode("ov.deliveries").alias("ball_pos", "d"),
    ).select(
        "match_id",
        "innings_no",
        "team",
        "over_pos",
        "over_no",
        F.col("ball_pos").cast("int").alias("ball_pos"),
        F.col("d.runs.total").alias("runs"),
        F.col("d.runs.extras").alias("extras"),
        F.col("d.wickets").isNotNull().alias("is_wicket"),
    )


def current_reduced(docs: DataFrame, reduced: Column, already_current: bool = False) -> DataFrame:
    """``match_id`` and ``_r``, a value computed per landing, for current well-formed documents.

    ``reduced`` is evaluated on every landing before the dedup, so only it
    crosses the shuffle.
    """
    landed = docs_ops.landed_documents(docs).select(
        "match_id",
        "path",
        "received_at",
        docs_ops.is_malformed().alias("_malformed"),
        reduced.alias("_r"),
    )
    current = docs_ops.keep_current(landed, already_current)
    return current.where(~F.col("_malformed")).select("match_id", "_r")


def per_innings(build) -> Column:
    """One array of all ``build(innings, innings_no)`` arrays over a document's innings.

    ``build`` returns an array of structs for one innings (``innings_no`` counts
    from 1); an innings that yields null contributes nothing.
    """
    arrays = F.transform(F.col("innings"), lambda inn, i: build(inn, (i + 1).cast("int")))
    return F.flatten(F.filter(arrays, lambda a: a.isNotNull()))


def _over_rows(inn: Column, innings_no: Column) -> Column:
    def one(o: Column, pos: Column) -> Column:
        s = scoring.over_stats(o)
        return F.struct(
            innings_no.alias("innings_no"),
            pos.cast("int").alias("over_pos"),
            o["over"].alias("over_no"),
            s["runs"].alias("runs"),
            s["wickets"].alias("wickets"),
            s["extras"].alias("extras"),
            s["deliveries"].alias("deliveries"),
        )

    return F.transform(inn["overs"], one)


def over_summary(docs: DataFrame, already_current: bool = False) -> DataFrame:
    """Per listed over: runs, wicket balls, extras and listed deliveries."""
    reduced = current_reduced(docs, per_innings(_over_rows), already_current)
    return reduced.select("match_id", F.inline("_r"))


def runs_by_over_number(docs: DataFrame, already_current: bool = False) -> DataFrame:
    """Scoring and dismissal rates per over number across all innings.

    A two-phase aggregate: partial sums per task, then a shuffle of at most one
    row per over number per task.
    """
    per_over = over_summary(docs, already_current)
    return (
        per_over.groupBy("over_no")
        .agg(
            F.count(F.lit(1)).alias("overs"),
            F.sum("runs").alias("runs"),
            F.sum("wickets").alias("wickets"),
            F.sum("extras").alias("extras"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select(
            "over_no",
            "overs",
            "runs",
            "wickets",
            "extras",
            "deliveries",
            (F.col("runs") / F.col("overs")).alias("run_rate"),
            (F.col("wickets") / F.col("overs")).alias("wicket_rate"),
        )
    )


def _card_columns(card) -> list:
    return [
        card["team"].alias("team"),
        card["runs"].alias("runs"),
        card["wickets"].alias("wickets"),
        card["overs"].alias("overs"),
        card["balls"].alias("balls"),
        card["deliveries"].alias("deliveries"),
        card["extras"].alias("extras"),
    ]


def _card_struct(card: Column, innings_no: Column, cutoff: Column | None = None) -> Column:
    head = [innings_no.alias("innings_no")]
    if cutoff is not None:
        head.append(cutoff.cast("int").alias("cutoff"))
    return F.struct(*head, *_card_columns(card))


def innings_scorecard(
    docs: DataFrame, max_overs: int = scoring.MAX_OVERS, already_current: bool = False
) -> DataFrame:
    """Scorecard of every listed innings over its overs numbered below ``max_overs``."""

    def cards(inn: Column, innings_no: Column) -> Column:
        return F.array(_card_struct(scoring.innings_card(inn, max_overs), innings_no))

    return current_reduced(docs, per_innings(cards), already_current).select("match_id", F.inline("_r"))


def scorecard_at_over(
    docs: DataFrame, cutoffs: Sequence[int] = (10, 20, 30, 40, 50), already_current: bool = False
) -> DataFrame:
    """Innings scorecards after each over cutoff (repeated cutoffs give one row)."""
    distinct = F.array(*[F.lit(c) for c in sorted({int(c) for c in cutoffs})])

    def cards(inn: Column, innings_no: Column) -> Column:
        return F.transform(
            distinct, lambda c: _card_struct(scoring.innings_card(inn, c), innings_no, c)
        )

    return current_reduced(docs, per_innings(cards), already_current).select("match_id", F.inline("_r"))


def _ball_lists(max_overs: int) -> Column:
    """Per innings, the listed balls of its overs numbered below ``max_overs``, in order."""

    def one(inn: Column) -> Column:
        counted = F.filter(inn["overs"], lambda o: (o["over"] < max_overs) & o["deliveries"].isNotNull())
        return F.flatten(
            F.transform(
                counted,
                lambda o: F.transform(
                    o["deliveries"],
                    lambda d, j: F.struct(
                        o["over"].alias("over_no"),
                        j.cast("int").alias("ball_pos"),
                        F.coalesce(d["runs"]["total"].cast("bigint"), F.lit(0).cast("bigint")).alias("runs"),
                        d["wickets"].isNotNull().alias("is_wicket"),
                    ),
                ),
            )
        )

    return F.transform(F.col("innings"), one)


def _wicket_rows(balls: Column) -> Column:
    """Flat list of wicket-ball structs over all innings, from the projected ball lists."""

    def per_innings(inn_balls: Column, i: Column) -> Column:
        inn_runs = F.transform(inn_balls, lambda x: x["runs"])
        at = F.filter(F.transform(inn_balls, lambda b, k: F.when(b["is_wicket"], k)), lambda k: k.isNotNull())
        return F.transform(
            at,
            lambda k, n: F.struct(
                (i + 1).cast("int").alias("innings_no"),
                (n + 1).cast("int").alias("wicket_no"),
                F.aggregate(F.slice(inn_runs, 1, k + 1), F.lit(0).cast("bigint"), lambda a, r: a + r).alias("score"),
                F.get(inn_balls, k)["over_no"].alias("over_no"),
                F.get(inn_balls, k)["ball_pos"].alias("ball_pos"),
            ),
        )

    # an innings without overs has no list, and one missing list would make the whole result null
    return F.flatten(F.filter(F.transform(balls, per_innings), lambda rows: rows.isNotNull()))


def fall_of_wickets(
    docs: DataFrame, max_overs: int = scoring.MAX_OVERS, already_current: bool = False
) -> DataFrame:
    """Score and ball of every dismissal ball within the first ``max_overs`` overs.

    ``score`` is the innings total up to and including the dismissal ball,
    over the listed balls of overs numbered below ``max_overs``.  Each landing
    is reduced in its own row to its short list of wicket balls, so only
    those small arrays cross the dedup shuffle, not the nested innings.  The
    flat ball lists are projected as a column of their own first, so they are
    built once per landing; the score at a wicket is a fold over the runs of
    the balls up to it.
    """
    landed = docs_ops.landed_documents(docs).select(
        "match_id",
        "path",
        "received_at",
        docs_ops.is_malformed().alias("_malformed"),
        _ball_lists(max_overs).alias("_balls"),
    )
    reduced = landed.select(
        "match_id", "path", "received_at", "_malformed", _wicket_rows(F.col("_balls")).alias("_r")
    )
    current = docs_ops.keep_current(reduced, already_current)
    return current.where(~F.col("_malformed")).select("match_id", F.inline("_r"))


def first_innings_cards(
    docs: DataFrame, cutoffs: Sequence[int] = (10, 20, 30, 40, 50), already_current: bool = False
) -> DataFrame:
    """Runs and wickets of each current document's first innings after each over cutoff.

    Columns ``match_id, cutoff, runs, wickets``; a document without innings
    gives no rows.  Cards are scored per landing, so only these few numbers
    cross the dedup shuffle.
    """
    distinct = F.array(*[F.lit(c) for c in sorted({int(c) for c in cutoffs})])
    first = F.get(F.col("innings"), 0)
    cards = F.when(
        first.isNotNull(),
        F.transform(
            distinct,
            lambda c: F.struct(
                c.cast("int").alias("cutoff"),
                scoring.innings_card(first, c)["runs"].alias("runs"),
                scoring.innings_card(first, c)["wickets"].alias("wickets"),
            ),
        ),
    )
    return current_reduced(docs, cards, already_current).select("match_id", F.inline("_r"))
