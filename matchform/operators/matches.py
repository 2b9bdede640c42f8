"""Documents -> match headers, the quarantine table and the base table.

Every check and score of a document is a projection of its own row, so the
whole assessment runs before the dedup shuffle and only ~20 scalar columns per
document cross it.  The venue lookup is a broadcast join after the dedup.

A decided document (``info.outcome.winner`` present) must pass, in order:
``bad_teams`` (two different team names), ``innings_count`` (exactly two
innings), ``empty_innings`` (both have an over numbered below 50),
``unknown_city`` (the city is a venue of the lookup, spelled exactly),
``bad_date`` (a valid ``yyyy-mm-dd`` first date) and ``missing_event``.  A
document that did not parse is ``malformed`` whatever its outcome.  Undecided
documents and unknown toss decisions are never rejected: they simply make no
base row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform import schemas
from matchform.functions import codes, scoring
from matchform.operators import documents as docs_ops
from matchform.operators.lookups import with_country

MIN_YEAR = 2022


def _card(team: Column, counted: Column, extras: bool) -> Column:
    """The scorecard fields that a base row is made of."""
    card = scoring.card_of_counted(team, counted)
    return F.struct(*(card[x].alias(x) for x in ("runs", "wickets", "deliveries", *(("extras",) if extras else ()))))


def _no_counted_over(innings: Column) -> Column:
    return ~F.coalesce(F.exists(innings["overs"], lambda o: o["over"] < scoring.MAX_OVERS), F.lit(False))


def _assess_row(extras: bool) -> list[Column]:
    info = F.col("info")
    teams = info["teams"]
    sorted_teams = F.col("_sorted_teams")
    t0 = F.get(sorted_teams, 0)
    t1 = F.get(sorted_teams, 1)
    teams_ok = F.coalesce(
        (F.size(teams) == 2) & t0.isNotNull() & t1.isNotNull() & (t0 != t1), F.lit(False)
    )
    innings = F.col("innings")
    toss_winner = codes.side_code(info["toss"]["winner"], t1)
    toss_decision = codes.decision_code(info["toss"]["decision"])
    return [
        docs_ops.is_malformed().alias("malformed"),
        info["outcome"]["winner"].isNotNull().alias("decided"),
        teams_ok.alias("teams_ok"),
        F.coalesce(F.size(F.col("innings")), F.lit(0)).alias("innings_count"),
        (_no_counted_over(F.get(innings, 0)) | _no_counted_over(F.get(innings, 1))).alias("has_empty_innings"),
        info["city"].alias("city"),
        codes.first_date(info["dates"]).alias("start_date"),
        info["event"]["name"].alias("event"),
        t0.alias("team_0"),
        t1.alias("team_1"),
        toss_winner.alias("toss_winner"),
        toss_decision.alias("toss_decision"),
        codes.side_code(info["outcome"]["winner"], t1).alias("result"),
        _card(F.col("_team_a"), F.col("_overs_a"), extras).alias("first_card"),
        _card(F.col("_team_b"), F.col("_overs_b"), extras).alias("second_card"),
    ]


def assess(docs: DataFrame, min_year: int = MIN_YEAR, extras: bool = False, carry: Sequence[Column] = ()) -> DataFrame:
    """Check every landed ``.json`` document and score those that can make a base row.

    These are decided, with a known toss decision and a first date in ``min_year`` or later;
    the others get zero cards, which nothing reads.

    Keeps ``match_id, path, received_at``, the per-document verdict inputs and ``carry``, named
    values of ``info`` and ``innings``; nested arrays are reduced to two scorecard structs.  The counted overs of
    both innings and the sorted team names are projected first, so each is
    computed once per document.
    """
    landed = docs_ops.landed_documents(docs)
    innings, info = F.col("innings"), F.col("info")
    scored = (
        info["outcome"]["winner"].isNotNull()
        & codes.decision_code(info["toss"]["decision"]).isNotNull()
        & (codes.first_date(info["dates"]) >= F.lit(dt.date(min_year, 1, 1)))
    )
    staged = landed.select(
        "match_id",
        "path",
        "received_at",
        "info",
        "innings",
        F.array_sort(F.col("info")["teams"]).alias("_sorted_teams"),
        F.get(innings, 0)["team"].alias("_team_a"),
        F.when(scored, scoring.counted_overs(F.get(innings, 0)["overs"])).alias("_overs_a"),
        F.get(innings, 1)["team"].alias("_team_b"),
        F.when(scored, scoring.counted_overs(F.get(innings, 1)["overs"])).alias("_overs_b"),
    )
    return staged.select("match_id", "path", "received_at", *_assess_row(extras), *carry)


def rejection_reason() -> Column:
    """The first failing check of an assessed document joined to its country."""
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(~F.col("decided"), F.lit(None).cast("string"))
        .when(~F.col("teams_ok"), F.lit("bad_teams"))
        .when(F.col("innings_count") != 2, F.lit("innings_count"))
        .when(F.col("has_empty_innings"), F.lit("empty_innings"))
        .when(F.col("country").isNull(), F.lit("unknown_city"))
        .when(F.col("start_date").isNull(), F.lit("bad_date"))
        .when(F.col("event").isNull(), F.lit("missing_event"))
    )


def verdicts(
    docs: DataFrame, venues: DataFrame, min_year: int = MIN_YEAR, extras: bool = False, carry: Sequence[Column] = ()
) -> DataFrame:
    """Current version of each match with its country and rejection ``reason``.

    ``base_rows`` must not ask for earlier years than ``min_year``: their matches aren't scored.
    """
    current = docs_ops.latest(assess(docs, min_year, extras, carry))
    return with_country(current, venues).withColumn("reason", rejection_reason())


def rejected(verdict: DataFrame) -> DataFrame:
    """Quarantine rows ``match_id, reason`` of assessed documents."""
    return verdict.where(F.col("reason").isNotNull()).select("match_id", "reason")


def _makes_row(min_year: int) -> Column:
    return (
        F.col("decided")
        & F.col("reason").isNull()
        & F.col("toss_decision").isNotNull()
        & (F.col("start_date") >= F.lit(dt.date(min_year, 1, 1)))
    )


def _base_columns() -> tuple[list[Column | str], Callable[[int, str], Column]]:
    """The base table's columns, and the function that makes a side's part of its scorecard."""
    bat_first = codes.batting_first(F.col("toss_winner"), F.col("toss_decision"))

    def line(side: int, field: str) -> Column:
        first = F.col("first_card")[field]
        second = F.col("second_card")[field]
        return F.when(bat_first == side, first).otherwise(second).cast("bigint").alias(f"{field}_{side}")

    return [
        "match_id",
        "country",
        "start_date",
        "event",
        "team_0",
        "team_1",
        F.col("toss_winner").cast("int").alias("toss_winner"),
        F.col("toss_decision").cast("int").alias("toss_decision"),
        *(line(side, field) for side in (0, 1) for field in ("runs", "wickets", "deliveries")),
        F.col("result").cast("int").alias("result"),
    ], line


def base_rows(
    verdict: DataFrame, min_year: int = MIN_YEAR, extras: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Base-table rows of assessed documents that pass every rule.

    Decided, no rejection, a known toss decision and a first date in
    ``min_year`` or later.  The side batting first (toss winner XOR decision)
    gets the first listed innings, the other side the second.  ``carry`` names
    further columns of ``verdict`` to keep.
    """
    columns, line = _base_columns()
    more = [line(side, "extras") for side in (0, 1)] if extras else []
    return verdict.where(_makes_row(min_year)).select(*columns, *more, *carry)


def base_versions(docs: DataFrame, venues: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Every landing with the base row that it gives by itself.

    Columns ``match_id, received_at, path`` and ``row``, a struct of the base table's
    columns, null where the document makes none.
    """
    landed = with_country(assess(docs, min_year), venues).withColumn("reason", rejection_reason())
    columns, _ = _base_columns()
    return landed.select("match_id", "received_at", "path", F.when(_makes_row(min_year), F.struct(*columns)).alias("row"))


def base_table(docs: DataFrame, venues: DataFrame, min_year: int = MIN_YEAR, extras: bool = False) -> DataFrame:
    """One row per usable decided match (see the module docstring for the rules).

    With ``extras``, the runs each side got as extras follow as ``extras_0`` and ``extras_1``.
    """
    return base_rows(verdicts(docs, venues, min_year, extras), min_year, extras)


def strict_base_table(docs: DataFrame, venues: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The base table, failing the job at the first rejected document.

    The failure message names the match and the reason:
    ``invalid match <match_id>: <reason>``.  The check sits in a filter ahead of
    the projection, so column pruning cannot remove it.
    """
    verdict = verdicts(docs, venues, min_year)
    checked = verdict.where(
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid match "), F.col("match_id"), F.lit(": "), F.col("reason"))),
        ).isNull()
    )
    return base_rows(checked, min_year)


def match_header(docs: DataFrame) -> DataFrame:
    """One header row per current well-formed document, fields as written."""
    landed = docs_ops.landed_documents(docs)
    info = F.col("info")
    header = landed.select(
        "match_id",
        "path",
        "received_at",
        docs_ops.is_malformed().alias("_malformed"),
        info["city"].alias("city"),
        codes.first_date(info["dates"]).alias("first_date"),
        F.coalesce(F.size(info["dates"]), F.lit(0)).alias("n_dates"),
        info["event"]["name"].alias("event"),
        info["toss"]["winner"].alias("toss_winner"),
        info["toss"]["decision"].alias("toss_decision"),
        info["outcome"]["winner"].alias("winner"),
        info["outcome"]["result"].alias("result"),
        F.size(F.col("innings")).alias("innings_count"),
    )
    return (
        docs_ops.latest(header)
        .where(~F.col("_malformed"))
        .select(
            "match_id",
            "city",
            "first_date",
            "n_dates",
            "event",
            "toss_winner",
            "toss_decision",
            "winner",
            "result",
            "innings_count",
        )
    )


def conform_base(df: DataFrame) -> DataFrame:
    """Cast a stored base table to the declared column types and order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BASE.fields])
