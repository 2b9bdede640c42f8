"""Data-quality tables over the landed documents.

All of them work on thin per-landing projections (ids, timestamps, a few
header fields, a content fingerprint), so the only shuffles carry small rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.codes import batting_first, first_date
from matchform.operators import documents as docs_ops
from matchform.operators import matches
from matchform.operators.lookups import small_side, with_country


def document_cities(docs: DataFrame, venues: DataFrame) -> DataFrame:
    """Every venue city as written, its document count and whether the lookup knows it.

    Counted over current well-formed documents.  The per-city count is map-side
    combined, so one hot city does not overload a task.
    """
    landed = docs_ops.landed_documents(docs).select(
        "match_id", "path", "received_at", F.col("info.city").alias("city"), docs_ops.is_malformed().alias("malformed")
    )
    current = docs_ops.latest(landed).where(~F.col("malformed"))
    counts = current.groupBy("city").agg(F.count(F.lit(1)).alias("documents"))
    return with_country(counts, venues).select(
        "city", "documents", "country", F.col("country").isNotNull().alias("mapped")
    )


def fingerprint() -> F.Column:
    """SHA-256 of a document's info and innings as JSON.

    Field names are written and null fields omitted, so a null versus a value
    and an empty list versus an absent one give different fingerprints.
    """
    return F.sha2(F.to_json(F.struct("info", "innings")), 256)


def redelivery_changes(docs: DataFrame) -> DataFrame:
    """Matches that landed more than once, and whether the content changed.

    ``changed`` compares the latest landing with the earliest one.  Ids are counted first,
    so only documents that landed again are turned into text and hashed.
    """
    landed = docs_ops.landed_documents(docs)
    again = landed.groupBy("match_id").count().where("count > 1").select("match_id")
    landed = landed.join(small_side(again), "match_id", "left_semi").select(
        "match_id", "path", "received_at", fingerprint().alias("fp")
    )
    agg = landed.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.max_by("fp", F.struct("received_at", "path")).alias("last_fp"),
        F.min_by("fp", F.struct("received_at", "path")).alias("first_fp"),
    )
    return agg.where(F.col("landings") > 1).select(
        "match_id",
        "landings",
        "first_received",
        "last_received",
        (F.col("last_fp") != F.col("first_fp")).alias("changed"),
    )


def late_arrivals(docs: DataFrame, lag_days: int = 14) -> DataFrame:
    """Current documents whose match first landed more than ``lag_days`` after play.

    ``lag`` counts whole days from the first listed date to the calendar day
    of the match's first landing (over all its landings).
    """
    landed = docs_ops.landed_documents(docs).select(
        "match_id",
        "path",
        "received_at",
        docs_ops.is_malformed().alias("malformed"),
        first_date(F.col("info.dates")).alias("match_date"),
    )
    w = Window.partitionBy("match_id")
    ranked = landed.select(
        "*",
        F.min("received_at").over(w).alias("first_received"),
        F.row_number().over(w.orderBy(F.col("received_at").desc(), F.col("path").desc())).alias("_rank"),
    )
    lag = F.datediff(F.to_date("first_received"), F.col("match_date"))
    return (
        ranked.where((F.col("_rank") == 1) & ~F.col("malformed") & F.col("match_date").isNotNull())
        .select("match_id", "match_date", "first_received", lag.cast("int").alias("lag"))
        .where(F.col("lag") > lag_days)
    )


def daily_arrivals(docs: DataFrame) -> DataFrame:
    """Landed files, new matches, re-deliveries and malformed files per landing day."""
    landed = docs_ops.landed_documents(docs).select(
        "match_id", "path", "received_at", F.col("info").isNull().alias("malformed")
    )
    w = Window.partitionBy("match_id").orderBy("received_at", "path")
    flagged = landed.select(
        F.to_date("received_at").alias("day"),
        (F.row_number().over(w) == 1).alias("is_new"),
        "malformed",
    )
    agg = flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("is_new").alias("new_matches"),
        F.count_if("malformed").alias("malformed"),
    )
    return agg.select(
        "day", "files", "new_matches", (F.col("files") - F.col("new_matches")).alias("redeliveries"), "malformed"
    )


def rejection_summary(verdict: DataFrame) -> DataFrame:
    """Quarantined documents per rejection reason and landing month."""
    return (
        verdict.where(F.col("reason").isNotNull())
        .groupBy("reason", F.trunc(F.to_date("received_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def compact_summary(current: DataFrame) -> DataFrame:
    """Per current document: malformed flag, innings count and delivery count."""
    from matchform.functions.scoring import document_deliveries

    malformed = docs_ops.is_malformed()
    return current.select(
        "match_id",
        "path",
        "received_at",
        malformed.alias("malformed"),
        F.when(~malformed, F.size("innings")).cast("int").alias("innings_count"),
        F.when(malformed, F.lit(0).cast("bigint")).otherwise(document_deliveries(F.col("innings"))).alias(
            "deliveries"
        ),
    )


def base_table_conflicts(docs: DataFrame, venues: DataFrame) -> DataFrame:
    """Base rows that the document they were built from contradicts: ``match_id`` and ``conflict``, one row for each.

    The base table codes names without checking them, so these pass silently: ``toss_winner`` and ``match_winner``
    (the name is neither team), ``batting_order`` (an innings is listed under another side than the toss
    implies) and ``score`` (the winner has not scored more runs).  A match may have several.
    """
    info, innings = F.col("info"), F.col("innings")
    names = {
        "_toss": info["toss"]["winner"],
        "_winner": info["outcome"]["winner"],
        "_first": F.get(innings, 0)["team"],
        "_second": F.get(innings, 1)["team"],
    }
    verdict = matches.verdicts(docs, venues, carry=[value.alias(name) for name, value in names.items()])
    base = matches.base_rows(verdict, carry=list(names))

    def a_team(name: str) -> Column:
        return F.coalesce((F.col(name) == F.col("team_0")) | (F.col(name) == F.col("team_1")), F.lit(False))

    side_0_first = batting_first(F.col("toss_winner"), F.col("toss_decision")) == 0
    first = F.when(side_0_first, F.col("team_0")).otherwise(F.col("team_1"))
    second = F.when(side_0_first, F.col("team_1")).otherwise(F.col("team_0"))
    won = F.when(F.col("result") == 0, F.col("runs_0") > F.col("runs_1")).otherwise(F.col("runs_1") > F.col("runs_0"))
    conflicts = {
        "toss_winner": ~a_team("_toss"),
        "match_winner": ~a_team("_winner"),
        "batting_order": ~(first.eqNullSafe(F.col("_first")) & second.eqNullSafe(F.col("_second"))),
        "score": ~won,
    }
    found = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in conflicts.items()]))
    return base.select("match_id", F.explode(found).alias("conflict"))


def venue_city_repairs(docs: DataFrame, venues: DataFrame) -> DataFrame:
    """What each unknown spelling of a city stands for, and what it costs the base table.

    One row per city in current documents that the lookup doesn't list: its ``documents``; ``known_city`` and
    ``country``, the listed city (the first by code point) that is the same but for letter case, outer white space and
    composed or decomposed letters; and ``lost_matches``, the base rows that listing the city as written would add.
    """

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        """A spelling without case, outer space and Unicode form."""

        def same(name: str | None) -> str | None:
            return name and unicodedata.normalize("NFC", unicodedata.normalize("NFD", name.strip()).casefold())

        return names.map(same)

    unknown = document_cities(docs, venues).where("city is not null and not mapped").select("city", "documents")
    listed = venues.groupBy(plain("city").alias("_plain")).agg(F.min(F.struct("city", "country")).alias("_known"))
    repaired = unknown.withColumn("_plain", plain("city")).join(small_side(listed), "_plain", "left")
    # with every unknown city listed, the documents that only lacked it make a row
    every = venues.select("city", "country").unionByName(unknown.select("city", F.lit("").alias("country")))
    verdict = matches.verdicts(docs, every)
    gained = matches.base_rows(verdict, carry=["city"]).where("country = ''").groupBy("city").agg(F.count(F.lit(1)).alias("lost_matches"))
    return repaired.join(gained, "city", "left").select(
        "city", "documents", F.col("_known.city").alias("known_city"), F.col("_known.country").alias("country"), F.coalesce("lost_matches", F.lit(0)).alias("lost_matches")
    )
