"""Features free of hindsight: each match seen with only what had landed before its day.

A feature table built today knows corrections and late documents that a prediction made on the
morning of a match could not have used.  Here every landed version of a match counts from the day after it
landed (and after the match) until the day after another version replaced it.  A team's history is then a stream of
additions and removals, and the sums just before a match day are running sums over that stream, in the same
bucketed window as the feature table's: no match meets its history in pairs.

A measure that joins days after its match has already faded by then, so its share is scaled at the
day it joins or leaves.  Removals of faded values leave rounding errors behind, so whole-number
sums without decay run along and say which denominators are 0.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators import form, matches
from matchform.operators.decay import DEFAULT_BUCKET_DAYS, DEFAULT_HALF_LIFE, prior_sums
from matchform.plans.workspace import checkpoint_root
from matchform.schemas import MEASURES


def version_spans(docs: DataFrame, venues: DataFrame) -> DataFrame:
    """The base rows of all landed versions that changed their match, with the days on which each was known.

    Columns: ``row`` (null where the version makes no base row), ``since``, the first match day that could know
    it, and ``until``, the first that knew a later version (null for the current one).
    """
    order = Window.partitionBy("match_id").orderBy("received_at", "path")
    versions = matches.base_versions(docs, venues).withColumn("_before", F.lag("row").over(order))
    changed = versions.where(~F.col("row").eqNullSafe(F.col("_before")))
    known = F.date_add(F.to_date("received_at"), 1)
    played = F.date_add(F.col("row.start_date"), 1)
    since = F.when(known.isNotNull(), F.greatest(known, played))
    return changed.select("row", since.alias("since"), F.lead(known).over(order).alias("until"))


def _faded(value: Column, at: str, half_life: float) -> Column:
    days = F.datediff(F.col(at), F.col("start_date")).cast("double")
    return value.cast("double") * F.pow(F.lit(2.0), -days / F.lit(float(half_life)))


def _own_versions(rows: DataFrame, base: DataFrame, half_life: float) -> DataFrame:
    """What matches would find of their own earlier versions, which were once dated before their day."""
    day = base.select("match_id", F.col("start_date").alias("_day"), F.col("team_0").alias("_t0"), F.col("team_1").alias("_t1"))
    replaced = rows.where("until is not null").drop("team_0", "team_1", "home_adv_0", "result", "side")
    found = replaced.join(day, "match_id").where("since <= _day and until > _day and (team = _t0 or team = _t1)")
    return found.select(
        "match_id",
        F.when(F.col("team") == F.col("_t0"), 0).otherwise(1).alias("side"),
        *[(-_faded(F.col(m), "_day", half_life)).alias(m) for m in MEASURES],
        *[(-F.col(m).cast("double")).alias(f"n_{m}") for m in form.DENOMINATORS],
    )


def features_as_known(
    docs: DataFrame,
    venues: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Every base match with the features that could be known before its day.

    ``known_matches_n`` counts the earlier matches of side ``n`` whose documents had landed.  Ratios are null
    where a denominator is 0; no match is left out.
    """
    checkpoint_root(docs.sparkSession)
    spans = version_spans(docs, venues).where("row is not null").checkpoint()
    base = spans.where("until is null").select("row.*")
    seen = spans.where("since is not null and (until is null or until > since)").select("row.*", "since", "until")
    rows = form.measure_rows_with_match(seen, ["since", "until"])

    counts = [f"n_{m}" for m in form.DENOMINATORS]
    changes = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    steps = rows.select("*", F.inline(changes)).where("day is not null").select(
        "day",
        "team",
        F.lit(0).alias("_seq"),
        "match_id",
        *[_faded(F.col("sign") * F.col(m), "day", half_life).alias(m) for m in MEASURES],
        *[(F.col("sign") * F.col(m)).cast("double").alias(f"n_{m}") for m in form.DENOMINATORS],
    )
    matches_at = form.measure_rows_with_match(base).select(
        F.col("start_date").alias("day"),
        "team",
        F.lit(1).alias("_seq"),
        "match_id",
        "side",
        *[F.lit(0.0).alias(m) for m in (*MEASURES, *counts)],
    )
    sums = {f"s_{m}": (m, half_life) for m in MEASURES} | {f"s_{n}": (n, math.inf) for n in counts}
    known = prior_sums(
        steps.unionByName(matches_at, allowMissingColumns=True), sums, date_col="day", order_cols=("_seq", "match_id"), bucket_days=bucket_days
    ).where("_seq = 1")
    measures = [*MEASURES, *counts]
    parts = known.select("match_id", "side", *[F.col(f"s_{m}").alias(m) for m in measures]).unionByName(_own_versions(rows, base, half_life))
    wide = parts.groupBy("match_id").agg(
        *[F.sum(F.when(F.col("side") == n, F.col(m))).alias(f"{m}_{n}") for n in (0, 1) for m in measures]
    )
    exact = {f"{m}_{n}": F.when(F.col(f"n_{m}_{n}") > 0, F.col(f"{m}_{n}")) for n in (0, 1) for m in form.DENOMINATORS}
    named = form.with_home_advantage(base).join(wide, "match_id").withColumns(exact)

    def side(n: int, home: Column) -> list[Column]:
        return [F.col(f"n_matches_{n}").cast("bigint").alias(f"known_matches_{n}"), home.cast("int").alias(f"home_adv_{n}"), *form.ratio_columns(n)]

    return named.select("match_id", "start_date", "team_0", "team_1", *side(0, F.col("home_adv_0")), *side(1, -F.col("home_adv_0")), "result")
