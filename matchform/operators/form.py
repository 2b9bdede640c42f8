"""Base table -> team perspective, pre-match form sums and the feature table.

Plan of the feature table: one scan of the base table, an ``inline`` that shows
each match from both sides (two rows per match, any number of teams), the
bucketed decay window of ``operators.decay`` (one shuffle on team and time
bucket), then one hash aggregate on ``match_id`` that puts both sides back on
one row.  No Python runs per row.

A match's own scores and result never reach its own features: the window frame
ends at the row before.  The usable-history filter runs after the sums, so a
dropped match still feeds later ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.codes import home_advantage, ratio, round_half_even
from matchform.operators.decay import (
    DEFAULT_BUCKET_DAYS,
    DEFAULT_HALF_LIFE,
    decayed_prior_sums,
    prior_sums,
)
from matchform.schemas import MEASURES, RATIOS

# Measures whose pre-match sums must be positive on both sides for a match to
# have usable history: the denominators of the ratios.
DENOMINATORS = ["wickets_lost", "deliveries_played", "wickets_taken", "deliveries_bowled", "matches"]

# What a match's row carries besides the side, the team and the sums.
MATCH_ATTRS = ["match_id", "start_date", "team_0", "team_1", "home_adv_0", "result"]


def _side(n: int) -> Column:
    m = 1 - n
    return F.struct(
        F.lit(n).alias("side"),
        F.col(f"team_{n}").alias("team"),
        F.col(f"team_{m}").alias("opponent"),
        F.col(f"runs_{n}").alias("runs_scored"),
        F.col(f"wickets_{n}").alias("wickets_lost"),
        F.col(f"deliveries_{n}").alias("deliveries_played"),
        F.col(f"runs_{m}").alias("runs_conceded"),
        F.col(f"wickets_{m}").alias("wickets_taken"),
        F.col(f"deliveries_{m}").alias("deliveries_bowled"),
    )


def team_perspective(base: DataFrame) -> DataFrame:
    """Two rows per base match, one per side, with own and opponent lines.

    Columns: ``match_id, start_date, side, team, opponent`` then the six lines,
    ``won`` and ``home_adv``.  One scan; no join.
    """
    rows = base.select(
        "match_id", "start_date", "country", "result", F.inline(F.array(_side(0), _side(1)))
    )
    return rows.select(
        "match_id",
        "start_date",
        F.col("side").cast("int").alias("side"),
        "team",
        "opponent",
        *[F.col(c).cast("bigint").alias(c) for c in MEASURES[:6]],
        (F.col("result") == F.col("side")).alias("won"),
        home_advantage(F.col("team"), F.col("opponent"), F.col("country")).alias("home_adv"),
    )


def measure_rows(base: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Team perspective with the eight numeric measures (wins and matches added)."""
    return team_perspective(base).select(
        "match_id",
        "start_date",
        "side",
        "team",
        *extra,
        *[F.col(c) for c in MEASURES[:6]],
        F.col("won").cast("bigint").alias("wins"),
        F.lit(1).cast("bigint").alias("matches"),
    )


def measure_form(
    base: DataFrame,
    measures: Sequence[str],
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Decayed sums over each team's earlier matches of any numbers recorded per side.

    ``measures`` names pairs of columns of ``base``: ``x`` stands for ``x_0`` and ``x_1``, its own or added
    ones.  One row per match, ``side`` and ``measure``, with the sum of the team's ``own`` numbers and that of
    its opponents'.  A null number adds nothing; a name given twice counts once.
    """
    names = list(dict.fromkeys(measures))
    sides = [
        F.struct(
            F.lit(n).alias("side"),
            F.col(f"team_{n}").alias("team"),
            *(F.coalesce(F.col(f"{x}_{s}").cast("double"), F.lit(0.0)).alias(f"_{who}_{i}") for i, x in enumerate(names) for who, s in (("own", n), ("opponent", 1 - n))),
        )
        for n in (0, 1)
    ]
    rows = base.select("match_id", "start_date", F.inline(F.array(*sides)))
    sums = decayed_prior_sums(
        rows, [f"_{who}_{i}" for i in range(len(names)) for who in ("own", "opponent")], half_life=half_life, bucket_days=bucket_days
    )
    pairs = [F.struct(F.lit(x).alias("measure"), F.col(f"_own_{i}").alias("own"), F.col(f"_opponent_{i}").alias("opponent")) for i, x in enumerate(names)]
    return sums.select("match_id", "side", "team", F.inline(F.array(*pairs)))


def team_form(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Per team and match, the eight decayed sums over the team's earlier matches."""
    sums = decayed_prior_sums(
        measure_rows(base), MEASURES, half_life=half_life, bucket_days=bucket_days
    )
    return sums.select(
        "match_id",
        "start_date",
        "side",
        "team",
        *[F.col(m).cast("double").alias(m) for m in MEASURES],
    )


def prior_totals(base: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Per team and match, plain career totals over the team's earlier matches."""
    sums = decayed_prior_sums(measure_rows(base), MEASURES, half_life=None, bucket_days=bucket_days)
    return sums.select(
        "match_id",
        "start_date",
        "side",
        "team",
        *[F.col(m).cast("bigint").alias(m) for m in MEASURES],
    )


def _pivot(form: DataFrame, group_cols: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per ``group_cols`` with ``m_0`` and ``m_1`` for every measure ``m``.

    Every aggregate buffer is a double, so Spark plans a hash aggregate.
    """
    aggs = [
        F.max(F.when(F.col("side") == n, F.col(m))).alias(f"{m}_{n}")
        for n in (0, 1)
        for m in measures
    ]
    return form.groupBy(*group_cols).agg(*aggs)


def usable_history() -> Column:
    """True when both sides have positive sums for every ratio denominator."""
    cond = F.lit(True)
    for n in (0, 1):
        for m in DENOMINATORS:
            cond = cond & (F.col(f"{m}_{n}") > 0)
    return cond


def pre_match_sums(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Both sides' decayed pre-match sums on one row, with the ``usable`` flag."""
    wide = _pivot(team_form(base, half_life, bucket_days), ["match_id"])
    return wide.select(
        "match_id",
        *[f"{m}_{n}" for n in (0, 1) for m in MEASURES],
        usable_history().alias("usable"),
    )


def ratio_columns(n: int | None, decimals: int = 2) -> list[Column]:
    """The five form ratios of side ``n`` (or of unsuffixed sums), rounded.

    Null where a denominator is 0.
    """
    s = "" if n is None else f"_{n}"

    def c(name: str) -> Column:
        return F.col(f"{name}{s}")

    values = {
        "win_percentage": ratio(c("wins") * 100, c("matches")),
        "batting_average": ratio(c("runs_scored"), c("wickets_lost")),
        "batting_sr": ratio(c("runs_scored") * 100, c("deliveries_played")),
        "bowling_average": ratio(c("runs_conceded"), c("wickets_taken")),
        "bowling_economy": ratio(c("runs_conceded") * 6, c("deliveries_bowled")),
    }
    return [round_half_even(values[r], decimals).alias(f"{r}{s}") for r in RATIOS]


def _feature_select(extra: Sequence[str] = ()) -> list[Column | str]:
    return [
        "match_id",
        "team_0",
        "team_1",
        F.col("home_adv_0").cast("int").alias("home_adv_0"),
        *ratio_columns(0),
        (-F.col("home_adv_0")).cast("int").alias("home_adv_1"),
        *ratio_columns(1),
        *extra,
    ]


def form_rows(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    teams: DataFrame | None = None,
    only: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Match-level decayed sums for both sides, carrying the match attributes.

    Returns one row per base match with
    ``team_0, team_1, home_adv_0, start_date, result`` and ``m_0``, ``m_1`` for
    all eight measures.  Match attributes travel as grouping keys, so the
    pivot stays a hash aggregate.

    ``teams`` (a ``team`` column) limits the summed histories to those teams
    and ``only`` (a ``match_id`` column) the returned matches; a match of
    ``only`` needs both its teams in ``teams``.  ``weight`` names a column of
    ``base`` holding any positive weight series to use instead of the
    half-life (see ``decayed_prior_sums``).
    """
    rows = measure_rows_with_match(base, [weight] if weight else [])
    if teams is not None:
        rows = rows.join(teams.select("team"), "team", "left_semi")
    sums = decayed_prior_sums(
        rows,
        MEASURES,
        half_life=half_life,
        bucket_days=bucket_days,
        weight=weight,
    )
    if weight:
        sums = sums.drop(weight)
    if only is not None:
        sums = sums.join(only.select("match_id"), "match_id", "left_semi")
    return _pivot(sums, MATCH_ATTRS)


def with_home_advantage(base: DataFrame) -> DataFrame:
    """``base`` with ``home_adv_0``, side 0's home advantage."""
    return base.withColumn("home_adv_0", home_advantage(F.col("team_0"), F.col("team_1"), F.col("country")))


def measure_rows_with_match(base: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Measure rows that also carry the match's own attributes (no join needed)."""
    sides = F.inline(F.array(_side(0), _side(1)))
    rows = with_home_advantage(base).select(*extra, *MATCH_ATTRS, sides)
    return rows.select(
        *extra,
        "match_id",
        "start_date",
        "team_0",
        "team_1",
        "result",
        "home_adv_0",
        F.col("side").cast("int").alias("side"),
        "team",
        *[F.col(c).cast("bigint").alias(c) for c in MEASURES[:6]],
        (F.col("result") == F.col("side")).cast("bigint").alias("wins"),
        F.lit(1).cast("bigint").alias("matches"),
    )


def labelled_features(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Feature rows with the match's ``start_date`` and ``result`` label."""
    wide = form_rows(base, half_life, bucket_days)
    return wide.where(usable_history()).select(
        *_feature_select(extra=["start_date", F.col("result").cast("int").alias("result")])
    )


def feature_table(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    teams: DataFrame | None = None,
    only: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Home advantage and recency-weighted pre-match form of both teams.

    Only matches where both sides have usable history are kept; ratios are
    rounded half to even at 2 decimals.  ``teams`` and ``only`` restrict the
    work as in ``form_rows`` (used to refresh part of a stored table);
    ``weight`` names a base column with a custom weight series.
    """
    wide = form_rows(base, half_life, bucket_days, teams=teams, only=only, weight=weight)
    return wide.where(usable_history()).select(*_feature_select())


def half_life_grid(
    base: DataFrame,
    half_lives: Sequence[float] = (30, 90, 180, 365, 730),
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Feature tables for several half-lives, tagged with ``half_life``.

    All half-lives run in one pass: each side of a match carries one sum per measure and
    half-life through the same window, and is repeated per half-life only once both sides are on one row.
    """
    values = sorted({int(h) for h in half_lives})
    if not values or values[0] <= 0:
        raise ValueError("half-lives must be positive")
    sums = {f"{m}_{h}": (m, h) for h in values for m in MEASURES}
    sides = prior_sums(measure_rows_with_match(base), sums, bucket_days=bucket_days)
    wide = _pivot(sides, MATCH_ATTRS, list(sums))
    per_value = [
        F.struct(F.lit(h).alias("half_life"), *[F.col(f"{m}_{h}_{n}").alias(f"{m}_{n}") for n in (0, 1) for m in MEASURES])
        for h in values
    ]
    rows = wide.select(*MATCH_ATTRS, F.inline(F.array(*per_value)))
    return rows.where(usable_history()).select("half_life", *_feature_select())


def full_grid_form(
    base: DataFrame,
    roster: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Every roster team's decayed sums at every base match.

    Each base match is repeated once per roster team (the roster arrives as a
    scalar subquery).  A team's measures are
    its own line where it plays and zeros elsewhere, so the same bucketed
    window yields its sums just before every match, played or not.
    """
    teams = roster.agg(F.array_sort(F.collect_set("team")))
    grid = base.select(
        "match_id",
        "start_date",
        "team_0",
        "team_1",
        "result",
        *[F.col(c) for c in base.columns if c.startswith(("runs_", "wickets_", "deliveries_"))],
        F.explode(teams.scalar()).alias("team"),
    )

    def pick(template: str) -> Column:
        return (
            F.when(F.col("team") == F.col("team_0"), F.col(template.format(0)))
            .when(F.col("team") == F.col("team_1"), F.col(template.format(1)))
            .otherwise(F.lit(0))
            .cast("bigint")
        )

    plays = (F.col("team") == F.col("team_0")) | (F.col("team") == F.col("team_1"))
    side = F.when(F.col("team") == F.col("team_1"), 1).otherwise(0)
    measures = grid.select(
        "match_id",
        "start_date",
        "team",
        pick("runs_{}").alias("runs_scored"),
        pick("wickets_{}").alias("wickets_lost"),
        pick("deliveries_{}").alias("deliveries_played"),
        _opp("runs_{}").alias("runs_conceded"),
        _opp("wickets_{}").alias("wickets_taken"),
        _opp("deliveries_{}").alias("deliveries_bowled"),
        F.when(plays & (F.col("result") == side), 1).otherwise(0).cast("bigint").alias("wins"),
        F.when(plays, 1).otherwise(0).cast("bigint").alias("matches"),
    )
    sums = decayed_prior_sums(measures, MEASURES, half_life=half_life, bucket_days=bucket_days)
    return sums.select("match_id", "team", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def _opp(template: str) -> Column:
    return (
        F.when(F.col("team") == F.col("team_0"), F.col(template.format(1)))
        .when(F.col("team") == F.col("team_1"), F.col(template.format(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def latest_team_form(
    base: DataFrame,
    as_of=None,
    half_life: float = DEFAULT_HALF_LIFE,
) -> DataFrame:
    """Each team's form as of day ``as_of`` (default: the day after the last match).

    A plain grouped sum with weights ``2^(-(as_of - d_j)/half_life)``: partial
    aggregation per task keeps a hot team from landing on one task.
    """
    if half_life <= 0:
        raise ValueError("half_life must be positive")
    rows = measure_rows(base)
    if as_of is None:
        day = base.agg(F.date_add(F.max("start_date"), 1)).scalar()
    else:
        day = F.lit(as_of).cast("date")
    history = rows.where(F.col("start_date") < day)
    weight = F.pow(F.lit(2.0), -F.datediff(day, F.col("start_date")).cast("double") / F.lit(float(half_life)))
    sums = history.groupBy("team").agg(
        F.count(F.lit(1)).alias("n_matches"),
        *[F.sum(F.col(m).cast("double") * weight).alias(m) for m in MEASURES],
    )
    return sums.select(
        "team",
        F.col("n_matches").alias("matches"),
        *ratio_columns(None),
    )


def fixture_features(
    base: DataFrame,
    fixtures: DataFrame,
    venues: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Feature rows for upcoming fixtures from all matches before each fixture date.

    ``fixtures`` has ``fixture_id, team_a, team_b, date, city``.  Each fixture
    side becomes a probe row with zero measures in its team's time series,
    ordered before that day's matches; the same bucketed window then gives the
    team's sums weighted to the fixture date.  No fixture-by-history pairs are
    formed.  No row is dropped: ratios are null where a denominator is 0.
    """
    from matchform.operators.lookups import with_country

    fx = fixtures.select(
        F.col("fixture_id").cast("string").alias("fixture_id"),
        F.least("team_a", "team_b").alias("team_0"),
        F.greatest("team_a", "team_b").alias("team_1"),
        F.col("date").cast("date").alias("start_date"),
        "city",
    )
    fx = with_country(fx, venues)
    probes = fx.select(
        "fixture_id",
        "start_date",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("team_0").alias("team")),
                F.struct(F.lit(1).alias("side"), F.col("team_1").alias("team")),
            )
        ),
        *[F.lit(0).cast("bigint").alias(m) for m in MEASURES],
    ).select(
        "fixture_id",
        F.lit(None).cast("string").alias("match_id"),
        F.lit(0).alias("_seq"),
        "start_date",
        "side",
        "team",
        *MEASURES,
    )
    history = measure_rows(base).select(
        F.lit(None).cast("string").alias("fixture_id"),
        "match_id",
        F.lit(1).alias("_seq"),
        "start_date",
        "side",
        "team",
        *MEASURES,
    )
    sums = decayed_prior_sums(
        probes.unionByName(history),
        MEASURES,
        order_cols=("_seq", "match_id", "fixture_id"),
        half_life=half_life,
        bucket_days=bucket_days,
    ).where(F.col("fixture_id").isNotNull())
    wide = sums.groupBy("fixture_id").agg(
        *[
            F.max(F.when(F.col("side") == n, F.col(m))).alias(f"{m}_{n}")
            for n in (0, 1)
            for m in MEASURES
        ]
    )
    out = fx.join(wide, "fixture_id", "left")
    home0 = home_advantage(F.col("team_0"), F.col("team_1"), F.col("country"))
    return out.select(
        "fixture_id",
        "team_0",
        "team_1",
        home0.cast("int").alias("home_adv_0"),
        *ratio_columns(0),
        (-home0).cast("int").alias("home_adv_1"),
        *ratio_columns(1),
    )



def _ranks(table: DataFrame, value: str, name: str) -> DataFrame:
    """Rank ``name`` of every distinct ``value`` that is not null: one more than the rows above it."""
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    counts = table.where(F.col(value).isNotNull()).groupBy(value).count()
    return counts.select(value, (F.coalesce(F.sum("count").over(above), F.lit(0)) + 1).cast("int").alias(name))


def team_rankings(
    base: DataFrame,
    as_of=None,
    half_life: float = DEFAULT_HALF_LIFE,
) -> DataFrame:
    """Teams ranked by recency-weighted win percentage as of day ``as_of``.

    ``as_of`` defaults to the day after the last match.  A team's win
    percentage as of day D is ``100 * W / M`` over its matches dated before D,
    with both sums weighted ``2^(-(D - d_j) / half_life)``, rounded half to
    even at 2 decimals; ranks follow that rounded value (equal values share a
    rank, as ``rank`` does).  The same figures one calendar month earlier give
    ``previous_rank`` (null for a team with no match before then), and
    ``movement`` is ``previous_rank - rank``: positive means the team rose.

    Both dates are summed in one grouped pass with partial aggregation, so a
    hot team costs one row per task.  Ranks come from the number of teams per
    rounded percentage, of which there are 10,001 at most, so no task sorts
    all teams.
    """
    if half_life <= 0:
        raise ValueError("half_life must be positive")
    if as_of is None:
        day = base.agg(F.date_add(F.max("start_date"), 1)).scalar()
    else:
        day = F.lit(as_of).cast("date")
    before = F.add_months(day, -1)
    rows = measure_rows(base).select("team", "start_date", "wins", "matches").where(
        F.col("start_date") < day
    )

    def weighted(value: str, at: Column) -> Column:
        w = F.pow(F.lit(2.0), -F.datediff(at, F.col("start_date")).cast("double") / F.lit(float(half_life)))
        return F.sum(F.when(F.col("start_date") < at, F.col(value).cast("double") * w))

    sums = rows.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        weighted("wins", day).alias("w_now"),
        weighted("matches", day).alias("m_now"),
        weighted("wins", before).alias("w_then"),
        weighted("matches", before).alias("m_then"),
    )
    table = sums.select(
        "team",
        "matches",
        round_half_even(ratio(F.col("w_now") * 100, F.col("m_now"))).alias("win_percentage"),
        round_half_even(ratio(F.col("w_then") * 100, F.col("m_then"))).alias("_then"),
    )
    ranked = table.join(_ranks(table, "win_percentage", "rank"), "win_percentage", "left").join(
        _ranks(table, "_then", "previous_rank"), "_then", "left"
    )
    return ranked.select(
        "team",
        "matches",
        "win_percentage",
        "rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("movement"),
    )


def team_match_sums(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Per team and base match: the match's attributes, the side and the eight pre-match sums.

    The feature table is a function of this table alone (``features_from_sums``),
    and a stored copy lets a refresh restart a team's history from the sums
    just before its first change instead of re-summing it all
    (``refreshed_sums``).
    """
    sums = decayed_prior_sums(
        measure_rows_with_match(base), MEASURES, half_life=half_life, bucket_days=bucket_days
    )
    return sums.select(*MATCH_ATTRS, "side", "team", *[F.col(m).cast("double").alias(m) for m in MEASURES])


def features_from_sums(sums: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The feature table of a team-sums table (for the matches of ``only``, if given)."""
    if only is not None:
        sums = sums.join(only.select("match_id"), "match_id", "left_semi")
    return _pivot(sums, MATCH_ATTRS).where(usable_history()).select(*_feature_select())


def refreshed_sums(
    base: DataFrame,
    stored_sums: DataFrame,
    since: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Team-sums rows of changed teams from their first change on, computed from ``base``.

    ``since`` has one row per changed team: ``team`` and ``since``, the
    ``(start_date, match_id)`` of its earliest changed match.  ``stored_sums``
    is the team-sums table from before the change, built with the same
    half-life.  A team's rows before ``since`` are unchanged, so its history
    up to then is one seed row at its last earlier match ``p`` holding
    ``S_p + x_p`` (pre-match sums plus the match's own measures); the bucketed
    window then sums the seed and the rows from ``since`` on, and
    ``S_p + x_p`` decays from ``p``'s date exactly as the matches it stands
    for would.  The work grows with the changed suffix, not the history.
    ``since`` is one row per team, which the caller may broadcast; the seeds meet their own
    measures by a shuffle, as these grow with the matches and should not pass through the driver.
    """
    key = F.struct("start_date", "match_id")
    rows = (
        measure_rows_with_match(base)
        .join(since.select("team", "since"), "team")
        .where(key >= F.col("since"))
        .drop("since")
    )
    before = stored_sums.join(since.select("team", "since"), "team").where(key < F.col("since"))
    last = before.groupBy("team").agg(
        F.max_by(F.struct("match_id", "start_date", *MEASURES), key).alias("p")
    ).select("team", "p.*")
    own = measure_rows_with_match(base).select(
        "match_id", "team", *[F.col(m).alias(f"_own_{m}") for m in MEASURES]
    )
    seeds = last.join(own.hint("merge"), ["match_id", "team"]).select(
        "match_id",
        "start_date",
        *[F.lit(None).alias(c) for c in ("team_0", "team_1", "home_adv_0", "result", "side")],
        "team",
        *[(F.col(m) + F.col(f"_own_{m}")).alias(m) for m in MEASURES],
        F.lit(True).alias("_seed"),
    )
    stream = rows.select(
        *MATCH_ATTRS, "side", "team", *[F.col(m).cast("double").alias(m) for m in MEASURES], F.lit(False).alias("_seed")
    ).unionByName(seeds)
    sums = decayed_prior_sums(stream, MEASURES, half_life=half_life, bucket_days=bucket_days)
    return sums.where(~F.col("_seed")).select(
        *MATCH_ATTRS, F.col("side").cast("int").alias("side"), "team", *[F.col(m).cast("double").alias(m) for m in MEASURES]
    )


def venue_conditions(
    base: DataFrame,
    half_life: float = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """How freely runs came and wickets fell lately in each match's city, whoever played.

    ``base`` also holds ``city``.  Sums are those of the form features, with the city in place of the team, over the
    earlier matches there.  ``scoring_rate`` is runs per six balls, ``batting_average`` runs per wicket and
    ``first_win_percentage`` how often the side batting first won; each is null where its denominator is 0.
    """
    first = F.col("toss_winner").bitwiseXOR(F.col("toss_decision"))
    rows = base.select(
        "match_id",
        "start_date",
        "city",
        *[(F.col(f"{x}_0") + F.col(f"{x}_1")).alias(x) for x in ("runs", "wickets", "deliveries")],
        (F.col("result") == first).cast("int").alias("first_won"),
        F.lit(1).alias("matches"),
    )
    sums = {x: (x, half_life) for x in ("runs", "wickets", "deliveries", "first_won", "matches")} | {"earlier": ("matches", math.inf)}
    known = prior_sums(rows, sums, keys=["city"], bucket_days=bucket_days)
    return known.select(
        "match_id",
        "city",
        F.col("earlier").cast("bigint").alias("earlier_matches"),
        ratio(F.col("runs") * 6, F.col("deliveries")).alias("scoring_rate"),
        ratio(F.col("runs"), F.col("wickets")).alias("batting_average"),
        ratio(F.col("first_won") * 100, F.col("matches")).alias("first_win_percentage"),
    )
