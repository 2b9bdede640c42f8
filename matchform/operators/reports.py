"""Reports over the base table and its team perspective.

Each is a grouped aggregate.  Spark combines partial aggregates inside every
task before the shuffle, so a hot key (a team that plays a third of all
matches, a busy venue country) costs one row per task, not one row per match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.codes import batting_first, ratio
from matchform.operators.form import team_perspective
from matchform.schemas import FEATURES


def _count() -> F.Column:
    return F.count(F.lit(1))


def head_to_head(base: DataFrame) -> DataFrame:
    """Record of every pair of teams that has met."""
    return base.groupBy("team_0", "team_1").agg(
        _count().alias("matches"),
        F.count_if(F.col("result") == 0).alias("wins_0"),
        F.count_if(F.col("result") == 1).alias("wins_1"),
        F.sum("runs_0").cast("bigint").alias("runs_0"),
        F.sum("runs_1").cast("bigint").alias("runs_1"),
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
    )


def team_season_summary(base: DataFrame) -> DataFrame:
    """Per team and calendar year: matches, wins, runs and balls for and against."""
    lines = ["runs_scored", "wickets_lost", "deliveries_played", "runs_conceded", "wickets_taken", "deliveries_bowled"]
    agg = team_perspective(base).groupBy("team", F.year("start_date").alias("year")).agg(
        _count().alias("matches"),
        F.count_if("won").alias("wins"),
        *[F.sum(c).cast("bigint").alias(c) for c in lines],
    )
    return agg.select(
        "team",
        F.col("year").cast("int").alias("year"),
        "matches",
        "wins",
        *lines,
        ratio(F.col("runs_scored"), F.col("wickets_lost")).alias("batting_average"),
        ratio(F.col("runs_conceded") * 6, F.col("deliveries_bowled")).alias("economy"),
    )


def home_record(base: DataFrame) -> DataFrame:
    """Per team, results at home, away and at neutral venues."""
    venue = (
        F.when(F.col("home_adv") == 1, "home")
        .when(F.col("home_adv") == -1, "away")
        .otherwise("neutral")
    )
    agg = team_perspective(base).groupBy("team", venue.alias("venue")).agg(
        _count().alias("matches"), F.count_if("won").alias("wins")
    )
    return agg.select(
        "team", "venue", "matches", "wins", (F.col("wins") * 100.0 / F.col("matches")).alias("win_percentage")
    )


def toss_effect(base: DataFrame) -> DataFrame:
    """How often the toss winner wins, by venue country and toss decision."""
    agg = base.groupBy("country", "toss_decision").agg(
        _count().alias("matches"),
        F.count_if(F.col("result") == F.col("toss_winner")).alias("toss_winner_wins"),
    )
    return agg.select(
        "country",
        "toss_decision",
        "matches",
        "toss_winner_wins",
        (F.col("toss_winner_wins") / F.col("matches")).alias("share"),
    )


def _first_runs(base: DataFrame) -> DataFrame:
    first = batting_first(F.col("toss_winner"), F.col("toss_decision"))
    return base.select(
        "country",
        "start_date",
        "result",
        first.alias("first_side"),
        F.when(first == 0, F.col("runs_0")).otherwise(F.col("runs_1")).cast("bigint").alias("first_runs"),
        F.when(first == 0, F.col("runs_1")).otherwise(F.col("runs_0")).cast("bigint").alias("second_runs"),
    )


def batting_first_record(base: DataFrame) -> DataFrame:
    """Per venue country and year: wins of the side batting first, mean scores."""
    return (
        _first_runs(base)
        .groupBy("country", F.year("start_date").cast("int").alias("year"))
        .agg(
            _count().alias("matches"),
            F.count_if(F.col("result") == F.col("first_side")).alias("first_wins"),
            F.avg("first_runs").alias("mean_first_runs"),
            F.avg("second_runs").alias("mean_second_runs"),
        )
    )


def first_innings_score_quantiles(base: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile first-innings totals per country.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error is
    at most ``1 / accuracy`` of the country's rows and it returns observed
    values.
    """
    agg = _first_runs(base).groupBy("country").agg(
        _count().alias("matches"),
        F.percentile_approx("first_runs", [0.1, 0.5, 0.9], accuracy).alias("q"),
        F.min("first_runs").alias("min_runs"),
        F.max("first_runs").alias("max_runs"),
    )
    return agg.select(
        "country",
        "matches",
        F.col("q")[0].cast("bigint").alias("p10"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p90"),
        "min_runs",
        "max_runs",
    )


def event_summary(base: DataFrame) -> DataFrame:
    """Per competition: matches, distinct teams, date span and the most successful team.

    Two aggregation stages and no join: first per (event, team), then per event,
    where the top team is the one with most wins, ties to the smaller name.
    """
    per_team = (
        base.select(
            "event",
            "start_date",
            F.inline(
                F.array(
                    F.struct(F.col("team_0").alias("team"), (F.col("result") == 0).alias("won")),
                    F.struct(F.col("team_1").alias("team"), (F.col("result") == 1).alias("won")),
                )
            ),
        )
        .groupBy("event", "team")
        .agg(
            _count().alias("plays"),
            F.count_if("won").alias("wins"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )
    return per_team.groupBy("event").agg(
        (F.sum("plays") / 2).cast("bigint").alias("matches"),
        _count().alias("teams"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("team", F.struct((-F.col("wins")).alias("w"), F.col("team").alias("t"))).alias("top_team"),
        F.max("wins").alias("top_wins"),
    )


def distinct_teams(base: DataFrame) -> DataFrame:
    """Every team on either side, with its match count and date span."""
    return (
        base.select("start_date", F.explode(F.array("team_0", "team_1")).alias("team"))
        .groupBy("team")
        .agg(
            _count().alias("matches"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )


def form_calibration(labelled: DataFrame) -> DataFrame:
    """How often side 0 won, by 10-point bucket of the win-percentage gap."""
    gap = F.col("win_percentage_0") - F.col("win_percentage_1")
    agg = labelled.groupBy((F.floor(gap / 10) * 10).cast("int").alias("bucket")).agg(
        _count().alias("matches"), F.count_if(F.col("result") == 0).alias("side0_wins")
    )
    return agg.select(
        "bucket", "matches", "side0_wins", (F.col("side0_wins") / F.col("matches")).alias("side0_share")
    )


def chase_outcomes(base: DataFrame, band_width: float = 0.5) -> DataFrame:
    """How often the chasing side won, per band of the required run rate.

    The target is the first-innings total plus one and the required rate is
    target / 50 overs, known at the start of the second innings.  Bands are
    ``band_width`` runs per over wide and named by their lower bound; the band
    is found with integer arithmetic on the target, so band edges are exact.
    """
    runs_per_band = int(round(band_width * 50))
    if runs_per_band <= 0 or runs_per_band != band_width * 50:
        raise ValueError("band_width must be a positive multiple of 0.02")
    first = _first_runs(base)
    target = F.col("first_runs") + 1
    band = F.floor(target / runs_per_band).cast("bigint")
    agg = first.groupBy(band.alias("_band")).agg(
        _count().alias("matches"),
        F.count_if(F.col("result") != F.col("first_side")).alias("chase_wins"),
        F.min(target).cast("bigint").alias("min_target"),
        F.max(target).cast("bigint").alias("max_target"),
    )
    return agg.select(
        (F.col("_band") * runs_per_band / 50.0).alias("rate_band"),
        "min_target",
        "max_target",
        "matches",
        "chase_wins",
        (F.col("chase_wins") / F.col("matches")).alias("chase_share"),
    )


def venue_par_by_over(cards: DataFrame, base: DataFrame) -> DataFrame:
    """Typical first-innings score per venue country after each over cutoff.

    ``cards`` holds ``match_id, cutoff, runs, wickets`` (see
    ``deliveries.first_innings_cards``); only base matches count.  ``par_runs``
    is the exact median (the lower middle value, as ``percentile_disc(0.5)``),
    found from a histogram of scores: a per-(country, cutoff, runs) count is
    a map-side combined aggregate, and the running count that locates the
    median runs over one group's distinct scores, a few hundred rows at most
    however many matches a hot country has.
    """
    rows = cards.join(base.select("match_id", "country"), "match_id")
    hist = rows.groupBy("country", "cutoff", "runs").agg(
        _count().alias("n"), F.sum("wickets").cast("bigint").alias("wk")
    )
    group = Window.partitionBy("country", "cutoff")
    running = group.orderBy("runs").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = hist.select(
        "country",
        "cutoff",
        "runs",
        "n",
        "wk",
        F.sum("n").over(running).alias("_cum"),
        F.sum("n").over(group).alias("_total"),
    )
    return located.groupBy("country", "cutoff").agg(
        F.sum("n").alias("innings"),
        (F.sum(F.col("runs") * F.col("n")) / F.sum("n")).alias("mean_runs"),
        (F.sum("wk") / F.sum("n")).alias("mean_wickets"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("runs"))).cast("bigint").alias("par_runs"),
    )


def feature_profile(labelled: DataFrame) -> DataFrame:
    """Spread of every feature column and its correlation with the result, over labelled feature rows.

    One pass and one row per feature.  ``median`` is exact: features have two decimals, so a column has few distinct
    values however many rows there are.  ``correlation`` is positive where higher values go with wins of
    ``team_1`` and null where the feature or the result is constant.
    """
    result = F.col("result").cast("double")

    def profile(name: str) -> Column:
        x = F.col(name).cast("double")
        related = F.try_divide(F.covar_pop(x, result), F.stddev_pop(x) * F.stddev_pop(result))
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(F.lit(1)).alias("matches"),
            F.avg(x).alias("mean"),
            F.when(F.count(x) > 1, F.stddev_samp(x)).alias("stddev"),
            F.min(x).alias("min"),
            F.median(x).alias("median"),
            F.max(x).alias("max"),
            related.alias("correlation"),
        )

    return labelled.agg(F.array(*map(profile, FEATURES)).alias("_rows")).select(F.inline("_rows"))
