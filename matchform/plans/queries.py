"""Ready-made queries over one folder of tables, each ``(spark, folder) -> DataFrame``.

``folder`` holds ``match_docs.parquet``, ``venue_map.parquet`` and
``roster.parquet``.  Queries that the build jobs store (base, quarantine and
feature tables, the compacted documents) run the job into a fresh folder under
the session's checkpoint root and return the stored table read back; the
reports compute the base table on the fly, which plans as one scan, one
broadcast lookup and one shuffle on ``match_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import deliveries as balls
from matchform.operators import as_known, backtest, form, in_play, matches, model, quality, ratings, reports
from matchform.operators.decay import decay_weights as weights_of
from matchform.operators.lookups import roster_only
from matchform.plans.workspace import checkpoint_root, run_folder
from matchform.sources.tables import read_fixtures, read_match_docs, read_roster, read_venues


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_match_docs(spark, folder)


def _base(spark: SparkSession, folder: str) -> DataFrame:
    return matches.base_table(_docs(spark, folder), read_venues(spark, folder))


def _base_cut(spark: SparkSession, folder: str) -> DataFrame:
    """The base table, checkpointed for queries that read it more than once.

    The decayed sums read their input twice (per-bucket totals and the
    per-match window), so the documents are scored once and the thin result is
    written to the shared checkpoint folder; a lost executor then recomputes
    from there.
    """
    checkpoint_root(spark)
    return _base(spark, folder).checkpoint()


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return matches.verdicts(_docs(spark, folder), read_venues(spark, folder))


def _roster_base(spark: SparkSession, folder: str) -> DataFrame:
    return roster_only(_base(spark, folder), read_roster(spark, folder))


def _roster_base_cut(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    return _roster_base(spark, folder).checkpoint()


# Stored tables ---------------------------------------------------------------


# Document-level tables --------------------------------------------------------


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return balls.deliveries(_docs(spark, folder))


def over_summary(spark: SparkSession, folder: str) -> DataFrame:
    return balls.over_summary(_docs(spark, folder))


def innings_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return balls.innings_scorecard(_docs(spark, folder))


def scorecard_at_over(spark: SparkSession, folder: str) -> DataFrame:
    return balls.scorecard_at_over(_docs(spark, folder))


def fall_of_wickets(spark: SparkSession, folder: str) -> DataFrame:
    return balls.fall_of_wickets(_docs(spark, folder))


def runs_by_over_number(spark: SparkSession, folder: str) -> DataFrame:
    return balls.runs_by_over_number(_docs(spark, folder))


def match_header(spark: SparkSession, folder: str) -> DataFrame:
    return matches.match_header(_docs(spark, folder))


def document_cities(spark: SparkSession, folder: str) -> DataFrame:
    return quality.document_cities(_docs(spark, folder), read_venues(spark, folder))


def redelivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.redelivery_changes(_docs(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_docs(spark, folder))


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_arrivals(_docs(spark, folder))


def base_table_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.base_table_conflicts(_docs(spark, folder), read_venues(spark, folder))


def venue_city_repairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.venue_city_repairs(_docs(spark, folder), read_venues(spark, folder))


def rejection_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rejection_summary(_verdicts(spark, folder))


# Base-table reports -----------------------------------------------------------


def roster_base_table(spark: SparkSession, folder: str) -> DataFrame:
    return _roster_base(spark, folder)


def team_perspective(spark: SparkSession, folder: str) -> DataFrame:
    return form.team_perspective(_base(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return reports.head_to_head(_base(spark, folder))


def team_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.team_season_summary(_base(spark, folder))


def home_record(spark: SparkSession, folder: str) -> DataFrame:
    return reports.home_record(_base(spark, folder))


def toss_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reports.toss_effect(_base(spark, folder))


def batting_first_record(spark: SparkSession, folder: str) -> DataFrame:
    return reports.batting_first_record(_base(spark, folder))


def first_innings_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_innings_score_quantiles(_base(spark, folder))


def chase_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chase_outcomes(_base(spark, folder))


def venue_par_by_over(spark: SparkSession, folder: str) -> DataFrame:
    docs = _docs(spark, folder)
    return reports.venue_par_by_over(balls.first_innings_cards(docs), _base_cut(spark, folder))


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.event_summary(_base(spark, folder))


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_teams(_base(spark, folder))


# Form ---------------------------------------------------------------------------


def decay_weights(spark: SparkSession, folder: str) -> DataFrame:
    return weights_of(_base_cut(spark, folder))


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    return form.team_form(_base_cut(spark, folder))


def custom_measure_form(spark: SparkSession, folder: str) -> DataFrame:
    """Decayed sums of extras and runs, to show form of numbers that users choose."""
    checkpoint_root(spark)
    base = matches.base_table(_docs(spark, folder), read_venues(spark, folder), extras=True).checkpoint()
    return form.measure_form(base, ["extras", "runs"])


def prior_totals(spark: SparkSession, folder: str) -> DataFrame:
    return form.prior_totals(_base_cut(spark, folder))


def pre_match_sums(spark: SparkSession, folder: str) -> DataFrame:
    return form.pre_match_sums(_base_cut(spark, folder))


def full_grid_form(spark: SparkSession, folder: str) -> DataFrame:
    return form.full_grid_form(_base_cut(spark, folder), read_roster(spark, folder))


def venue_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Pre-match scoring conditions in the city of each base match."""
    checkpoint_root(spark)
    return form.venue_conditions(matches.base_rows(_verdicts(spark, folder), carry=["city"]).checkpoint())


def latest_team_form(spark: SparkSession, folder: str) -> DataFrame:
    return form.latest_team_form(_base_cut(spark, folder))


def team_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return form.team_rankings(_base_cut(spark, folder))


def half_life_grid(spark: SparkSession, folder: str) -> DataFrame:
    return form.half_life_grid(_base_cut(spark, folder))


def roster_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return form.feature_table(_roster_base_cut(spark, folder))


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    return form.labelled_features(_base_cut(spark, folder))


def features_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows as a prediction on the morning of each match would have seen them."""
    return as_known.features_as_known(_docs(spark, folder), read_venues(spark, folder))


def fixture_features(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the upcoming matches in ``fixtures``."""
    return form.fixture_features(_base_cut(spark, folder), read_fixtures(spark, folder), read_venues(spark, folder))


def feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_profile(form.labelled_features(_base_cut(spark, folder)))


def form_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.form_calibration(form.labelled_features(_base_cut(spark, folder)))


# Outcome model --------------------------------------------------------------------


def outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the outcome model on all labelled matches; one row per coefficient."""
    labelled = form.labelled_features(_base_cut(spark, folder))
    return model.coefficients(model.fit(labelled))


def outcome_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the earlier matches, score the later ones held out by date."""
    labelled = form.labelled_features(_base_cut(spark, folder))
    return model.evaluate_by_date(labelled)


def fixture_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The chance of either side in every upcoming match, learned from all matches so far."""
    base, fixtures = _base_cut(spark, folder), read_fixtures(spark, folder)
    features = form.fixture_features(base, fixtures, read_venues(spark, folder))
    return model.fixture_predictions(form.labelled_features(base).checkpoint(), fixtures, features)


def tournament_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every match predicted by a model that knew only what came before its tournament."""
    base = _base_cut(spark, folder)
    return backtest.tournament_backtest(base, form.labelled_features(base).checkpoint())


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.team_strength(_base_cut(spark, folder))


def in_play_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    return in_play.in_play_win_probability(_docs(spark, folder), read_venues(spark, folder))
