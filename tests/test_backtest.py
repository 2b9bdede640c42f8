"""Tournament predictions and team ratings, against their definitions in numpy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_decay import random_base
from test_model import always_the_stronger

from matchform import schemas
from matchform.operators import backtest, form, ratings


def strengths(rows: list[tuple], half_life: float = 180.0) -> dict[str, float]:
    """The likeliest strengths, by Newton's method over all matches."""
    games = [dict(zip(schemas.BASE_COLUMNS, r, strict=True)) for r in rows]
    teams = sorted({g[f"team_{n}"] for g in games for n in (0, 1)})
    last = max(g["start_date"] for g in games)
    r = np.zeros(len(teams))
    for _ in range(50):
        slope, bend = -r.copy(), -np.eye(len(r))
        for g in games:
            a, b = (teams.index(g[f"team_{n}"]) for n in (g["result"], 1 - g["result"]))
            w = 2.0 ** (-(last - g["start_date"]).days / half_life)
            p = 1 / (1 + np.exp(r[b] - r[a]))
            way = np.zeros(len(r))
            way[a], way[b] = 1, -1
            slope += w * (1 - p) * way
            bend -= w * p * (1 - p) * np.outer(way, way)
        r -= np.linalg.solve(bend, slope)
    return dict(zip(teams, np.exp(r), strict=True))


def test_strengths_are_the_likeliest(spark):
    rows = random_base(8, 150)
    base = spark.createDataFrame(rows, schemas.BASE)
    got = {r.team: r.strength for r in ratings.team_strength(base).collect()}
    assert got == pytest.approx(strengths(rows), rel=1e-6)
    assert np.prod(list(got.values())) == pytest.approx(1)
    swapped = {r.team: 1 / r.strength for r in ratings.team_strength(base.withColumn("result", 1 - F.col("result"))).collect()}
    assert swapped == pytest.approx(got, rel=2e-6)
    assert ratings.team_strength(base.limit(0)).count() == 0
    matches = {r.team: r.matches for r in ratings.team_strength(base).collect()}
    assert sum(matches.values()) == 2 * len(rows)


def test_tournaments_are_predicted_from_earlier_matches_only(spark):
    month = F.concat(F.lit("Cup "), F.floor(F.dayofyear("start_date") / 40).cast("string"))
    base = always_the_stronger(spark, 420).withColumn("event", month).checkpoint()
    labelled = form.labelled_features(base).checkpoint()
    got = {r.match_id: r for r in backtest.tournament_backtest(base, labelled).collect()}
    opening = {(r.event, r.y): r.d for r in base.groupBy("event", F.year("start_date").alias("y")).agg(F.min("start_date").alias("d")).collect()}
    rows = labelled.collect()
    assert len(got) == len(rows)
    for row in rows:
        own = got[row.match_id]
        known = [r.result for r in rows if r.start_date < opening[own.event, row.start_date.year]]
        assert own.training_matches == len(known) and own.result == row.result
        assert (own.win_probability_1 is None) == (len(set(known)) < 2)
    late = [r for r in got.values() if r.training_matches >= 150]
    assert len(late) > 50 and np.mean([(r.win_probability_1 > 0.5) == r.result for r in late]) >= 0.8
    # turning round a match's result never changes its own chance
    last = max(rows, key=lambda r: r.start_date).match_id
    turned = labelled.withColumn("result", F.when(F.col("match_id") == last, 1 - F.col("result")).otherwise(F.col("result")))
    again = {r.match_id: r.win_probability_1 for r in backtest.tournament_backtest(base, turned).collect()}
    assert again[last] == pytest.approx(got[last].win_probability_1, rel=1e-12)
