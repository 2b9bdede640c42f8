"""Outcome model: trains on earlier matches, scores later ones, no leakage of labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform import schemas
from matchform.operators import form, matches, model
from matchform.sources.tables import read_match_docs, read_venues


def _labelled(spark, data_root):
    folder = str(data_root / "sf0.01")
    base = matches.base_table(read_match_docs(spark, folder), read_venues(spark, folder))
    return form.labelled_features(base)


def test_fit_and_coefficients(spark, data_root):
    labelled = _labelled(spark, data_root)
    rows = model.coefficients(model.fit(labelled)).collect()
    assert [r.feature for r in rows] == model.INPUTS + ["intercept"]
    assert all(r.coefficient == r.coefficient for r in rows)
    scored = model.predict(model.fit(labelled), labelled)
    assert scored.count() == labelled.count()
    assert scored.where((F.col("p_team_1") < 0) | (F.col("p_team_1") > 1)).count() == 0


def test_evaluation_holds_out_later_matches(spark, data_root):
    labelled = _labelled(spark, data_root)
    row = model.evaluate_by_date(labelled).first()
    assert row.train_matches + row.test_matches == labelled.count()
    assert labelled.where(F.col("start_date") < row.split_date).count() == row.train_matches
    assert row.log_loss > 0 and 0.0 <= row.brier <= 1.0


def always_the_stronger(spark, played: int) -> DataFrame:
    """Made-up matches of six teams in turn, where the one that comes first in the alphabet always wins."""
    pairs = [(a, b) for i, a in enumerate("ABCDEF") for b in "ABCDEF"[i + 1 :]]
    rows = []
    for i in range(played):
        a, b = pairs[i % len(pairs)]
        won, lost = (240 + i % 7, 6, 300), (180 + i % 5, 10, 290)
        rows.append((f"m{i:04d}", "X", dt.date(2023, 1, 1) + dt.timedelta(days=i), "Cup", a, b, 0, 0, *won, *lost, 0))
    # a side that loses to all others, under a name that sorts first
    rows += [(f"z{i:04d}", "X", dt.date(2023, 1, 2) + dt.timedelta(days=i), "Cup", "0", "ABCDEF"[i % 6], 0, 0, *lost, *won, 1) for i in range(played // 3)]
    return spark.createDataFrame(rows, schemas.BASE)


def test_predictions_of_fixtures(spark, tmp_path):
    base = always_the_stronger(spark, 300).checkpoint()
    day = dt.date(2024, 6, 1)
    rows = [(1, "A", "F", day, "Port A"), (2, "F", "A", day, None), (3, "0", "C", day, "nowhere"), (4, "A", "Winner of Group A", day, None), (5, "B", "D", day, None)]
    schema, venues = "fixture_id long, team_a string, team_b string, date date, city string", spark.createDataFrame([("Port A", "X")], "city string, country string")

    def predicted(fixtures: list[tuple]) -> dict[int, tuple]:
        table = spark.createDataFrame(fixtures, schema)
        found = model.fixture_predictions(form.labelled_features(base), table, form.fixture_features(base, table, venues))
        assert found.columns == ["fixture_id", "date", "team_0", "team_1", "win_probability_0", "win_probability_1"]
        return {r.fixture_id: tuple(r)[1:] for r in found.collect()}

    got = predicted(rows)
    assert got[1] == got[2]  # swapped sides and an unknown city
    assert got[4] == (day, "A", "Winner of Group A", None, None)
    assert all(abs(got[i][3] + got[i][4] - 1) < 1e-9 for i in (1, 3, 5))
    assert got[1][3] > 0.8 and got[3][4] > 0.8 and got[5][3] > 0.5
    assert predicted(rows[2:3]) == {3: got[3]}  # whatever other fixtures there are


def test_predictions_without_labelled_matches(spark):
    base = always_the_stronger(spark, 3)
    fixtures = spark.createDataFrame([(1, "A", "B", dt.date(2024, 1, 1), None)], "fixture_id long, team_a string, team_b string, date date, city string")
    venues = spark.createDataFrame([], "city string, country string")
    found = model.fixture_predictions(form.labelled_features(base).limit(0), fixtures, form.fixture_features(base, fixtures, venues)).collect()
    assert [tuple(r)[-2:] for r in found] == [(0.5, 0.5)]
