"""Headers, cities, roster filter, stored order and team list, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from documents import T0, frame, full_innings, info, landed, venues

from matchform.operators import matches, quality, reports

TWO = [full_innings("Aland"), full_innings("Borea", 2)]
LATER = T0 + dt.timedelta(days=9)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(
        spark,
        [
            landed("m1", info(dates=("2023-05-02", "2023-05-03")), TWO),
            landed("m2", info(city="port a", dates=("2023-02-30",), winner=None, result="tie"), TWO + TWO),
            landed("m3", info(city=None, dates=(), toss=(None, "bowl")), TWO),
            landed("m4", info(city="Atlantis"), TWO),
            landed("m4", info(city="Port A", teams=("Caldo", "Aland"), dates=("2022-07-01",), event=None), [], received=LATER),
            landed("m5", info(teams=("Dorin", "Borea"), dates=("2023-01-09",), toss=("Dorin", "field"), winner="Dorin"), TWO),
            landed("m6", None, None, bad="{"),
            landed("m7", info(teams=("Caldo", "Aland"), dates=("2023-01-09",), city="Neutralia City"), TWO),
            landed("m8", info(), TWO, suffix=".json.part"),
        ],
    )


def test_headers_are_as_written(docs):
    day = dt.date
    got = sorted(tuple(r) for r in matches.match_header(docs).collect())
    assert got == [
        ("m1", "Port A", day(2023, 5, 2), 2, "Cup", "Aland", "bat", "Aland", None, 2),
        ("m2", "port a", None, 1, "Cup", "Aland", "bat", None, "tie", 4),
        ("m3", None, None, 0, "Cup", None, "bowl", "Aland", None, 2),
        ("m4", "Port A", day(2022, 7, 1), 1, None, "Aland", "bat", "Aland", None, 0),
        ("m5", "Port A", day(2023, 1, 9), 1, "Cup", "Dorin", "field", "Dorin", None, 2),
        ("m7", "Neutralia City", day(2023, 1, 9), 1, "Cup", "Aland", "bat", "Aland", None, 2),
    ]


def test_cities_count_current_documents(spark, docs):
    got = {tuple(r) for r in quality.document_cities(docs, venues(spark)).collect()}
    assert got == {("Port A", 3, "Aland", True), ("port a", 1, None, False), (None, 1, None, False), ("Neutralia City", 1, "Neutralia", True)}


def test_each_conflict_is_found(spark):
    first, second = full_innings("Aland"), full_innings("Borea", 2)
    rows = [
        landed("none", info(toss=("Borea", "field"), winner="Borea"), [first, second]),
        landed("toss", info(toss=("borea", "bat"), winner="Borea"), [first, second]),
        landed("winner", info(winner="ALAND"), [second | {"team": "Aland"}, first | {"team": "Borea"}]),
        landed("order", info(toss=("Aland", "field")), [first, second]),
        landed("no team", info(winner="Borea"), [first, second | {"team": None}]),
        landed("score", info(), [first, second]),
        landed("several", info(toss=(None, "field"), winner="Nobody"), [first, second]),
        landed("rejected", info(city="Atlantis", toss=(None, "bat")), [first, second]),
    ]
    got = sorted(tuple(r) for r in quality.base_table_conflicts(frame(spark, rows), venues(spark)).collect())
    assert got == [
        ("no team", "batting_order"),
        ("order", "batting_order"),
        ("score", "score"),
        ("several", "batting_order"),
        ("several", "match_winner"),
        ("several", "toss_winner"),
        ("toss", "toss_winner"),
        ("winner", "match_winner"),
    ]


def test_feature_profile_of_few_and_constant_rows(spark):
    columns = reports.FEATURES
    schema = ", ".join(f"{c} double" for c in columns) + ", result int"

    def profile(values: list[tuple[float, int]]) -> dict:
        rows = [(float(x), *[7.5] * (len(columns) - 1), won) for x, won in values]
        found = {r.feature: tuple(r)[1:] for r in reports.feature_profile(spark.createDataFrame(rows, schema)).collect()}
        assert list(found) == columns
        return found

    assert set(profile([]).values()) == {(0, None, None, None, None, None, None)}
    assert set(profile([(7.5, 1)]).values()) == {(1, 7.5, None, 7.5, 7.5, 7.5, None)}
    several = profile([(1, 0), (2, 0), (4, 1), (9, 1)])
    assert several[columns[1]] == (4, 7.5, 0.0, 7.5, 7.5, 7.5, None)
    count, mean, spread, least, middle, most, related = several[columns[0]]
    assert (count, mean, least, middle, most) == (4, 4.0, 1.0, 3.0, 9.0)
    assert spread == pytest.approx((38 / 3) ** 0.5) and related == pytest.approx(5 / 38**0.5)


def test_unknown_spellings_of_cities(spark):
    listed = venues(spark, [("São Pedro", "Borea"), ("SÃO PEDRO", "Aland"), ("Port A", "Aland"), ("Sao Pedro", "Caldo")])
    cities = ["são pedro", "Sa\u0303o Pedro ", "sao pedro", "Port A", "port a", "port a", "Port  A", "Atlantis", None]
    rows = [landed(f"m{i}", info(city=city), TWO) for i, city in enumerate(cities)]
    rows += [landed("old", info(city="port a", dates=("2020-01-01",)), TWO), landed("tie", info(city="\tPort A", winner=None), TWO)]
    got = {tuple(r) for r in quality.venue_city_repairs(frame(spark, rows), listed).collect()}
    assert got == {
        ("são pedro", 1, "SÃO PEDRO", "Aland", 1),
        ("Sa\u0303o Pedro ", 1, "SÃO PEDRO", "Aland", 1),
        ("sao pedro", 1, "Sao Pedro", "Caldo", 1),
        ("port a", 3, "Port A", "Aland", 2),
        ("Port  A", 1, None, None, 1),
        ("Atlantis", 1, None, None, 1),
        ("\tPort A", 1, "Port A", "Aland", 0),
    }
