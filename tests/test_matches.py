"""Base-table and quarantine rules on hand-built documents."""

from __future__ import annotations

import datetime as dt

import pytest
from documents import T0, ball, frame, full_innings, info, innings, landed, over, venues

from matchform.operators import deliveries as balls
from matchform.operators import matches
from matchform.operators.documents import current_documents, landed_documents
from matchform.sources.tables import read_document_files

TWO = [full_innings("Aland", 1), full_innings("Borea", 2)]


def _base_and_rejects(spark, rows):
    verdict = matches.verdicts(frame(spark, rows), venues(spark))
    base = {r.match_id: r.asDict() for r in matches.base_rows(verdict).collect()}
    rejected = {r.match_id: r.reason for r in matches.rejected(verdict).collect()}
    return base, rejected


def test_rejection_reasons_in_order(spark):
    rows = [
        landed("m1", None, None, bad="{truncated"),
        landed("m2", info(teams=("Aland", "Aland")), TWO),
        landed("m3", info(), TWO[:1]),
        landed("m4", info(), [TWO[0], innings("Borea", [])]),
        landed("m5", info(city="port a"), TWO),
        landed("m6", info(city=" Port A"), TWO),
        landed("m7", info(dates=("2023-02-30",)), TWO),
        landed("m8", info(dates=()), TWO),
        landed("m9", info(event=None), TWO),
        landed("m10", info(city=None, winner=None, result="tie"), TWO[:1]),
        landed("m11", info(toss=("Aland", "bowl")), TWO),
        landed("m12", info(), TWO, suffix=".json.part"),
        landed("m13", info(teams=("Aland", "Aland"), city="nowhere", dates=("bad",)), TWO),
    ]
    base, rejected = _base_and_rejects(spark, rows)
    assert rejected == {
        "m1": "malformed",
        "m2": "bad_teams",
        "m3": "innings_count",
        "m4": "empty_innings",
        "m5": "unknown_city",
        "m6": "unknown_city",
        "m7": "bad_date",
        "m8": "bad_date",
        "m9": "missing_event",
        "m13": "bad_teams",
    }
    # undecided and unknown toss decisions are dropped, not rejected
    assert base == {}


def test_codes_and_innings_assignment(spark):
    a = full_innings("Aland", 1)  # 300 runs
    b = full_innings("Borea", 2)  # 600 runs
    rows = [
        # Aland (side 0) wins the toss and bats: side 0 gets the first innings
        landed("bat0", info(toss=("Aland", "bat"), winner="Aland"), [a, b]),
        # Aland wins the toss and fields: side 1 bats first
        landed("field0", info(toss=("Aland", "field"), winner="Borea"), [a, b]),
        # Borea (side 1) wins the toss and fields: side 0 bats first
        landed("field1", info(teams=("Borea", "Aland"), toss=("Borea", "field")), [a, b]),
        # upper-case winner names neither team: coded 0
        landed("upper", info(toss=("BOREA", "bat"), winner="BOREA"), [a, b]),
        landed("old", info(dates=("2021-12-31",)), [a, b]),
    ]
    base, rejected = _base_and_rejects(spark, rows)
    assert rejected == {}
    assert set(base) == {"bat0", "field0", "field1", "upper"}
    assert (base["bat0"]["runs_0"], base["bat0"]["runs_1"], base["bat0"]["result"]) == (300, 600, 0)
    assert (base["field0"]["toss_winner"], base["field0"]["toss_decision"]) == (0, 1)
    assert (base["field0"]["runs_0"], base["field0"]["runs_1"], base["field0"]["result"]) == (600, 300, 1)
    assert (base["field1"]["toss_winner"], base["field1"]["runs_0"]) == (1, 300)
    assert (base["upper"]["toss_winner"], base["upper"]["result"]) == (0, 0)
    assert base["bat0"]["team_0"] == "Aland" and base["bat0"]["country"] == "Aland"
    assert base["bat0"]["start_date"] == dt.date(2023, 3, 1)
    assert base["bat0"]["deliveries_0"] == 300 and base["bat0"]["wickets_0"] == 0


def test_latest_landing_wins(spark):
    later = T0 + dt.timedelta(days=40)
    rows = [
        landed("x", info(winner="Aland"), TWO),
        landed("x", info(winner="Borea"), TWO, received=later),
        landed("y", info(), TWO),
        landed("y", info(winner=None, result="no result"), TWO, received=later),
        landed("z", None, None, bad="{"),
        landed("z", info(), TWO, received=later),
    ]
    base, rejected = _base_and_rejects(spark, rows)
    assert set(base) == {"x", "z"} and base["x"]["result"] == 1
    assert rejected == {}


def test_one_row_of_each_current_landing(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [landed("x", info(), TWO), landed("x", info(event="New"), TWO, received=later), landed("x", info(event="New"), TWO, received=later)]
    rows += [landed("y", info(event="Once"), TWO), {**landed("z", info(event="No time"), TWO), "received_at": None}, landed("z", info(event="Timed"), TWO)]
    found = current_documents(frame(spark, rows), ["info"]).collect()
    assert sorted((r.match_id, r.info.event.name) for r in found) == [("x", "New"), ("y", "Once"), ("z", "Timed")]


def test_strict_mode_names_the_match(spark):
    docs = frame(spark, [landed("good", info(), TWO), landed("bad", info(city="Atlantis"), TWO)])
    with pytest.raises(Exception, match="invalid match bad: unknown_city"):
        matches.strict_base_table(docs, venues(spark)).collect()
    ok = frame(spark, [landed("good", info(), TWO)])
    assert matches.strict_base_table(ok, venues(spark)).count() == 1


def test_missing_lists_hide_no_wickets_of_others(spark):
    out = [{"kind": "bowled"}]
    doc = landed("m", info(), [innings("Aland", None), innings("Borea", [over(0, None), over(1, [ball(4), ball(0, wickets=out)])])])
    got = [tuple(r) for r in balls.fall_of_wickets(frame(spark, [doc])).collect()]
    assert got == [("m", 2, 1, 4, 1, 1)]


def test_match_ids_are_file_names_as_written(spark, tmp_path):
    names = ["a b é", "a+b", "a%20b"]
    for name in names:
        (tmp_path / f"{name}.json").write_text('{"info": {"city": "Port A"}, "innings": []}')
    docs = landed_documents(read_document_files(spark, str(tmp_path)))
    assert sorted(r.match_id for r in docs.collect()) == sorted(names)


def test_only_possible_base_rows_are_scored_and_all_are_checked(spark):
    old = landed("old", info(dates=("2019-03-01",)), TWO)
    empty = landed("empty", info(dates=("2019-03-01",)), [innings("Aland", []), TWO[1]])
    verdict = {r.match_id: r for r in matches.verdicts(frame(spark, [old, empty, landed("new", info(), TWO)]), venues(spark)).collect()}
    assert {k: r.reason for k, r in verdict.items()} == {"old": None, "empty": "empty_innings", "new": None}
    assert verdict["old"].first_card.runs == 0 < verdict["new"].first_card.runs
