"""Chase bands, venue par scores and team rankings on hand-built inputs."""

from __future__ import annotations

import datetime as dt
import math

from documents import T0, ball, frame, full_innings, info, innings, landed, over

from matchform import schemas
from matchform.operators import deliveries, form, reports


def _base(spark, rows):
    """Base rows from ``(match_id, date, team_0, team_1, toss_winner, toss_decision, runs_0, runs_1, result)``."""
    full = [
        (m, "Aland", d, "Cup", t0, t1, tw, td, r0, 3, 300, r1, 4, 300, res)
        for (m, d, t0, t1, tw, td, r0, r1, res) in rows
    ]
    return spark.createDataFrame(full, schemas.BASE)


D = dt.date(2023, 5, 1)


def test_chase_bands_split_on_exact_targets(spark):
    # side 0 bats first when toss (winner 0, bat) or (winner 1, field)
    base = _base(
        spark,
        [
            ("a", D, "A", "B", 0, 0, 24, 10, 0),  # target 25 -> 0.5 rpo band, defended
            ("b", D, "A", "B", 1, 1, 23, 30, 1),  # side 0 first, target 24 -> band 0.0, chased
            ("c", D, "A", "B", 0, 1, 40, 249, 0),  # side 1 first, target 250 -> band 5.0, chased
            ("d", D, "A", "B", 1, 0, 10, 274, 1),  # side 1 first, target 275 -> band 5.5, defended
            ("e", D, "A", "B", 1, 0, 300, 273, 0),  # side 1 first, target 274 -> band 5.0, chased
        ],
    )
    got = {r.rate_band: r.asDict() for r in reports.chase_outcomes(base).collect()}
    assert set(got) == {0.0, 0.5, 5.0, 5.5}
    assert (got[0.0]["matches"], got[0.0]["chase_wins"]) == (1, 1)
    assert (got[0.5]["matches"], got[0.5]["chase_wins"]) == (1, 0)
    assert (got[5.0]["matches"], got[5.0]["chase_wins"], got[5.0]["chase_share"]) == (2, 2, 1.0)
    assert (got[5.0]["min_target"], got[5.0]["max_target"]) == (250, 274)
    assert got[5.5]["chase_wins"] == 0


def test_first_innings_cards_use_the_current_landing(spark):
    # Over 0 has seven listed balls (a wide re-bowled); over 1 has a wicket ball.
    first = innings(
        "Aland",
        [
            over(0, [ball(1)] * 6 + [ball(2, extras=1)]),
            over(1, [ball(4), ball(0, wickets=[{"kind": "bowled"}])]),
            over(10, [ball(6)]),
        ],
    )
    later = T0 + dt.timedelta(days=2)
    docs = frame(
        spark,
        [
            landed("m1", info(), [full_innings("Aland", 3), full_innings("Borea", 1)]),
            landed("m1", info(), [first, full_innings("Borea", 1)], received=later),
            landed("m2", info(winner=None, result="no result"), []),
            landed("m3", None, None, bad="{cut"),
        ],
    )
    got = {(r.match_id, r.cutoff): (r.runs, r.wickets) for r in deliveries.first_innings_cards(docs, (1, 10, 11)).collect()}
    assert got == {("m1", 1): (8, 0), ("m1", 10): (12, 1), ("m1", 11): (18, 1)}


def _lower_median(values):
    s = sorted(values)
    return s[(len(s) - 1) // 2]


def test_venue_par_is_the_exact_lower_median(spark):
    runs = {"m1": 100, "m2": 250, "m3": 250, "m4": 180, "m5": 90, "m6": 400, "m7": 999}
    country = {"m1": "X", "m2": "X", "m3": "X", "m4": "X", "m5": "Y", "m6": "Y"}  # m7 is not a base match
    cards = spark.createDataFrame(
        [(m, c, r if c == 50 else r // 2, 2) for m, r in runs.items() for c in (20, 50)],
        "match_id string, cutoff int, runs bigint, wickets bigint",
    )
    base = spark.createDataFrame(list(country.items()), "match_id string, country string")
    got = {(r.country, r.cutoff): r.asDict() for r in reports.venue_par_by_over(cards, base).collect()}
    for (ctry, cutoff), row in got.items():
        values = [runs[m] if cutoff == 50 else runs[m] // 2 for m, c in country.items() if c == ctry]
        assert row["innings"] == len(values)
        assert row["par_runs"] == _lower_median(values)
        assert math.isclose(row["mean_runs"], sum(values) / len(values))
        assert row["mean_wickets"] == 2.0
    assert set(got) == {("X", 20), ("X", 50), ("Y", 20), ("Y", 50)}
    assert got[("X", 50)]["par_runs"] == 180
    assert got[("Y", 50)]["par_runs"] == 90


def _brute_rank(pcts: dict):
    return {t: 1 + sum(1 for o in pcts.values() if o > p) for t, p in pcts.items()}


def test_rankings_share_ties_and_report_movement(spark):
    rows = [
        ("a", dt.date(2023, 1, 10), "A", "B", 0, 0, 200, 150, 0),
        ("b", dt.date(2023, 2, 10), "A", "C", 0, 0, 200, 150, 1),
        ("c", dt.date(2023, 3, 1), "B", "C", 0, 0, 200, 150, 0),
        ("d", dt.date(2023, 3, 20), "C", "D", 0, 0, 200, 150, 0),  # D debuts inside the last month
        ("e", dt.date(2023, 4, 1), "A", "B", 0, 0, 200, 150, 1),
    ]
    base = _base(spark, rows)
    got = {r.team: r.asDict() for r in form.team_rankings(base).collect()}

    def pct(day):
        w, m = {}, {}
        for _, d, t0, t1, *_rest, res in rows:
            if d >= day:
                continue
            k = 2.0 ** (-(day - d).days / 180.0)
            for side, team in ((0, t0), (1, t1)):
                m[team] = m.get(team, 0.0) + k
                w[team] = w.get(team, 0.0) + k * (res == side)
        return {t: round(100 * w[t] / m[t], 2) for t in m}

    now = pct(dt.date(2023, 4, 2))
    then = pct(dt.date(2023, 3, 2))
    assert {t: r["win_percentage"] for t, r in got.items()} == now
    assert {t: r["rank"] for t, r in got.items()} == _brute_rank(now)
    assert {t: r["previous_rank"] for t, r in got.items() if t in then} == _brute_rank(then)
    assert got["D"]["previous_rank"] is None and got["D"]["movement"] is None
    for r in got.values():
        if r["previous_rank"] is not None:
            assert r["movement"] == r["previous_rank"] - r["rank"]
    assert got["A"]["matches"] == 3
