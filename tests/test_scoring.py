"""Scorecards and over summaries of hand-built innings, against a direct count."""

from __future__ import annotations

from documents import ball, frame, info, innings, landed, over

from matchform.operators import deliveries as balls


def expected_card(inn: dict, cutoff: int = 50) -> dict:
    counted = [o for o in inn["overs"] if o["over"] < cutoff and cutoff > 0]
    runs = sum(d["runs"]["total"] or 0 for o in counted for d in (o["deliveries"] or []))
    wickets = sum(d["wickets"] is not None for o in counted for d in (o["deliveries"] or []))
    extras = sum(d["runs"]["extras"] or 0 for o in counted for d in (o["deliveries"] or []))
    if not counted:
        return dict(runs=0, wickets=0, overs=0, balls=0, deliveries=0, extras=0)
    k, m = len(counted), len(counted[-1]["deliveries"] or [])
    return dict(
        runs=runs, wickets=wickets, overs=k - 1 + m // 6, balls=m % 6,
        deliveries=6 * (k - 1) + m, extras=extras,
    )


# Odd innings: a 7-ball over with a wide, an empty wickets list, a two-wicket
# ball, an over numbered 50, an over with no deliveries and a short last over.
ODD = innings(
    "Aland",
    [
        over(0, [ball(1), ball(2, 1), ball(0, wickets=[]), ball(4), ball(1), ball(0), ball(6)]),
        over(1, [ball(0, wickets=[{"kind": "bowled"}, {"kind": "run out"}]), ball(3)]),
        over(2, []),
        over(3, [ball(1, 1), ball(2), ball(1)]),
        over(50, [ball(6), ball(6)]),
    ],
)
SHORT = innings("Borea", [over(0, [ball(1)] * 6), over(1, [ball(2)] * 4)])
EMPTY = innings("Borea", [])


def _docs(spark):
    return frame(
        spark,
        [
            landed("1", info(), [ODD, SHORT]),
            landed("2", info(winner=None, result="no result"), [EMPTY]),
        ],
    )


def test_innings_scorecard_counts(spark):
    got = {
        (r.match_id, r.innings_no): r.asDict()
        for r in balls.innings_scorecard(_docs(spark)).collect()
    }
    for key, inn in {("1", 1): ODD, ("1", 2): SHORT, ("2", 1): EMPTY}.items():
        want = expected_card(inn)
        row = got[key]
        assert {k: row[k] for k in want} == want, key
        assert row["team"] == inn["team"]


def test_scorecard_at_over_cutoffs(spark):
    rows = balls.scorecard_at_over(_docs(spark), cutoffs=[0, 2, 2, 4, 60]).collect()
    assert len(rows) == 3 * 4
    for r in rows:
        inn = {("1", 1): ODD, ("1", 2): SHORT, ("2", 1): EMPTY}[(r.match_id, r.innings_no)]
        want = expected_card(inn, r.cutoff)
        assert {k: r[k] for k in want} == want, (r.match_id, r.innings_no, r.cutoff)


def test_over_summary_and_deliveries(spark):
    overs = {(r.innings_no, r.over_pos): r for r in balls.over_summary(_docs(spark)).collect() if r.match_id == "1"}
    assert (overs[(1, 0)].runs, overs[(1, 0)].wickets, overs[(1, 0)].extras, overs[(1, 0)].deliveries) == (14, 1, 1, 7)
    assert (overs[(1, 1)].wickets, overs[(1, 1)].deliveries) == (1, 2)
    assert (overs[(1, 2)].runs, overs[(1, 2)].deliveries) == (0, 0)
    assert overs[(1, 4)].over_no == 50
    flat = balls.deliveries(_docs(spark)).where("match_id = '1'").collect()
    assert len(flat) == 7 + 2 + 0 + 3 + 2 + 6 + 4
    assert sum(r.is_wicket for r in flat) == 2


def test_fall_of_wickets(spark):
    rows = balls.fall_of_wickets(_docs(spark)).orderBy("wicket_no").collect()
    assert [(r.wicket_no, r.score, r.over_no, r.ball_pos) for r in rows] == [(1, 3, 0, 2), (2, 14, 1, 0)]
