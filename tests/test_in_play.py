"""Chances during a chase: stages worked out by hand, and predictions on made-up seasons."""

from __future__ import annotations

import random

import numpy as np
import pytest
from documents import ball, frame, full_innings, info, innings, landed, over, venues

from matchform.operators.in_play import chase_stages, in_play_win_probability


def test_stages_of_worked_chases(spark):
    chase = innings("Borea", [over(i, [ball(3), ball(0, wickets=[])]) for i in (0, 9, 10, 30, 50)])
    rows = [
        landed("long", info(winner="Borea"), [full_innings("Aland"), chase]),
        landed("field", info(toss=("Borea", "field"), winner="Aland"), [full_innings("Aland"), full_innings("Borea", 2, 20, 1)]),
        landed("short", info(), [full_innings("Aland"), full_innings("Borea", 1, 10)]),
    ]
    got = sorted(tuple(r) for r in chase_stages(frame(spark, rows), venues(spark), (10, 30, 10, 31)).collect())
    assert got == [("field", 2023, 10, 181, 1, 0), ("long", 2023, 10, 295, 2, 1), ("long", 2023, 30, 292, 3, 1)]
    with pytest.raises(ValueError):
        chase_stages(frame(spark, rows), venues(spark), (0, 10))


def season(year: int, matches: int) -> list[dict]:
    """Made-up chases at a steady pace; the side that gets there first wins."""
    draw, rows = random.Random(year), []
    for i in range(matches):
        pace, out = draw.choice([2, 4, 6, 8, 10]), draw.randint(0, 9)
        overs = [over(n, [ball(pace, wickets=[{"kind": "bowled"}] if n < out else None), ball(0)]) for n in range(min(50, 301 // pace + 1))]
        won = len(overs) * pace > 300
        rows.append(landed(f"{year}-{i}", info(dates=(f"{year}-05-01",), winner="Borea" if won else "Aland"), [full_innings("Aland"), innings("Borea", overs)]))
    return rows


def test_chances_learn_from_earlier_years(spark):
    rows = season(2022, 60) + season(2023, 60) + season(2024, 40)

    def chances(docs: list[dict]) -> dict:
        return {(r.match_id, r.cutoff): (r.win_probability, r.chase_won) for r in in_play_win_probability(frame(spark, docs), venues(spark)).collect()}

    got = chances(rows)
    first, later = [[x for (match, _), x in got.items() if match.startswith("2022") == own] for own in (True, False)]
    assert first and all(p is None for p, _ in first)
    assert np.mean([(p > 0.5) == won for p, won in later]) > 0.9
    # neither its result nor a later year changes a match's chances
    rows[60]["info"]["outcome"]["winner"] = "Aland" if rows[60]["info"]["outcome"]["winner"] == "Borea" else "Borea"
    again = chances(rows[:120])
    assert {k: v[0] for k, v in again.items()} == pytest.approx({k: v[0] for k, v in got.items() if k in again})
    assert chances([]) == {}
