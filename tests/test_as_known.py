"""Features without hindsight, over documents that land late, are corrected, withdrawn or dated anew."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from documents import frame, full_innings, info, landed
from frames import duck, rows_of_duck, rows_of_spark, same_rows

from matchform.operators.as_known import features_as_known
from matchform.plans import oracles

TEAMS = ["Aland", "Borea", "Caldo"]
FIRST = dt.date(2023, 1, 1)


def random_landings(seed: int) -> list[dict]:
    """Made-up matches with up to four landings each, some before the match's own present date."""
    draw = random.Random(seed)
    rows = []
    for i in range(60):
        at = dt.datetime(2023, 1, 1, 8) + dt.timedelta(days=draw.randint(0, 300))
        teams = draw.sample(TEAMS, 2)
        doc = None
        for _ in range(draw.choice([1, 1, 2, 4])):
            if doc is None or draw.random() < 0.7:
                day = at.date() - dt.timedelta(days=draw.choice([0, 0, 1, 2, 200, -30]))
                innings = [full_innings(t, draw.randint(1, 3), draw.randint(1, 4), draw.randint(0, 2)) for t in teams]
                doc = info(teams=teams, dates=(str(day),), toss=(teams[0], "bat"), winner=draw.choice([*teams, None])), innings
            broken = draw.random() < 0.1
            rows.append(landed(f"m{i}", None if broken else doc[0], None if broken else doc[1], received=at))
            at += draw.choice([dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(days=40)])
        if draw.random() < 0.2:  # at midnight, which the new day doesn't know yet
            rows[-1]["received_at"] = dt.datetime.combine(rows[-1]["received_at"].date(), dt.time())
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equal_to_all_pairs_of_matches_and_landings(spark, tmp_path, seed):
    docs, venues = frame(spark, random_landings(seed)), spark.createDataFrame([("Port A", "Aland")], "city string, country string")
    con = duck(None)
    for name, table in (("match_docs", docs), ("venue_map", venues)):
        table.coalesce(1).write.parquet(f"{tmp_path}/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}/*.parquet')")
    want = rows_of_duck(con, oracles.FEATURES_AS_KNOWN_SQL)
    assert len(want) > 30 and any(r[4] for r in want)
    report = same_rows(rows_of_spark(features_as_known(docs, venues)), want)
    assert report is None, report
