"""Stored tables: JSON landing round trip, merges, refreshes and snapshots."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import os

from documents import T0, frame, full_innings, info, landed, venues
from pyspark.sql import functions as F

from matchform.operators import matches, quality
from matchform.sources.tables import read_document_files, read_roster_json, read_venue_json

TWO = [full_innings("Aland", 1, wickets=4), full_innings("Borea", 2, wickets=7)]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_json_landing_round_trip(spark, tmp_path):
    docs = {
        "101": {"info": info(), "innings": TWO},
        "102": {"info": info(toss=("Borea", "field"), winner="Borea"), "innings": TWO},
    }
    for i, (mid, doc) in enumerate(docs.items()):
        drop = tmp_path / f"drop=2023-03-0{i + 2}"
        drop.mkdir()
        path = drop / f"{mid}.json"
        path.write_text(json.dumps(doc, indent=2))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    (tmp_path / "drop=2023-03-02" / "103.json.part").write_text('{"info": {')
    # made-up truncated file, as a feed writes when a transfer breaks
    (tmp_path / "drop=2023-03-02" / "104.json").write_text('{"info": {"teams": ["A"')
    read = read_document_files(spark, str(tmp_path))
    assert read.count() == 3
    assert read.where(F.col("bad_record").isNotNull() & F.col("info").isNull()).count() == 1
    got = matches.base_table(read, venues(spark))
    want = matches.base_table(frame(spark, [landed(m, d["info"], d["innings"]) for m, d in docs.items()]), venues(spark))
    assert _rows(got) == _rows(want)
    verdict = matches.verdicts(read, venues(spark))
    assert {r.match_id: r.reason for r in matches.rejected(verdict).collect()} == {"104": "malformed"}


def test_lookup_json_readers(spark, tmp_path):
    (tmp_path / "venues.json").write_text(json.dumps({"Port A": "Aland", "Åsvik": "Borea"}))
    (tmp_path / "teams.json").write_text(json.dumps(["Borea", "Aland"]))
    assert _rows(read_venue_json(spark, str(tmp_path / "venues.json"))) == [("Port A", "Aland"), ("Åsvik", "Borea")]
    assert _rows(read_roster_json(spark, str(tmp_path / "teams.json"))) == [("Aland", 2), ("Borea", 1)]


def _history(spark):
    rows = []
    for i in range(12):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=10 * i)
        teams = ("Aland", "Borea") if i % 2 else ("Aland", "Caldo")
        winner = teams[i % 2]
        rows.append(
            landed(f"h{i:02d}", info(teams=teams, dates=(day.isoformat(),), winner=winner, toss=(teams[0], "bat")),
                   [full_innings(teams[0], 1 + i % 3, wickets=3 + i % 4), full_innings(teams[1], 2, wickets=5)], received=T0 + dt.timedelta(days=10 * i))
        )
    return rows


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(v)), (x, y)
            else:
                assert u == v, (x, y)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()
