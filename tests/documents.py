"""Build small landed-document tables by hand for tests."""

from __future__ import annotations

import datetime as dt

from matchform import schemas

T0 = dt.datetime(2023, 1, 1, 12, 0, 0)


def ball(total: int = 1, extras: int = 0, wickets=None) -> dict:
    return {"runs": {"total": total, "extras": extras}, "wickets": wickets}


def over(number: int, balls: list) -> dict:
    return {"over": number, "deliveries": balls}


def innings(team: str, overs: list) -> dict:
    return {"team": team, "overs": overs}


def full_innings(team: str, runs_per_ball: int = 1, n_overs: int = 50, wickets: int = 0) -> dict:
    """``n_overs`` six-ball overs; the first ball of the first ``wickets`` overs is a dismissal."""
    return innings(
        team,
        [
            over(i, [ball(runs_per_ball, wickets=[{"kind": "caught"}] if (b == 0 and i < wickets) else None) for b in range(6)])
            for i in range(n_overs)
        ],
    )


def info(
    teams=("Aland", "Borea"),
    city="Port A",
    dates=("2023-03-01",),
    event="Cup",
    toss=("Aland", "bat"),
    winner="Aland",
    result=None,
) -> dict:
    return {
        "teams": list(teams) if teams is not None else None,
        "city": city,
        "dates": list(dates) if dates is not None else None,
        "event": {"name": event},
        "toss": {"winner": toss[0], "decision": toss[1]},
        "outcome": {"winner": winner, "result": result, "by": None},
        "match_type": "ODI",
    }


def landed(match_id: str, doc_info, doc_innings, received=T0, suffix=".json", bad=None) -> dict:
    return {
        "path": f"odi/drop={received:%Y-%m-%d}/{match_id}{suffix}",
        "received_at": received,
        "bad_record": bad,
        "info": doc_info,
        "innings": doc_innings,
    }


def frame(spark, rows: list[dict]):
    ordered = [tuple(r[f.name] for f in schemas.LANDED_DOCUMENTS.fields) for r in rows]
    return spark.createDataFrame(ordered, schemas.LANDED_DOCUMENTS)


def venues(spark, pairs=(("Port A", "Aland"), ("Neutralia City", "Neutralia"))):
    return spark.createDataFrame(list(pairs), "city string, country string")
