"""Decayed pre-match sums against the pairwise definition, and form properties."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from matchform import schemas
from matchform.operators import form
from matchform.operators.decay import decay_weights, decayed_prior_sums

TEAMS = ["Aland", "Borea", "Caldo", "Dorin", "Essel"]


def random_base(seed: int, n: int = 120, span_days: int = 2200):
    """Base-table rows; Aland plays in a third of the matches, some on the same day."""
    rng = random.Random(seed)
    rows = []
    start = dt.date(2022, 1, 1)
    for i in range(n):
        a = "Aland" if i % 3 == 0 else rng.choice(TEAMS[1:])
        b = rng.choice([t for t in TEAMS if t != a])
        t0, t1 = sorted([a, b])
        day = start + dt.timedelta(days=rng.randrange(0, span_days, 1 if i % 5 else 400))
        rows.append(
            (
                f"m{rng.randrange(10**6):06d}{i}",
                rng.choice(["Aland", "Neutralia", "Borea"]),
                day,
                "Cup",
                t0,
                t1,
                rng.randint(0, 1),
                rng.randint(0, 1),
                rng.randint(50, 350),
                rng.randint(0, 10),
                rng.randint(60, 310),
                rng.randint(50, 350),
                rng.randint(0, 10),
                rng.randint(60, 310),
                rng.randint(0, 1),
            )
        )
    return rows


def brute_force(rows, half_life):
    """Per (match_id, side): the eight sums over the team's earlier matches."""
    long = []
    for r in rows:
        m = dict(zip(schemas.BASE_COLUMNS, r))
        for n in (0, 1):
            o = 1 - n
            long.append(
                dict(
                    match_id=m["match_id"], day=m["start_date"], side=n, team=m[f"team_{n}"],
                    x=[m[f"runs_{n}"], m[f"wickets_{n}"], m[f"deliveries_{n}"], m[f"runs_{o}"],
                       m[f"wickets_{o}"], m[f"deliveries_{o}"], int(m["result"] == n), 1],
                )
            )
    out = {}
    for a in long:
        sums = [0.0] * 8
        for b in long:
            if b["team"] != a["team"] or (b["day"], b["match_id"]) >= (a["day"], a["match_id"]):
                continue
            w = 1.0 if half_life is None else 2.0 ** (-(a["day"] - b["day"]).days / half_life)
            sums = [s + x * w for s, x in zip(sums, b["x"])]
        out[(a["match_id"], a["side"])] = sums
    return out


@pytest.mark.parametrize("seed,half_life", [(1, 180.0), (2, 30.0), (3, 1.0), (4, 5000.0)])
def test_team_form_matches_definition(spark, seed, half_life):
    rows = random_base(seed)
    base = spark.createDataFrame(rows, schemas.BASE)
    want = brute_force(rows, half_life)
    got = form.team_form(base, half_life=half_life).collect()
    assert len(got) == len(want)
    for r in got:
        exp = want[(r.match_id, r.side)]
        for name, e in zip(schemas.MEASURES, exp):
            v = r[name]
            assert v == pytest.approx(e, rel=1e-9, abs=1e-12), (r.match_id, name)


def test_prior_totals_are_plain_sums(spark):
    rows = random_base(5)
    base = spark.createDataFrame(rows, schemas.BASE)
    want = brute_force(rows, None)
    for r in form.prior_totals(base).collect():
        assert [r[m] for m in schemas.MEASURES] == [int(x) for x in want[(r.match_id, r.side)]]


def test_generic_sums_are_finite_over_thousands_of_half_lives(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(days=30 * i) for i in range(200)]
    df = spark.createDataFrame([("k", d, f"{i:04d}", 1.0) for i, d in enumerate(days)], "key string, start_date date, match_id string, x double")
    got = decayed_prior_sums(df, ["x"], keys=["key"], half_life=2.0).orderBy("start_date").collect()
    # rows are 15 half-lives apart: the i-th sum is 2^-15 + 2^-30 + ... + 2^-15i
    assert got[0].x == 0.0
    for i, r in enumerate(got[1:], start=1):
        want = sum(2.0 ** (-15 * k) for k in range(1, i + 1))
        assert r.x == pytest.approx(want, rel=1e-12)


def test_features_do_not_use_own_match(spark):
    rows = sorted(random_base(6), key=lambda r: (r[2], r[0]))
    # the last match has no later one: changing its own line must leave all sums as they were
    changed = rows[:-1] + [rows[-1][:8] + (999, 10, 300) + rows[-1][11:14] + (1 - rows[-1][14],)]
    sums = [sorted(map(tuple, form.pre_match_sums(spark.createDataFrame(x, schemas.BASE)).collect())) for x in (rows, changed)]
    assert sums[0] == sums[1]


def _match(match_id, day, runs, result):
    return (match_id, "Aland", day, "Cup", "Aland", "Borea", 0, 1, runs[0], 5, 300, runs[1], 10, 240, result)


def test_ratios_of_worked_matches(spark):
    first, second = dt.date(2023, 1, 1), dt.date(2023, 6, 30)  # 180 days apart: the first counts half
    rows = [_match("a", first, (200, 100), 0), _match("b", second, (300, 150), 1), _match("c", second + dt.timedelta(days=180), (0, 0), 0)]
    got = {r.match_id: r for r in form.feature_table(spark.createDataFrame(rows, schemas.BASE)).collect()}
    assert set(got) == {"b", "c"}  # no history before the first match
    c = got["c"]
    # weights 1/4 and 1/2: runs 200/4 + 300/2 = 200 and 100/4 + 150/2 = 100
    assert (c.home_adv_0, c.home_adv_1) == (1, -1)
    assert (c.win_percentage_0, c.win_percentage_1) == (33.33, 66.67)
    assert (c.batting_average_0, c.batting_average_1) == (53.33, 13.33)  # 200 / 3.75, 100 / 7.5
    assert (c.batting_sr_0, c.batting_sr_1) == (88.89, 55.56)  # 200 / 225, 100 / 180
    assert (c.bowling_average_0, c.bowling_average_1) == (13.33, 53.33)
    assert (c.bowling_economy_0, c.bowling_economy_1) == (3.33, 5.33)  # 6 * 100 / 180, 6 * 200 / 225


def test_decay_weights_of_worked_days(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 6, 30), dt.date(2023, 12, 27)]
    rows = [_match(str(i), day, (1, 1), 0) for i, day in enumerate(days)]
    got = decay_weights(spark.createDataFrame(rows, schemas.BASE)).orderBy("match_id").collect()
    assert [r.weight for r in got] == [1.0, 0.5, 0.25]


def test_every_half_life_keeps_the_same_matches(spark):
    first = dt.date(2022, 1, 1)
    rows = [_match("a", first, (200, 100), 0), _match("b", first + dt.timedelta(days=1_200), (1, 1), 0)]
    got = form.half_life_grid(spark.createDataFrame(rows, schemas.BASE), half_lives=(1, 30, 180)).collect()
    assert sorted((r.half_life, r.match_id, r.batting_average_0) for r in got) == [(1, "b", 40.0), (30, "b", 40.0), (180, "b", 40.0)]


def test_form_of_added_measures(spark):
    first = dt.date(2023, 1, 1)
    rows = [_match("a", first, (200, 100), 0), _match("b", first + dt.timedelta(days=180), (1, 1), 0)]
    base = spark.createDataFrame(rows, schemas.BASE).selectExpr("*", "cast(8 as int) as sixes_0", "cast(null as int) as sixes_1")
    got = form.measure_form(base, ["sixes", "runs", "sixes"]).where("match_id = 'b'").collect()
    assert sorted((r.side, r.measure, round(r.own, 9), round(r.opponent, 9)) for r in got) == [
        (0, "runs", 100.0, 50.0), (0, "sixes", 4.0, 0.0), (1, "runs", 50.0, 100.0), (1, "sixes", 0.0, 4.0),
    ]


def test_feature_properties(spark):
    base = spark.createDataFrame(random_base(7), schemas.BASE)
    rows = form.feature_table(base).collect()
    assert rows
    for r in rows:
        assert r.home_adv_0 == -r.home_adv_1
        assert 0 <= r.win_percentage_0 <= 100 and 0 <= r.win_percentage_1 <= 100
        assert round(r.batting_sr_0, 2) == r.batting_sr_0


def test_shifting_dates_changes_nothing(spark):
    rows = random_base(8)
    shifted = [r[:2] + (r[2] + dt.timedelta(days=1000),) + r[3:] for r in rows]
    a = sorted(map(tuple, form.feature_table(spark.createDataFrame(rows, schemas.BASE)).collect()))
    b = sorted(map(tuple, form.feature_table(spark.createDataFrame(shifted, schemas.BASE)).collect()))
    assert a == b


def test_rounding_is_half_even(spark):
    from pyspark.sql import functions as F

    from matchform.functions.codes import round_half_even

    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (4.625,), (37 / 8,)], "x double")
    got = [r.y for r in df.select(round_half_even(F.col("x")).alias("y")).collect()]
    assert got == [0.12, 1.02, 0.54, 4.62, 4.62]


def test_custom_weight_series_gives_the_decayed_sums(spark):
    """A weight series 2^(-days / 180) reproduces the half-life form, and a constant one plain sums."""
    from pyspark.sql import functions as F

    from matchform.operators.decay import decayed_prior_sums

    rows = [
        ("A", "m1", "2023-01-01", 3),
        ("A", "m2", "2023-01-01", 5),
        ("A", "m3", "2023-03-15", 7),
        ("A", "m4", "2024-08-01", 11),
        ("B", "m5", "2023-02-01", 13),
        ("B", "m6", "2023-02-20", 17),
    ]
    df = spark.createDataFrame(rows, "team string, match_id string, d string, x bigint").select(
        "team", "match_id", F.col("d").cast("date").alias("start_date"), "x"
    )
    days = F.datediff("start_date", F.lit("2023-01-01").cast("date")).cast("double")
    weighted = decayed_prior_sums(df, ["x"], weight=F.pow(F.lit(2.0), -days / 180.0))
    halved = decayed_prior_sums(df, ["x"], half_life=180.0)
    plain = decayed_prior_sums(df, ["x"], weight=F.lit(2.0))
    a = {r.match_id: r.x for r in weighted.collect()}
    b = {r.match_id: r.x for r in halved.collect()}
    c = {r.match_id: r.x for r in plain.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert abs(a[k] - b[k]) <= 1e-9 * max(1.0, abs(b[k]))
    assert c == {"m1": 0.0, "m2": 3.0, "m3": 8.0, "m4": 15.0, "m5": 0.0, "m6": 13.0}


def test_feature_table_with_a_weight_column_equals_half_life(spark, data_root):
    from pyspark.sql import functions as F

    from matchform.operators import form, matches
    from matchform.sources.tables import read_match_docs, read_venues

    folder = str(data_root / "sf0.001")
    base = matches.base_table(read_match_docs(spark, folder), read_venues(spark, folder))
    days = F.datediff("start_date", F.lit("2022-01-01").cast("date")).cast("double")
    with_w = base.withColumn("w", F.pow(F.lit(2.0), -days / 180.0))
    got = sorted(tuple(r) for r in form.feature_table(with_w, weight="w").collect())
    want = sorted(tuple(r) for r in form.feature_table(base).collect())
    assert len(got) == len(want) > 0
    for x, y in zip(got, want):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 0.01 + 1e-9
            else:
                assert u == v
