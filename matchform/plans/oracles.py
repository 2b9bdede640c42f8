"""DuckDB twins of the queries: SQL that states what each query returns.

They read views named after the tables (``match_docs``, ``venue_map``,
``roster``, ``fixtures``) and spell every rule out directly, without the Spark plan's
tricks: the decayed sums are written as the pairwise definition (a self-join
of each team's matches with all its earlier ones), the scorecards as list
arithmetic over the nested documents.  Tests run both and compare; they are
too slow for production sizes and are not used by the jobs.

Doubles are compared after rounding; ratio features round half to even at two
decimals after snapping to six, as the Spark side does.
"""

from __future__ import annotations

from matchform.schemas import FEATURES

# The current version of every landed ``.json`` document.
CURRENT_DOCUMENTS_CTE = r"""
docs AS (
  SELECT regexp_extract(path, '([^/]*)\.json$', 1) AS match_id,
         path, received_at, bad_record, info, innings
  FROM match_docs
  WHERE path LIKE '%.json'
),
cur AS (
  SELECT * FROM docs
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC, path DESC) = 1
),
wellformed AS (
  SELECT * FROM cur WHERE info IS NOT NULL AND innings IS NOT NULL
)"""


def _card(overs: str, prefix: str) -> str:
    """Scorecard columns of an innings over a list of counted overs."""
    runs = (
        f"coalesce(list_sum(list_transform({overs}, lambda o: "
        f"coalesce(list_sum(list_transform(o.deliveries, lambda d: d.runs.total)), 0))), 0)"
    )
    wickets = (
        f"coalesce(list_sum(list_transform({overs}, lambda o: "
        f"coalesce(len(list_filter(o.deliveries, lambda d: d.wickets IS NOT NULL)), 0))), 0)"
    )
    extras = (
        f"coalesce(list_sum(list_transform({overs}, lambda o: "
        f"coalesce(list_sum(list_transform(o.deliveries, lambda d: d.runs.extras)), 0))), 0)"
    )
    k = f"coalesce(len({overs}), 0)"
    m = f"coalesce(len(({overs})[-1].deliveries), 0)"
    return (
        f"CAST({runs} AS BIGINT) AS {prefix}runs, "
        f"CAST({wickets} AS BIGINT) AS {prefix}wickets, "
        f"CAST({extras} AS BIGINT) AS {prefix}extras, "
        f"CAST({k} AS BIGINT) AS {prefix}k, "
        f"CAST(CASE WHEN {k} > 0 THEN {k} - 1 + {m} // 6 ELSE 0 END AS BIGINT) AS {prefix}overs, "
        f"CAST(CASE WHEN {k} > 0 THEN {m} % 6 ELSE 0 END AS BIGINT) AS {prefix}balls, "
        f"CAST(CASE WHEN {k} > 0 THEN 6 * ({k} - 1) + {m} ELSE 0 END AS BIGINT) AS {prefix}deliveries"
    )


_FIRST_DATE = (
    "CASE WHEN regexp_full_match(info.dates[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(info.dates[1], '%Y-%m-%d') AS DATE) END"
)

# Every current document with its checks, scorecards, codes and rejection reason.
VERDICTS_CTE = (
    CURRENT_DOCUMENTS_CTE
    + r""",
assessed AS (
  SELECT match_id, path, received_at,
         (info IS NULL OR innings IS NULL) AS malformed,
         info.outcome.winner IS NOT NULL AS decided,
         coalesce(len(info.teams) = 2 AND info.teams[1] IS NOT NULL AND info.teams[2] IS NOT NULL
                  AND info.teams[1] <> info.teams[2], false) AS teams_ok,
         coalesce(len(innings), 0) AS innings_count,
         info.city AS city,
         """
    + _FIRST_DATE
    + r""" AS start_date,
         info.event.name AS event,
         list_sort(info.teams)[1] AS team_0,
         list_sort(info.teams)[2] AS team_1,
         info.toss.winner AS toss_name,
         info.toss.decision AS decision,
         info.outcome.winner AS winner,
         list_filter(innings[1].overs, lambda o: o.over < 50) AS ov1,
         list_filter(innings[2].overs, lambda o: o.over < 50) AS ov2
  FROM cur
),
carded AS (
  SELECT *, """
    + _card("ov1", "a_")
    + ", "
    + _card("ov2", "b_")
    + r"""
  FROM assessed
),
verdicts AS (
  SELECT c.*, v.country,
         CASE
           WHEN malformed THEN 'malformed'
           WHEN NOT decided THEN NULL
           WHEN NOT teams_ok THEN 'bad_teams'
           WHEN innings_count <> 2 THEN 'innings_count'
           WHEN a_k = 0 OR b_k = 0 THEN 'empty_innings'
           WHEN v.country IS NULL THEN 'unknown_city'
           WHEN start_date IS NULL THEN 'bad_date'
           WHEN event IS NULL THEN 'missing_event'
         END AS reason,
         CAST(coalesce(toss_name = team_1, false) AS INTEGER) AS toss_winner,
         CAST(CASE decision WHEN 'bat' THEN 0 WHEN 'field' THEN 1 END AS INTEGER) AS toss_decision,
         CAST(coalesce(winner = team_1, false) AS INTEGER) AS result
  FROM carded c LEFT JOIN venue_map v ON c.city = v.city
)"""
)

# The base table: usable decided matches from 2022 on.
BASE_CTE = (
    VERDICTS_CTE
    + r""",
base AS (
  SELECT match_id, country, start_date, event, team_0, team_1, toss_winner, toss_decision,
         CASE WHEN xor(toss_winner, toss_decision) = 0 THEN a_runs ELSE b_runs END AS runs_0,
         CASE WHEN xor(toss_winner, toss_decision) = 0 THEN a_wickets ELSE b_wickets END AS wickets_0,
         CASE WHEN xor(toss_winner, toss_decision) = 0 THEN a_deliveries ELSE b_deliveries END AS deliveries_0,
         CASE WHEN xor(toss_winner, toss_decision) = 1 THEN a_runs ELSE b_runs END AS runs_1,
         CASE WHEN xor(toss_winner, toss_decision) = 1 THEN a_wickets ELSE b_wickets END AS wickets_1,
         CASE WHEN xor(toss_winner, toss_decision) = 1 THEN a_deliveries ELSE b_deliveries END AS deliveries_1,
         result
  FROM verdicts
  WHERE decided AND reason IS NULL AND toss_decision IS NOT NULL
    AND start_date >= DATE '2022-01-01'
)"""
)

BASE_TABLE_SQL = "WITH " + BASE_CTE + "\nSELECT * FROM base"

REJECTED_MATCHES_SQL = (
    "WITH " + VERDICTS_CTE + "\nSELECT match_id, reason FROM verdicts WHERE reason IS NOT NULL"
)

REJECTION_SUMMARY_SQL = (
    "WITH "
    + VERDICTS_CTE
    + """
SELECT reason, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS documents
FROM verdicts WHERE reason IS NOT NULL GROUP BY ALL"""
)

ROSTER_BASE_TABLE_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT * FROM base
WHERE team_0 IN (SELECT team FROM roster) AND team_1 IN (SELECT team FROM roster)"""
)

# Both sides of every base match, with own and opponent lines.
PERSPECTIVE_CTE = r""",
perspective AS (
  SELECT match_id, start_date, 0 AS side, team_0 AS team, team_1 AS opponent,
         runs_0 AS runs_scored, wickets_0 AS wickets_lost, deliveries_0 AS deliveries_played,
         runs_1 AS runs_conceded, wickets_1 AS wickets_taken, deliveries_1 AS deliveries_bowled,
         result = 0 AS won,
         CAST(coalesce(team_0 = country, false) AS INTEGER) - CAST(coalesce(team_1 = country, false) AS INTEGER) AS home_adv
  FROM base
  UNION ALL
  SELECT match_id, start_date, 1, team_1, team_0,
         runs_1, wickets_1, deliveries_1, runs_0, wickets_0, deliveries_0,
         result = 1,
         CAST(coalesce(team_1 = country, false) AS INTEGER) - CAST(coalesce(team_0 = country, false) AS INTEGER)
  FROM base
)"""

TEAM_PERSPECTIVE_SQL = "WITH " + BASE_CTE + PERSPECTIVE_CTE + "\nSELECT * FROM perspective"

_MEASURES = [
    "runs_scored",
    "wickets_lost",
    "deliveries_played",
    "runs_conceded",
    "wickets_taken",
    "deliveries_bowled",
    "wins",
    "matches",
]


def _pairwise_sums(half_life: str | None, source: str = "perspective", key: str = "") -> str:
    """Per team-match, sums of each measure over the team's strictly earlier matches.

    ``half_life`` is an SQL expression (decayed sums) or None (plain sums).
    ``key`` names an extra column both sides must share.
    """
    weight = (
        "1" if half_life is None else f"pow(2.0, -(a.start_date - b.start_date) / CAST({half_life} AS DOUBLE))"
    )
    kind = "BIGINT" if half_life is None else "DOUBLE"
    sums = ",\n         ".join(
        f"CAST(coalesce(sum(b.{m} * {weight}), 0) AS {kind}) AS {m}" for m in _MEASURES
    )
    extra_sel = f"a.{key}, " if key else ""
    extra_on = f"a.{key} = b.{key} AND " if key else ""
    return f"""
  SELECT {extra_sel}a.match_id, a.start_date, a.side, a.team,
         {sums}
  FROM {source} a
  LEFT JOIN {source} b
    ON {extra_on}a.team = b.team
   AND (b.start_date < a.start_date OR (b.start_date = a.start_date AND b.match_id < a.match_id))
  GROUP BY ALL"""


MEASURES_CTE = r""",
measured AS (
  SELECT match_id, start_date, side, team, runs_scored, wickets_lost, deliveries_played,
         runs_conceded, wickets_taken, deliveries_bowled,
         CAST(won AS BIGINT) AS wins, CAST(1 AS BIGINT) AS matches
  FROM perspective
)"""

TEAM_FORM_SQL = (
    "WITH " + BASE_CTE + PERSPECTIVE_CTE + MEASURES_CTE + _pairwise_sums("180", "measured")
)

PRIOR_TOTALS_SQL = (
    "WITH " + BASE_CTE + PERSPECTIVE_CTE + MEASURES_CTE + _pairwise_sums(None, "measured")
)


def _pivot_sums(form: str) -> str:
    cols = ",\n       ".join(
        f"max(CASE WHEN side = {n} THEN {m} END) AS {m}_{n}" for n in (0, 1) for m in _MEASURES
    )
    return f"SELECT match_id,\n       {cols}\nFROM {form} GROUP BY match_id"


_USABLE = " AND ".join(
    f"{m}_{n} > 0"
    for n in (0, 1)
    for m in ["wickets_lost", "deliveries_played", "wickets_taken", "deliveries_bowled", "matches"]
)

PRE_MATCH_SUMS_SQL = (
    "WITH "
    + BASE_CTE
    + PERSPECTIVE_CTE
    + MEASURES_CTE
    + ",\nform AS ("
    + _pairwise_sums("180", "measured")
    + "\n),\nwide AS ("
    + _pivot_sums("form")
    + ")\nSELECT *, "
    + _USABLE
    + " AS usable FROM wide"
)


def _r(x: str) -> str:
    return f"round_even(round(({x}) * 100, 6), 0) / 100"


def _div(n: str, d: str) -> str:
    return f"CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / {d} END"


def _ratios(s: str) -> str:
    return ",\n       ".join(
        [
            f"{_r(_div(f'100 * wins{s}', f'matches{s}'))} AS win_percentage{s}",
            f"{_r(_div(f'runs_scored{s}', f'wickets_lost{s}'))} AS batting_average{s}",
            f"{_r(_div(f'100 * runs_scored{s}', f'deliveries_played{s}'))} AS batting_sr{s}",
            f"{_r(_div(f'runs_conceded{s}', f'wickets_taken{s}'))} AS bowling_average{s}",
            f"{_r(_div(f'6 * runs_conceded{s}', f'deliveries_bowled{s}'))} AS bowling_economy{s}",
        ]
    )


def _feature_sql(base_cte: str, half_life: str = "180", extra: str = "") -> str:
    home = (
        "CAST(coalesce(b.team_0 = b.country, false) AS INTEGER) "
        "- CAST(coalesce(b.team_1 = b.country, false) AS INTEGER)"
    )
    return (
        "WITH "
        + base_cte
        + PERSPECTIVE_CTE
        + MEASURES_CTE
        + ",\nform AS ("
        + _pairwise_sums(half_life, "measured")
        + "\n),\nwide AS ("
        + _pivot_sums("form")
        + f""")
SELECT b.match_id, b.team_0, b.team_1,
       CAST({home} AS INTEGER) AS home_adv_0,
       {_ratios('_0')},
       CAST(-({home}) AS INTEGER) AS home_adv_1,
       {_ratios('_1')}{extra}
FROM wide w JOIN base b USING (match_id)
WHERE {_USABLE}"""
    )


FEATURE_TABLE_SQL = _feature_sql(BASE_CTE)

LABELLED_FEATURES_SQL = _feature_sql(BASE_CTE, extra=",\n       b.start_date, b.result")

ROSTER_FEATURE_TABLE_SQL = _feature_sql(
    BASE_CTE.replace("\nbase AS (", "\nall_base AS (")
    + """,
base AS (
  SELECT * FROM all_base
  WHERE team_0 IN (SELECT team FROM roster) AND team_1 IN (SELECT team FROM roster)
)""",
)

# Every landing's own base row, then per match the latest landings before its day and their sums.
FEATURES_AS_KNOWN_SQL = (
    "WITH "
    + BASE_CTE.replace("FROM cur\n", "FROM (SELECT DISTINCT * FROM docs)\n")
    .replace("\nbase AS (\n  SELECT match_id,", "\nversions AS (\n  SELECT match_id, path, received_at,")
    + """,
base AS (
  SELECT v.* FROM cur JOIN versions v USING (match_id, path, received_at)
),
landings AS (SELECT DISTINCT match_id, path, received_at FROM docs),
known AS (
  SELECT b.match_id AS id, b.start_date AS day, l.*
  FROM base b JOIN landings l ON l.received_at < b.start_date AND l.match_id <> b.match_id
  QUALIFY row_number() OVER (PARTITION BY b.match_id, l.match_id ORDER BY l.received_at DESC, l.path DESC) = 1
),
history AS (
  SELECT k.id, pow(2.0, -(k.day - v.start_date) / 180.0) AS w, v.*
  FROM known k JOIN versions v USING (match_id, path, received_at)
  WHERE v.start_date < k.day
),
lines AS (
  SELECT id, w, team_0 AS team, runs_0 AS runs_scored, wickets_0 AS wickets_lost, deliveries_0 AS deliveries_played,
         runs_1 AS runs_conceded, wickets_1 AS wickets_taken, deliveries_1 AS deliveries_bowled,
         CAST(result = 0 AS INTEGER) AS wins, 1 AS matches FROM history
  UNION ALL
  SELECT id, w, team_1, runs_1, wickets_1, deliveries_1, runs_0, wickets_0, deliveries_0,
         CAST(result = 1 AS INTEGER), 1 FROM history
),
wide AS (
  SELECT b.match_id, """
    + ", ".join(
        f"coalesce(sum(l.{m} * l.w) FILTER (WHERE l.team = b.team_{n}), 0) AS {m}_{n}" for n in (0, 1) for m in _MEASURES
    )
    + """,
         count(*) FILTER (WHERE l.team = b.team_0) AS known_matches_0,
         count(*) FILTER (WHERE l.team = b.team_1) AS known_matches_1
  FROM base b LEFT JOIN lines l ON l.id = b.match_id
  GROUP BY b.match_id
)
SELECT b.match_id, b.start_date, b.team_0, b.team_1, known_matches_0,
       CAST(coalesce(b.team_0 = b.country, false) AS INTEGER) - CAST(coalesce(b.team_1 = b.country, false) AS INTEGER) AS home_adv_0,
       """
    + _ratios("_0")
    + """,
       known_matches_1,
       CAST(coalesce(b.team_1 = b.country, false) AS INTEGER) - CAST(coalesce(b.team_0 = b.country, false) AS INTEGER) AS home_adv_1,
       """
    + _ratios("_1")
    + """, b.result
FROM base b JOIN wide USING (match_id)"""
)

# Every fixture against all earlier matches of both teams.
FIXTURE_FEATURES_SQL = (
    "WITH "
    + BASE_CTE
    + PERSPECTIVE_CTE
    + MEASURES_CTE
    + """,
upcoming AS (
  SELECT f.fixture_id, least(f.team_a, f.team_b) AS team_0, greatest(f.team_a, f.team_b) AS team_1, f.date, v.country
  FROM fixtures f LEFT JOIN venue_map v ON f.city = v.city
),
sums AS (
  SELECT f.fixture_id, """
    + ", ".join(
        f"coalesce(sum(h.{m} * pow(2.0, -(f.date - h.start_date) / 180.0)) FILTER (WHERE h.team = f.team_{n}), 0) AS {m}_{n}"
        for n in (0, 1)
        for m in _MEASURES
    )
    + """
  FROM upcoming f LEFT JOIN measured h ON h.team IN (f.team_0, f.team_1) AND h.start_date < f.date
  GROUP BY f.fixture_id
)
SELECT CAST(f.fixture_id AS VARCHAR) AS fixture_id, f.team_0, f.team_1,
       CAST(coalesce(f.team_0 = f.country, false) AS INTEGER) - CAST(coalesce(f.team_1 = f.country, false) AS INTEGER) AS home_adv_0,
       """
    + _ratios("_0")
    + """,
       CAST(coalesce(f.team_1 = f.country, false) AS INTEGER) - CAST(coalesce(f.team_0 = f.country, false) AS INTEGER) AS home_adv_1,
       """
    + _ratios("_1")
    + """
FROM upcoming f JOIN sums USING (fixture_id)"""
)

FEATURE_PROFILE_SQL = (
    f"WITH lf AS ({LABELLED_FEATURES_SQL})\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{x}' AS feature, count(*) AS matches, avg({x}) AS mean, stddev_samp({x}) AS stddev,
       CAST(min({x}) AS DOUBLE) AS min, median(CAST({x} AS DOUBLE)) AS median, CAST(max({x}) AS DOUBLE) AS max,
       CASE WHEN min({x}) < max({x}) AND min(result) < max(result) THEN corr({x}, result) END AS correlation
FROM lf"""
        for x in FEATURES
    )
)

# Every match against all earlier ones in its city.
VENUE_CONDITIONS_SQL = (
    "WITH "
    + BASE_CTE
    + """,
placed AS (
  SELECT b.*, v.city, runs_0 + runs_1 AS runs, wickets_0 + wickets_1 AS wickets, deliveries_0 + deliveries_1 AS deliveries,
         CAST(b.result = xor(b.toss_winner, b.toss_decision) AS INTEGER) AS first_won
  FROM base b JOIN verdicts v USING (match_id)
),
paired AS (
  SELECT a.match_id, a.city, e.*, pow(2.0, -(a.start_date - e.start_date) / 180.0) AS w
  FROM placed a LEFT JOIN (SELECT match_id AS id, city AS at, start_date, runs, wickets, deliveries, first_won FROM placed) e
    ON e.at = a.city AND (e.start_date < a.start_date OR (e.start_date = a.start_date AND e.id < a.match_id))
)
SELECT match_id, city, count(id) AS earlier_matches,
       CASE WHEN sum(w * deliveries) > 0 THEN 6 * sum(w * runs) / sum(w * deliveries) END AS scoring_rate,
       CASE WHEN sum(w * wickets) > 0 THEN sum(w * runs) / sum(w * wickets) END AS batting_average,
       CASE WHEN count(id) > 0 THEN 100 * sum(w * first_won) / sum(w) END AS first_win_percentage
FROM paired GROUP BY match_id, city"""
)

BASE_TABLE_CONFLICTS_SQL = (
    "WITH "
    + BASE_CTE
    + """,
written AS (
  SELECT b.*, c.info.toss.winner AS toss_name, c.info.outcome.winner AS winner,
         c.innings[1].team AS first_team, c.innings[2].team AS second_team,
         xor(b.toss_winner, b.toss_decision) AS first_side
  FROM base b JOIN cur c USING (match_id)
)
SELECT match_id, 'toss_winner' AS conflict FROM written
WHERE toss_name IS NULL OR toss_name NOT IN (team_0, team_1)
UNION ALL
SELECT match_id, 'match_winner' FROM written WHERE winner NOT IN (team_0, team_1)
UNION ALL
SELECT match_id, 'batting_order' FROM written
WHERE first_team IS DISTINCT FROM CASE first_side WHEN 0 THEN team_0 ELSE team_1 END
   OR second_team IS DISTINCT FROM CASE first_side WHEN 0 THEN team_1 ELSE team_0 END
UNION ALL
SELECT match_id, 'score' FROM written
WHERE CASE result WHEN 0 THEN runs_0 <= runs_1 ELSE runs_1 <= runs_0 END"""
)

FORM_CALIBRATION_SQL = f"""
WITH lf AS ({LABELLED_FEATURES_SQL})
SELECT CAST(floor((win_percentage_0 - win_percentage_1) / 10) * 10 AS INTEGER) AS bucket,
       count(*) AS matches,
       count(*) FILTER (WHERE result = 0) AS side0_wins,
       count(*) FILTER (WHERE result = 0) / count(*) AS side0_share
FROM lf GROUP BY ALL"""

DECAY_WEIGHTS_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT match_id, start_date,
       pow(2.0, -(start_date - (SELECT min(start_date) FROM base)) / 180.0) AS weight
FROM base"""
)

HEAD_TO_HEAD_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT team_0, team_1, count(*) AS matches,
       count(*) FILTER (WHERE result = 0) AS wins_0,
       count(*) FILTER (WHERE result = 1) AS wins_1,
       CAST(sum(runs_0) AS BIGINT) AS runs_0, CAST(sum(runs_1) AS BIGINT) AS runs_1,
       min(start_date) AS first_date, max(start_date) AS last_date
FROM base GROUP BY ALL"""
)

TEAM_SEASON_SUMMARY_SQL = (
    "WITH "
    + BASE_CTE
    + PERSPECTIVE_CTE
    + """
SELECT team, CAST(year(start_date) AS INTEGER) AS year, count(*) AS matches,
       count(*) FILTER (WHERE won) AS wins,
       CAST(sum(runs_scored) AS BIGINT) AS runs_scored,
       CAST(sum(wickets_lost) AS BIGINT) AS wickets_lost,
       CAST(sum(deliveries_played) AS BIGINT) AS deliveries_played,
       CAST(sum(runs_conceded) AS BIGINT) AS runs_conceded,
       CAST(sum(wickets_taken) AS BIGINT) AS wickets_taken,
       CAST(sum(deliveries_bowled) AS BIGINT) AS deliveries_bowled,
       CASE WHEN sum(wickets_lost) <> 0 THEN sum(runs_scored) / sum(wickets_lost) END AS batting_average,
       CASE WHEN sum(deliveries_bowled) <> 0 THEN 6 * sum(runs_conceded) / sum(deliveries_bowled) END AS economy
FROM perspective GROUP BY ALL"""
)

HOME_RECORD_SQL = (
    "WITH "
    + BASE_CTE
    + PERSPECTIVE_CTE
    + """
SELECT team,
       CASE home_adv WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'neutral' END AS venue,
       count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
       100.0 * count(*) FILTER (WHERE won) / count(*) AS win_percentage
FROM perspective GROUP BY ALL"""
)

TOSS_EFFECT_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT country, toss_decision, count(*) AS matches,
       count(*) FILTER (WHERE result = toss_winner) AS toss_winner_wins,
       count(*) FILTER (WHERE result = toss_winner) / count(*) AS share
FROM base GROUP BY ALL"""
)

BATTING_FIRST_RECORD_SQL = (
    "WITH "
    + BASE_CTE
    + """
SELECT country, CAST(year(start_date) AS INTEGER) AS year, count(*) AS matches,
       count(*) FILTER (WHERE result = xor(toss_winner, toss_decision)) AS first_wins,
       avg(CASE WHEN xor(toss_winner, toss_decision) = 0 THEN runs_0 ELSE runs_1 END) AS mean_first_runs,
       avg(CASE WHEN xor(toss_winner, toss_decision) = 0 THEN runs_1 ELSE runs_0 END) AS mean_second_runs
FROM base GROUP BY ALL"""
)

EVENT_SUMMARY_SQL = (
    "WITH "
    + BASE_CTE
    + """,
plays AS (
  SELECT event, team_0 AS team, result = 0 AS won, start_date FROM base
  UNION ALL SELECT event, team_1, result = 1, start_date FROM base
),
per_team AS (
  SELECT event, team, count(*) FILTER (WHERE won) AS wins FROM plays GROUP BY ALL
),
top AS (
  SELECT event, team AS top_team, wins AS top_wins FROM per_team
  QUALIFY row_number() OVER (PARTITION BY event ORDER BY wins DESC, team) = 1
)
SELECT b.event, count(*) AS matches,
       (SELECT count(DISTINCT team) FROM plays p WHERE p.event IS NOT DISTINCT FROM b.event) AS teams,
       min(start_date) AS first_date, max(start_date) AS last_date,
       any_value(t.top_team) AS top_team, CAST(any_value(t.top_wins) AS BIGINT) AS top_wins
FROM base b LEFT JOIN top t ON b.event IS NOT DISTINCT FROM t.event
GROUP BY b.event"""
)

DISTINCT_TEAMS_SQL = (
    "WITH "
    + BASE_CTE
    + """,
plays AS (SELECT team_0 AS team, start_date FROM base UNION ALL SELECT team_1, start_date FROM base)
SELECT team, count(*) AS matches, min(start_date) AS first_date, max(start_date) AS last_date
FROM plays GROUP BY ALL"""
)

LATEST_TEAM_FORM_SQL = (
    "WITH "
    + BASE_CTE
    + PERSPECTIVE_CTE
    + MEASURES_CTE
    + """,
cutoff_day AS (SELECT max(start_date) + 1 AS d FROM base),
sums AS (
  SELECT team, count(*) AS n, """
    + ", ".join(
        f"sum({m} * pow(2.0, -((SELECT d FROM cutoff_day) - start_date) / 180.0)) AS {m}" for m in _MEASURES
    )
    + """
  FROM measured WHERE start_date < (SELECT d FROM cutoff_day) GROUP BY team
)
SELECT team, n AS matches, """
    + _ratios("")
    + "\nFROM sums"
)

FULL_GRID_FORM_SQL = (
    "WITH "
    + BASE_CTE
    + """,
grid AS (
  SELECT b.match_id, b.start_date, r.team,
         CASE WHEN r.team = b.team_0 THEN b.runs_0 WHEN r.team = b.team_1 THEN b.runs_1 ELSE 0 END AS runs_scored,
         CASE WHEN r.team = b.team_0 THEN b.wickets_0 WHEN r.team = b.team_1 THEN b.wickets_1 ELSE 0 END AS wickets_lost,
         CASE WHEN r.team = b.team_0 THEN b.deliveries_0 WHEN r.team = b.team_1 THEN b.deliveries_1 ELSE 0 END AS deliveries_played,
         CASE WHEN r.team = b.team_0 THEN b.runs_1 WHEN r.team = b.team_1 THEN b.runs_0 ELSE 0 END AS runs_conceded,
         CASE WHEN r.team = b.team_0 THEN b.wickets_1 WHEN r.team = b.team_1 THEN b.wickets_0 ELSE 0 END AS wickets_taken,
         CASE WHEN r.team = b.team_0 THEN b.deliveries_1 WHEN r.team = b.team_1 THEN b.deliveries_0 ELSE 0 END AS deliveries_bowled,
         CASE WHEN (r.team = b.team_0 AND b.result = 0) OR (r.team = b.team_1 AND b.result = 1) THEN 1 ELSE 0 END AS wins,
         CASE WHEN r.team IN (b.team_0, b.team_1) THEN 1 ELSE 0 END AS matches
  FROM base b CROSS JOIN (SELECT DISTINCT team FROM roster) r
),
sided AS (SELECT *, 0 AS side FROM grid),
sums AS ("""
    + _pairwise_sums("180", "sided")
    + """
)
SELECT match_id, team, """
    + ", ".join(_MEASURES)
    + "\nFROM sums"
)

HALF_LIFE_GRID_SQL = "\nUNION ALL\n".join(
    f"SELECT {h} AS half_life, * FROM ({_feature_sql(BASE_CTE, str(h))})"
    for h in (30, 90, 180, 365, 730)
)

# Document-level tables ----------------------------------------------------------

DELIVERIES_CTE = (
    CURRENT_DOCUMENTS_CTE
    + r""",
inns AS (
  SELECT match_id, unnest(generate_series(1, len(innings))) AS innings_no, innings
  FROM wellformed
),
inn AS (
  SELECT match_id, CAST(innings_no AS INTEGER) AS innings_no, innings[innings_no] AS i FROM inns
),
ovs AS (
  SELECT match_id, innings_no, i.team AS team,
         unnest(generate_series(1, len(i.overs))) AS op, i.overs AS overs
  FROM inn
),
ov AS (
  SELECT match_id, innings_no, team, CAST(op - 1 AS INTEGER) AS over_pos, overs[op] AS o FROM ovs
),
balls AS (
  SELECT match_id, innings_no, team, over_pos, o.over AS over_no,
         unnest(generate_series(1, len(o.deliveries))) AS bp, o.deliveries AS ds
  FROM ov
),
deliveries AS (
  SELECT match_id, innings_no, team, over_pos, over_no, CAST(bp - 1 AS INTEGER) AS ball_pos,
         ds[bp].runs.total AS runs, ds[bp].runs.extras AS extras,
         ds[bp].wickets IS NOT NULL AS is_wicket
  FROM balls
)"""
)

DELIVERIES_SQL = "WITH " + DELIVERIES_CTE + "\nSELECT * FROM deliveries"

OVER_SUMMARY_SQL = (
    "WITH "
    + DELIVERIES_CTE
    + """
SELECT match_id, innings_no, over_pos, o.over AS over_no,
       CAST(coalesce(list_sum(list_transform(o.deliveries, lambda d: d.runs.total)), 0) AS BIGINT) AS runs,
       CAST(coalesce(len(list_filter(o.deliveries, lambda d: d.wickets IS NOT NULL)), 0) AS BIGINT) AS wickets,
       CAST(coalesce(list_sum(list_transform(o.deliveries, lambda d: d.runs.extras)), 0) AS BIGINT) AS extras,
       CAST(coalesce(len(o.deliveries), 0) AS BIGINT) AS deliveries
FROM ov"""
)

RUNS_BY_OVER_NUMBER_SQL = f"""
WITH os AS ({OVER_SUMMARY_SQL})
SELECT over_no, count(*) AS overs, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(wickets) AS BIGINT) AS wickets, CAST(sum(extras) AS BIGINT) AS extras,
       CAST(sum(deliveries) AS BIGINT) AS deliveries,
       sum(runs) / count(*) AS run_rate, sum(wickets) / count(*) AS wicket_rate
FROM os GROUP BY over_no"""


def _scorecard_sql(cutoffs: str | None) -> str:
    cut = "c.cutoff" if cutoffs else "50"
    cut_from = f", (SELECT unnest({cutoffs}) AS cutoff) c" if cutoffs else ""
    cut_col = "CAST(c.cutoff AS INTEGER) AS cutoff, " if cutoffs else ""
    overs = f"list_filter(i.overs, lambda o: o.over < {cut} AND {cut} > 0)"
    return (
        "WITH "
        + DELIVERIES_CTE
        + f""",
cards AS (
  SELECT match_id, innings_no, {cut_col}i.team AS team, {_card(overs, '')}
  FROM inn{cut_from}
)
SELECT match_id, innings_no, {'cutoff, ' if cutoffs else ''}team, runs, wickets, overs, balls, deliveries, extras
FROM cards"""
    )


INNINGS_SCORECARD_SQL = _scorecard_sql(None)

SCORECARD_AT_OVER_SQL = _scorecard_sql("[10, 20, 30, 40, 50]")

FALL_OF_WICKETS_SQL = (
    "WITH "
    + DELIVERIES_CTE
    + """,
counted AS (
  SELECT *, sum(coalesce(runs, 0)) OVER (
      PARTITION BY match_id, innings_no ORDER BY over_pos, ball_pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score
  FROM deliveries WHERE over_no < 50
)
SELECT match_id, innings_no,
       CAST(row_number() OVER (PARTITION BY match_id, innings_no ORDER BY over_pos, ball_pos) AS INTEGER) AS wicket_no,
       CAST(score AS BIGINT) AS score, over_no, ball_pos
FROM counted WHERE is_wicket"""
)

MATCH_HEADER_SQL = (
    "WITH "
    + CURRENT_DOCUMENTS_CTE
    + """
SELECT match_id, info.city AS city, """
    + _FIRST_DATE
    + """ AS first_date,
       CAST(coalesce(len(info.dates), 0) AS INTEGER) AS n_dates, info.event.name AS event,
       info.toss.winner AS toss_winner, info.toss.decision AS toss_decision,
       info.outcome.winner AS winner, info.outcome.result AS result,
       CAST(len(innings) AS INTEGER) AS innings_count
FROM wellformed"""
)

DOCUMENT_CITIES_SQL = (
    "WITH "
    + CURRENT_DOCUMENTS_CTE
    + """
SELECT w.city, w.documents, v.country, v.country IS NOT NULL AS mapped
FROM (SELECT info.city AS city, count(*) AS documents FROM wellformed GROUP BY ALL) w
LEFT JOIN venue_map v ON w.city = v.city"""
)

REDELIVERY_CHANGES_SQL = r"""
WITH docs AS (
  SELECT regexp_extract(path, '([^/]*)\.json$', 1) AS match_id, path, received_at, info, innings
  FROM match_docs WHERE path LIKE '%.json'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY received_at, path) AS up,
            row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC, path DESC) AS down,
            count(*) OVER (PARTITION BY match_id) AS landings
  FROM docs
)
SELECT f.match_id, f.landings, f.received_at AS first_received, l.received_at AS last_received,
       (f.info IS DISTINCT FROM l.info OR f.innings IS DISTINCT FROM l.innings) AS changed
FROM ranked f JOIN ranked l ON f.match_id = l.match_id AND f.up = 1 AND l.down = 1
WHERE f.landings > 1"""

LATE_ARRIVALS_SQL = (
    "WITH "
    + CURRENT_DOCUMENTS_CTE
    + """,
firsts AS (SELECT match_id, min(received_at) AS first_received FROM docs GROUP BY match_id),
dated AS (
  SELECT w.match_id, """
    + _FIRST_DATE
    + """ AS match_date, f.first_received
  FROM wellformed w JOIN firsts f USING (match_id)
)
SELECT match_id, match_date, first_received,
       CAST(CAST(first_received AS DATE) - match_date AS INTEGER) AS lag
FROM dated
WHERE match_date IS NOT NULL AND CAST(first_received AS DATE) - match_date > 14"""
)

DAILY_ARRIVALS_SQL = r"""
WITH docs AS (
  SELECT regexp_extract(path, '([^/]*)\.json$', 1) AS match_id, path, received_at, info
  FROM match_docs WHERE path LIKE '%.json'
),
firsts AS (SELECT match_id, min(received_at) AS r FROM docs GROUP BY match_id),
files AS (
  SELECT CAST(received_at AS DATE) AS day, count(*) AS files,
         count(*) FILTER (WHERE info IS NULL) AS malformed
  FROM docs GROUP BY ALL
),
news AS (SELECT CAST(r AS DATE) AS day, count(*) AS new_matches FROM firsts GROUP BY ALL)
SELECT f.day, f.files, coalesce(n.new_matches, 0) AS new_matches,
       f.files - coalesce(n.new_matches, 0) AS redeliveries, f.malformed
FROM files f LEFT JOIN news n USING (day)"""

COMPACT_DOCUMENTS_SQL = (
    "WITH "
    + CURRENT_DOCUMENTS_CTE
    + """
SELECT match_id, path, received_at, (info IS NULL OR innings IS NULL) AS malformed,
       CAST(CASE WHEN info IS NOT NULL AND innings IS NOT NULL THEN len(innings) END AS INTEGER) AS innings_count,
       CAST(CASE WHEN info IS NULL OR innings IS NULL THEN 0 ELSE
         coalesce(list_sum(list_transform(innings, lambda i:
           coalesce(list_sum(list_transform(i.overs, lambda o: coalesce(len(o.deliveries), 0))), 0))), 0)
       END AS BIGINT) AS deliveries
FROM cur"""
)


CHASE_OUTCOMES_SQL = (
    "WITH "
    + BASE_CTE
    + """,
chases AS (
  SELECT CASE WHEN xor(toss_winner, toss_decision) = 0 THEN runs_0 ELSE runs_1 END + 1 AS target,
         result <> xor(toss_winner, toss_decision) AS chased
  FROM base
),
banded AS (SELECT target // 25 AS band, target, chased FROM chases)
SELECT band * 25 / 50.0 AS rate_band, min(target) AS min_target, max(target) AS max_target,
       count(*) AS matches, count(*) FILTER (WHERE chased) AS chase_wins,
       count(*) FILTER (WHERE chased) / count(*) AS chase_share
FROM banded GROUP BY band"""
)

VENUE_PAR_BY_OVER_SQL = (
    "WITH "
    + BASE_CTE
    + """,
first_cards AS (
  SELECT c.match_id, CAST(k.cutoff AS INTEGER) AS cutoff, """
    + _card("list_filter(c.innings[1].overs, lambda o: o.over < k.cutoff AND k.cutoff > 0)", "")
    + """
  FROM wellformed c, (SELECT unnest([10, 20, 30, 40, 50]) AS cutoff) k
  WHERE len(c.innings) >= 1
)
SELECT b.country, f.cutoff, count(*) AS innings, avg(f.runs) AS mean_runs,
       avg(f.wickets) AS mean_wickets, CAST(quantile_disc(f.runs, 0.5) AS BIGINT) AS par_runs
FROM first_cards f JOIN base b USING (match_id)
GROUP BY ALL"""
)

TEAM_RANKINGS_SQL = (
    "WITH "
    + BASE_CTE
    + PERSPECTIVE_CTE
    + MEASURES_CTE
    + """,
days AS (
  SELECT max(start_date) + 1 AS now_day, CAST(max(start_date) + 1 - INTERVAL 1 MONTH AS DATE) AS then_day
  FROM base
),
sums AS (
  SELECT team, count(*) AS matches,
         sum(wins * pow(2.0, -(now_day - start_date) / 180.0)) AS w_now,
         sum(matches * pow(2.0, -(now_day - start_date) / 180.0)) AS m_now,
         sum(wins * pow(2.0, -(then_day - start_date) / 180.0)) FILTER (WHERE start_date < then_day) AS w_then,
         sum(matches * pow(2.0, -(then_day - start_date) / 180.0)) FILTER (WHERE start_date < then_day) AS m_then
  FROM measured, days
  WHERE start_date < now_day
  GROUP BY team
),
pct AS (
  SELECT team, matches, """
    + _r(_div("100 * w_now", "m_now"))
    + " AS win_percentage, "
    + _r(_div("100 * w_then", "m_then"))
    + """ AS pct_then
  FROM sums
),
ranked AS (
  SELECT team, matches, win_percentage,
         CAST(rank() OVER (ORDER BY win_percentage DESC) AS INTEGER) AS rank,
         CAST(CASE WHEN pct_then IS NOT NULL
                   THEN rank() OVER (PARTITION BY pct_then IS NULL ORDER BY pct_then DESC) END AS INTEGER)
           AS previous_rank
  FROM pct
)
SELECT team, matches, win_percentage, rank, previous_rank, previous_rank - rank AS movement
FROM ranked"""
)


def all_sql() -> dict[str, str]:
    """Every SQL twin, by the name of the query it states."""
    return {
        "rejection_summary": REJECTION_SUMMARY_SQL,
        "roster_base_table": ROSTER_BASE_TABLE_SQL,
        "team_perspective": TEAM_PERSPECTIVE_SQL,
        "team_form": TEAM_FORM_SQL,
        "prior_totals": PRIOR_TOTALS_SQL,
        "pre_match_sums": PRE_MATCH_SUMS_SQL,
        "labelled_features": LABELLED_FEATURES_SQL,
        "roster_feature_table": ROSTER_FEATURE_TABLE_SQL,
        "features_as_known": FEATURES_AS_KNOWN_SQL,
        "fixture_features": FIXTURE_FEATURES_SQL,
        "feature_profile": FEATURE_PROFILE_SQL,
        "venue_conditions": VENUE_CONDITIONS_SQL,
        "base_table_conflicts": BASE_TABLE_CONFLICTS_SQL,
        "form_calibration": FORM_CALIBRATION_SQL,
        "decay_weights": DECAY_WEIGHTS_SQL,
        "head_to_head": HEAD_TO_HEAD_SQL,
        "team_season_summary": TEAM_SEASON_SUMMARY_SQL,
        "home_record": HOME_RECORD_SQL,
        "toss_effect": TOSS_EFFECT_SQL,
        "batting_first_record": BATTING_FIRST_RECORD_SQL,
        "event_summary": EVENT_SUMMARY_SQL,
        "chase_outcomes": CHASE_OUTCOMES_SQL,
        "venue_par_by_over": VENUE_PAR_BY_OVER_SQL,
        "team_rankings": TEAM_RANKINGS_SQL,
        "distinct_teams": DISTINCT_TEAMS_SQL,
        "latest_team_form": LATEST_TEAM_FORM_SQL,
        "full_grid_form": FULL_GRID_FORM_SQL,
        "half_life_grid": HALF_LIFE_GRID_SQL,
        "deliveries": DELIVERIES_SQL,
        "over_summary": OVER_SUMMARY_SQL,
        "runs_by_over_number": RUNS_BY_OVER_NUMBER_SQL,
        "innings_scorecard": INNINGS_SCORECARD_SQL,
        "scorecard_at_over": SCORECARD_AT_OVER_SQL,
        "fall_of_wickets": FALL_OF_WICKETS_SQL,
        "match_header": MATCH_HEADER_SQL,
        "document_cities": DOCUMENT_CITIES_SQL,
        "redelivery_changes": REDELIVERY_CHANGES_SQL,
        "late_arrivals": LATE_ARRIVALS_SQL,
    }
