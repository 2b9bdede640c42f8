"""Declared schemas of the inputs and outputs.

Documents are never schema-inferred: the reader declares the fields the jobs
use, which also lets Parquet prune nested columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

DELIVERY = T.StructType(
    [
        T.StructField(
            "runs",
            T.StructType(
                [
                    T.StructField("total", T.IntegerType()),
                    T.StructField("extras", T.IntegerType()),
                ]
            ),
        ),
        T.StructField(
            "wickets", T.ArrayType(T.StructType([T.StructField("kind", T.StringType())]))
        ),
    ]
)

OVER = T.StructType(
    [
        T.StructField("over", T.IntegerType()),
        T.StructField("deliveries", T.ArrayType(DELIVERY)),
    ]
)

INNINGS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("overs", T.ArrayType(OVER)),
    ]
)

INFO = T.StructType(
    [
        T.StructField("teams", T.ArrayType(T.StringType())),
        T.StructField("city", T.StringType()),
        T.StructField("dates", T.ArrayType(T.StringType())),
        T.StructField("event", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "toss",
            T.StructType(
                [
                    T.StructField("winner", T.StringType()),
                    T.StructField("decision", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "outcome",
            T.StructType(
                [
                    T.StructField("winner", T.StringType()),
                    T.StructField("result", T.StringType()),
                    T.StructField(
                        "by",
                        T.StructType(
                            [
                                T.StructField("runs", T.IntegerType()),
                                T.StructField("wickets", T.IntegerType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
        T.StructField("match_type", T.StringType()),
    ]
)

# One match document as it sits in a JSON file.
DOCUMENT = T.StructType(
    [
        T.StructField("info", INFO),
        T.StructField("innings", T.ArrayType(INNINGS)),
    ]
)

# The landed-documents table: one row per landed file.
LANDED_DOCUMENTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("bad_record", T.StringType()),
        T.StructField("info", INFO),
        T.StructField("innings", T.ArrayType(INNINGS)),
    ]
)

BASE_COLUMNS = [
    "match_id",
    "country",
    "start_date",
    "event",
    "team_0",
    "team_1",
    "toss_winner",
    "toss_decision",
    "runs_0",
    "wickets_0",
    "deliveries_0",
    "runs_1",
    "wickets_1",
    "deliveries_1",
    "result",
]

BASE = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("event", T.StringType()),
        T.StructField("team_0", T.StringType()),
        T.StructField("team_1", T.StringType()),
        T.StructField("toss_winner", T.IntegerType()),
        T.StructField("toss_decision", T.IntegerType()),
        T.StructField("runs_0", T.LongType()),
        T.StructField("wickets_0", T.LongType()),
        T.StructField("deliveries_0", T.LongType()),
        T.StructField("runs_1", T.LongType()),
        T.StructField("wickets_1", T.LongType()),
        T.StructField("deliveries_1", T.LongType()),
        T.StructField("result", T.IntegerType()),
    ]
)

# The eight pre-match measures every form feature is a ratio of.
MEASURES = [
    "runs_scored",
    "wickets_lost",
    "deliveries_played",
    "runs_conceded",
    "wickets_taken",
    "deliveries_bowled",
    "wins",
    "matches",
]

# The five ratio features per side, in output order.
RATIOS = [
    "win_percentage",
    "batting_average",
    "batting_sr",
    "bowling_average",
    "bowling_economy",
]

# What a model may learn from: both sides' home advantage and ratios.
FEATURES = [f"{x}_{n}" for n in (0, 1) for x in ("home_adv", *RATIOS)]

FEATURE_COLUMNS = ["match_id", "team_0", "team_1", *FEATURES]

REJECTION_REASONS = [
    "malformed",
    "bad_teams",
    "innings_count",
    "empty_innings",
    "unknown_city",
    "bad_date",
    "missing_event",
]
