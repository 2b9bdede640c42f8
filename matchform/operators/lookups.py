"""Joins with small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at most this many rows are broadcast; larger ones go through a
# shuffle join instead.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check runs a bounded count (it stops after ``max_rows + 1`` rows).  Above
    the bound the frame is returned as is and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_country(df: DataFrame, venues: DataFrame, city_col: str = "city") -> DataFrame:
    """Add ``country``: the venue country of ``city_col``, matched exactly.

    Case, surrounding spaces and Unicode normal form all count, so a variant
    spelling gets a null country.
    """
    lookup = venues.select(F.col("city").alias("_venue_city"), F.col("country"))
    return df.join(
        small_side(lookup), F.col(city_col) == F.col("_venue_city"), "left"
    ).drop("_venue_city")


def roster_only(df: DataFrame, roster: DataFrame, cols: tuple[str, ...] = ("team_0", "team_1")) -> DataFrame:
    """Keep rows whose every column in ``cols`` names a roster team exactly."""
    teams = small_side(roster.select("team").distinct())
    for c in cols:
        df = df.join(teams.withColumnRenamed("team", f"_roster_{c}"), F.col(c) == F.col(f"_roster_{c}"), "left_semi")
    return df
