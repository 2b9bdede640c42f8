"""Column builders for match codes, dates and ratios.

Sides are coded by the sorted team names: side 0 is the name that sorts first
by code point, side 1 the other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """Parse a ``yyyy-mm-dd`` string; null when absent or not a calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def first_date(dates: Column) -> Column:
    """The first listed date, parsed strictly; null when none or invalid."""
    return strict_date(F.get(dates, 0))


def side_code(name: Column, team_1: Column) -> Column:
    """1 when ``name`` equals ``team_1`` exactly, else 0 (also for a null name)."""
    return F.coalesce((name == team_1).cast("int"), F.lit(0))


def decision_code(decision: Column) -> Column:
    """``bat`` is 0 and ``field`` is 1; anything else is null."""
    return F.when(decision == "bat", 0).when(decision == "field", 1).cast("int")


def batting_first(toss_winner: Column, toss_decision: Column) -> Column:
    """The side batting first: the toss winner XOR the decision code."""
    return toss_winner.bitwiseXOR(toss_decision)


def home_advantage(team: Column, opponent: Column, country: Column) -> Column:
    """+1 when the team is the venue country, -1 when its opponent is, else 0."""
    return F.coalesce((team == country).cast("int"), F.lit(0)) - F.coalesce(
        (opponent == country).cast("int"), F.lit(0)
    )


def day_number(date: Column) -> Column:
    """Whole days since 1970-01-01."""
    return F.datediff(date, F.lit("1970-01-01").cast("date"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def round_half_even(x: Column, decimals: int = 2) -> Column:
    """Round half to even at ``decimals`` places, the way a scale-rint-unscale does.

    The value is first snapped to 6 more decimals so that floating-point noise
    around an exact tie (for example 4.125 reached as 4.12499999999) still
    rounds to the even neighbour.
    """
    scale = 10.0**decimals
    return F.rint(F.round(x * F.lit(scale), 6)) / F.lit(scale)
