"""Column builders that score nested overs and innings in place.

They use Spark's higher-order array functions, so a whole innings is scored
inside one row without exploding it or shuffling: the cost is linear in the
deliveries and stays in the JVM.

Counting rules (they decide the numbers):

* runs are ``runs.total``; extras are summed apart and never added to runs;
* a delivery is a wicket ball when its ``wickets`` field is present, even as an
  empty list, and it counts once however many dismissals it lists;
* an over's deliveries are all listed balls, wides and no-balls included;
* balls faced in an innings are ``6 * (k - 1) + m`` where ``k`` is the number of
  counted overs and ``m`` the balls listed in the last of them by list position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_OVERS = 50


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def over_stats(over: Column) -> Column:
    """Struct ``runs, wickets, extras, deliveries`` (bigint) of one over.

    A missing or empty delivery list gives zeros.
    """
    return F.struct(
        _delivery_sum(over, lambda d: d["runs"]["total"]).alias("runs"),
        _wicket_balls(over).alias("wickets"),
        _delivery_sum(over, lambda d: d["runs"]["extras"]).alias("extras"),
        F.coalesce(F.size(over["deliveries"]), F.lit(0)).cast("bigint").alias("deliveries"),
    )


def counted_overs(overs: Column, cutoff: Column | int = MAX_OVERS) -> Column:
    """The overs whose over number is below ``cutoff``, in list order.

    A cutoff of zero or less keeps none.
    """
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return F.filter(overs, lambda o: (o["over"] < c) & (c > 0))


def _over_sum(overs: Column, per_over) -> Column:
    """Sum of ``per_over(over)`` (a bigint) over a list of overs; 0 for none."""
    return F.coalesce(F.aggregate(overs, _zero(), lambda acc, o: acc + per_over(o)), _zero())


def _delivery_sum(over: Column, value) -> Column:
    """Sum of ``value(delivery)`` over one over's deliveries; 0 for none."""
    return F.coalesce(
        F.aggregate(
            over["deliveries"],
            _zero(),
            lambda acc, d: acc + F.coalesce(value(d).cast("bigint"), _zero()),
        ),
        _zero(),
    )


def _wicket_balls(over: Column) -> Column:
    return F.coalesce(
        F.size(F.filter(over["deliveries"], lambda d: d["wickets"].isNotNull())), F.lit(0)
    ).cast("bigint")


def innings_card(innings: Column, cutoff: Column | int = MAX_OVERS) -> Column:
    """Scorecard struct of one innings over the overs numbered below ``cutoff``.

    Fields: ``team, counted, runs, wickets, extras, overs, balls, deliveries``
    where ``counted`` is the number of counted overs.  With no counted overs
    every count is 0 (a zero card).
    """
    return card_of_counted(innings["team"], counted_overs(innings["overs"], cutoff))


def card_of_counted(team: Column, counted: Column) -> Column:
    """Scorecard struct of an innings from its already filtered list of counted overs.

    Each total is one fold with a primitive accumulator: folding a struct
    allocates a row per step and is several times slower.  ``counted`` is
    referenced several times, so callers that score many rows should first
    project it as a column of its own: Spark then filters the overs once per
    row instead of once per field.
    """
    k = F.coalesce(F.size(counted), F.lit(0)).cast("bigint")
    last = F.try_element_at(counted, F.lit(-1))
    last_balls = F.coalesce(F.size(last["deliveries"]), F.lit(0)).cast("bigint")
    whole = F.when(k > 0, k - 1 + F.floor(last_balls / 6)).otherwise(_zero()).cast("bigint")
    balls = F.when(k > 0, last_balls % 6).otherwise(_zero()).cast("bigint")
    return F.struct(
        team.alias("team"),
        k.alias("counted"),
        _over_sum(counted, lambda o: _delivery_sum(o, lambda d: d["runs"]["total"])).alias("runs"),
        _over_sum(counted, _wicket_balls).alias("wickets"),
        _over_sum(counted, lambda o: _delivery_sum(o, lambda d: d["runs"]["extras"])).alias("extras"),
        whole.alias("overs"),
        balls.alias("balls"),
        (whole * 6 + balls).alias("deliveries"),
    )


def document_deliveries(innings: Column) -> Column:
    """Number of listed deliveries across all innings and overs of a document."""
    return F.coalesce(
        F.aggregate(
            innings,
            _zero(),
            lambda acc, inn: acc
            + F.coalesce(
                F.aggregate(
                    inn["overs"],
                    _zero(),
                    lambda a, o: a + F.coalesce(F.size(o["deliveries"]), F.lit(0)),
                ),
                _zero(),
            ),
        ),
        _zero(),
    )
