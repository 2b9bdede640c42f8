"""Ratings of teams by whom they beat and lost to."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.decay import DEFAULT_HALF_LIFE


def team_strength(base: DataFrame, half_life: float = DEFAULT_HALF_LIFE) -> DataFrame:
    """``team``, its number of ``matches`` and its ``strength``, relative to an average of 1.

    A win of *a* over *b* is as likely as ``strength_a / (strength_a + strength_b)``.  The logarithms of the
    strengths are those that make the results likeliest, each match weighted by how recent it is, less half
    their sum of squares, which keeps unbeaten teams finite.  That is a logistic regression with one coefficient per
    team, +1 for the winner and -1 for the loser.  Matches are added up by winner and loser first, so it
    runs over pairs of teams, however often they met.
    """
    if not half_life > 0:
        raise ValueError("half_life must be positive")
    names = F.array("team_0", "team_1")
    last = base.agg(F.max("start_date")).scalar()
    weight = F.pow(F.lit(2.0), -F.datediff(last, F.col("start_date")).cast("double") / F.lit(float(half_life)))
    won = base.select(names[F.col("result")].alias("winner"), names[1 - F.col("result")].alias("loser"), weight.alias("weight"))
    pairs = won.groupBy("winner", "loser").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("matches")).checkpoint()
    sides = pairs.select("matches", F.explode(F.array("winner", "loser")).alias("team"))
    teams = sides.groupBy("team").agg(F.sum("matches").alias("matches"))
    order = {r.team: i for i, r in enumerate(teams.select("team").orderBy("team").collect())}  # as many as coefficients
    if not order:
        return teams.select("team", "matches", F.lit(1.0).alias("strength"))

    @F.udf(VectorUDT())
    def versus(a, b):
        return SparseVector(len(order), {order[a]: 1.0, order[b]: -1.0})

    # each pair from both ends, so that there are wins and defeats to tell apart
    ends = pairs.select(versus("winner", "loser").alias("features"), F.lit(1.0).alias("label"), (F.col("weight") / 2).alias("weight")).unionByName(
        pairs.select(versus("loser", "winner").alias("features"), F.lit(0.0).alias("label"), (F.col("weight") / 2).alias("weight"))
    )
    total = pairs.agg(F.sum("weight")).first()[0]
    learner = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, regParam=1 / total, tol=1e-14, maxIter=1_000)
    found = learner.fit(ends.checkpoint()).coefficients.toArray()
    rated = base.sparkSession.createDataFrame([(team, float(found[i])) for team, i in order.items()], "team string, log double")
    return teams.join(rated, "team").select("team", "matches", F.exp("log").alias("strength"))
