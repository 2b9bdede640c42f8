"""The chasing side's chance of winning, from the score at several stages of the chase.

Scores are cut per landed document, in its own row, so only a few numbers per stage travel on.  Every
calendar year is judged by a logistic regression on all earlier years, so one model is fitted per year of play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions import scoring
from matchform.functions.codes import batting_first
from matchform.operators import matches
from matchform.plans.workspace import checkpoint_root

CUTOFFS = (10, 20, 30, 40)


def chase_stages(docs: DataFrame, venues: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """One row per base match and over of ``cutoffs`` (1 to 49) from which on the chase still had an over.

    Columns ``match_id, year, cutoff, runs_needed, wickets_lost, chase_won``, with the score in overs numbered below the cutoff.
    """
    wanted = sorted({int(c) for c in cutoffs})
    if not wanted or wanted[0] < 1 or wanted[-1] >= scoring.MAX_OVERS:
        raise ValueError("cutoffs must lie between 1 and 49")
    second = F.get(F.col("innings"), 1)

    def stage(cutoff: int) -> F.Column:
        card = scoring.innings_card(second, F.lit(cutoff))
        on = F.exists(second["overs"], lambda o: (o["over"] >= cutoff) & (o["over"] < scoring.MAX_OVERS))
        return F.when(on, F.struct(F.lit(cutoff).alias("cutoff"), card["runs"].alias("scored"), card["wickets"].alias("wickets_lost")))

    stages = F.array_compact(F.array(*map(stage, wanted))).alias("stages")
    base = matches.base_rows(matches.verdicts(docs, venues, carry=[stages]), carry=["stages"])
    first = batting_first(F.col("toss_winner"), F.col("toss_decision"))
    target = F.when(first == 0, F.col("runs_0")).otherwise(F.col("runs_1")) + 1
    rows = base.select("match_id", F.year("start_date").alias("year"), target.alias("target"), (F.col("result") != first).cast("int").alias("chase_won"), F.inline("stages"))
    needed = (F.col("target") - F.col("scored")).cast("bigint").alias("runs_needed")
    return rows.select("match_id", "year", "cutoff", needed, F.col("wickets_lost").cast("bigint").alias("wickets_lost"), "chase_won")


def _inputs(stages: DataFrame) -> DataFrame:
    """The required rate and the wickets lost, alone, together and by how far the chase has gone."""
    gone = F.col("cutoff") / F.lit(float(scoring.MAX_OVERS))
    rate = F.col("runs_needed") / (scoring.MAX_OVERS - F.col("cutoff"))
    lost = F.col("wickets_lost").cast("double")
    return stages.withColumns({"_x0": rate, "_x1": lost, "_x2": rate * lost, "_x3": lost * lost, "_x4": gone, "_x5": gone * rate, "_x6": gone * lost})


def in_play_win_probability(docs: DataFrame, venues: DataFrame, cutoffs: Sequence[int] = CUTOFFS) -> DataFrame:
    """``chase_stages`` with ``win_probability`` of the chasing side, as learned from earlier calendar years.

    It is null where these hold no won or no lost chase.
    """
    checkpoint_root(docs.sparkSession)
    rows = _inputs(chase_stages(docs, venues, cutoffs)).checkpoint()
    counts = rows.groupBy("year").agg(F.sum("chase_won").alias("won"), F.count(F.lit(1)).alias("all")).orderBy("year").collect()
    steps = [
        VectorAssembler(inputCols=[c for c in rows.columns if c.startswith("_x")], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        LogisticRegression(featuresCol="_scaled", labelCol="chase_won", probabilityCol="_chance", regParam=0.001),
    ]
    parts, won, total = [], 0, 0
    for year in counts:
        own = rows.where(F.col("year") == year.year)
        if 0 < won < total:
            fitted = Pipeline(stages=steps).fit(rows.where(F.col("year") < year.year))
            own = fitted.transform(own).withColumn("win_probability", vector_to_array("_chance")[1])
        else:
            own = own.withColumn("win_probability", F.lit(None).cast("double"))
        parts.append(own.select("match_id", "cutoff", "runs_needed", "wickets_lost", "win_probability", "chase_won"))
        won, total = won + year.won, total + year.all
    if not parts:
        return rows.select("match_id", "cutoff", "runs_needed", "wickets_lost", F.lit(None).cast("double").alias("win_probability"), "chase_won")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
