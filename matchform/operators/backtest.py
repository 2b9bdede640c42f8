"""How predictions would have done: every tournament with a model that knew only earlier matches.

A tournament is an event in one calendar year, and there are many, so no model is fitted in a loop.  A
linear discriminant needs only counts, sums and products of the features.  Those are added up per day, then over all earlier
days, and one small system of equations per tournament turns them into its weights.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.schemas import FEATURES

#: Share of each feature's variance that is added to it, so that features that depend on each other do no harm.
RIDGE = 0.01
_PAIRS = list(combinations_with_replacement(range(len(FEATURES)), 2))


def discriminant(sums: np.ndarray) -> np.ndarray | None:
    """Intercept and weights from the sums of ``_moments``; None unless both results occur."""
    k = len(FEATURES)
    n = sums[:2]
    if min(n) < 0.5:
        return None
    means = sums[2 : 2 + 2 * k].reshape(2, k) / n[:, None]
    products = np.zeros((k, k))
    for (i, j), value in zip(_PAIRS, sums[2 + 2 * k :], strict=True):
        products[i, j] = products[j, i] = value
    spread = (products - (means * n[:, None]).T @ means) / n.sum()
    spread += np.diag(np.maximum(RIDGE * np.diag(spread), 1e-6))
    weights = np.linalg.solve(spread, means[1] - means[0])
    return np.append(np.log(n[1] / n[0]) - weights @ means.sum(axis=0) / 2, weights)


def _moments(labelled: DataFrame) -> list:
    """Per result the number of matches and the sum of every feature, then the sum of every product of two."""
    x = [F.col(c).cast("double") for c in FEATURES]
    own = [(F.col("result") == r).cast("double") for r in (0, 1)]
    return [*own, *(o * c for o in own for c in x), *(x[i] * x[j] for i, j in _PAIRS)]


def tournament_backtest(base: DataFrame, labelled: DataFrame) -> DataFrame:
    """``labelled`` feature rows with the chance that ``team_1`` wins, as known before their tournament.

    ``training_matches`` counts the labelled matches before the tournament's first one in ``base``.
    ``win_probability_1`` is null unless both sides had won some of them.
    """
    year = F.year("start_date").alias("year")
    named = labelled.join(base.select("match_id", "event"), "match_id").withColumn("year", year)
    opening = base.groupBy("event", year).agg(F.min("start_date").alias("day"))
    names = [f"s{i}" for i in range(len(_moments(labelled)))]
    daily = labelled.select(F.col("start_date").alias("day"), *[m.alias(s) for m, s in zip(_moments(labelled), names, strict=True)])
    days = daily.unionByName(opening.select("day", *[F.lit(0.0).alias(s) for s in names])).groupBy("day").agg(*[F.sum(s).alias(s) for s in names])
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    known = days.select("day", F.array(*[F.coalesce(F.sum(s).over(earlier), F.lit(0.0)) for s in names]).alias("sums"))

    @F.pandas_udf("array<double>")
    def weights(sums: pd.Series) -> pd.Series:
        return sums.map(discriminant)

    needed = known.join(opening.select("day").distinct(), "day", "left_semi")
    models = needed.select("day", (F.col("sums")[0] + F.col("sums")[1]).cast("bigint").alias("training_matches"), weights("sums").alias("weights"))
    scored = named.join(opening.join(models, "day").drop("day"), ["event", "year"])
    odds = reduce(add, (F.col("weights")[i + 1] * F.col(c) for i, c in enumerate(FEATURES)), F.col("weights")[0])
    chance = (1 / (1 + F.exp(-odds))).alias("win_probability_1")
    return scored.select("match_id", "event", "start_date", "team_0", "team_1", "training_matches", chance, "result")
