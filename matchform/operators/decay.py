"""Exponentially decayed sums over each team's strictly earlier matches.

For a team's match *i* on day *d_i* and a measure *x*, with half-life *H*:

    S_i = sum over the team's matches j before i of x_j * 2^(-(d_i - d_j) / H)

"Before" is a row order, ``(day, *order_cols)``, so an earlier same-day match
counts at full weight.  The naive form is quadratic; the usual linear form
factors the weight as 2^(-d_i/H) * sum x_j 2^(d_j/H), which overflows a double
after ~1000 half-lives.  It also puts a team's whole history in one window
task, and one team may play a third of all matches.

This module cuts time into buckets of ``W`` days (W <= 64 half-lives):

* inside a bucket anchored at day ``a`` the terms are ``x_j * 2^((d_j - a)/H)``,
  bounded by ``2^64 x_j``; a window partitioned by ``(team, bucket)`` sums the
  earlier ones, so a hot team spreads over many tasks;
* each ``(team, bucket)`` total is aggregated (map-side combined) into a table
  of at most teams x calendar-buckets rows, and the carry-in of every bucket,
  ``C_b = (C_prev + T_prev) * 2^(-(a_b - a_prev)/H)``, is a short fold over a
  team's sorted bucket list -- bounded by the calendar, not by the data;
* finally ``S_i = 2^((a - d_i)/H) * (C_b + in-bucket prior sum)``.

All factors are at most ``2^64``, so every sum stays finite for any positive
half-life.  Sums from before a pause of over ``LONGEST_GAP`` half-lives fade less than
defined, so that their ratios outlast it.
With ``half_life=None`` the same plan gives plain (undecayed) prior sums.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.codes import day_number

DEFAULT_HALF_LIFE = 180.0
DEFAULT_BUCKET_DAYS = 7
# Largest bucket width, in half-lives, so that in-bucket factors stay <= 2^64.
MAX_BUCKET_HALF_LIVES = 64


#: Half-lives that a pause between two buckets counts at most.  Without this limit every earlier sum
#: would become 0 in a long pause, though the pause cancels out of their ratios.  Sums from before such a pause
#: come out larger than defined, but still below 1e-60 of what they were.
LONGEST_GAP = 200.0


def bucket_width(half_life: float, bucket_days: int = DEFAULT_BUCKET_DAYS) -> int:
    """Bucket width in days for a half-life (``math.inf``: no decay)."""
    if not half_life > 0:
        raise ValueError("half_life must be positive")
    return max(1, int(min(bucket_days, MAX_BUCKET_HALF_LIVES * half_life)))


def _decays(days: Column, half_lives: Sequence[float]) -> dict[float, Column]:
    """``2^(days / H)`` for every half-life."""
    return {h: F.pow(F.lit(2.0), days.cast("double") / F.lit(float(h))) for h in set(half_lives)}


def _carry_decayed(totals: DataFrame, keys: list[str], half_lives: Sequence[float], width: int) -> DataFrame:
    """Per (keys, bucket): decayed sum of the totals of all earlier buckets, each with its own half-life."""
    each = range(len(half_lives))
    doubles = ", ".join(f"c{i}: double" for i in each)
    grouped = totals.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_bucket", *[F.col(f"t{i}") for i in each]))).alias("_bs")
    )
    init = F.struct(
        F.lit(None).cast("long").alias("prev"),
        *[F.lit(0.0).alias(f"c{i}") for i in each],
        *[F.lit(0.0).alias(f"t{i}") for i in each],
        F.array().cast(f"array<struct<_bucket: bigint, {doubles}>>").alias("out"),
    )

    def step(acc: Column, b: Column) -> Column:
        days = ((b["_bucket"] - acc["prev"]) * width).cast("double")
        first = acc["prev"].isNull()
        factors = {
            h: F.when(first, F.lit(0.0)).otherwise(F.pow(F.lit(2.0), -F.least(days / F.lit(float(h)), F.lit(LONGEST_GAP))))
            for h in set(half_lives)
        }
        carried = [((acc[f"c{i}"] + acc[f"t{i}"]) * factors[half_lives[i]]).alias(f"c{i}") for i in each]
        return F.struct(
            b["_bucket"].alias("prev"),
            *carried,
            *[b[f"t{i}"].alias(f"t{i}") for i in each],
            F.array_append(acc["out"], F.struct(b["_bucket"].alias("_bucket"), *carried)).alias("out"),
        )

    return grouped.select(*keys, F.inline(F.aggregate("_bs", init, step, lambda acc: acc["out"])))


def _carry_plain(totals: DataFrame, keys: list[str], n: int) -> DataFrame:
    """Per (keys, bucket): plain sum of the totals of all earlier buckets."""
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *keys,
        "_bucket",
        *[F.coalesce(F.sum(f"t{i}").over(w), F.lit(0)).alias(f"c{i}") for i in range(n)],
    )


def _in_buckets(df: DataFrame, date_col: str, width: int) -> DataFrame:
    """``df`` with ``_day``, ``_bucket`` and ``_inside``, the days since the bucket began."""
    staged = df.withColumn("_day", day_number(F.col(date_col)))
    staged = staged.withColumn("_bucket", F.floor(F.col("_day") / F.lit(width)).cast("long"))
    return staged.withColumn("_inside", F.col("_day") - F.col("_bucket") * width)


def _earlier(staged: DataFrame, carry: Callable[[DataFrame], DataFrame], keys: list[str], order_cols: Sequence[str], n: int) -> tuple[DataFrame, list[Column]]:
    """``staged`` joined with the sums carried into each bucket, and per term the sum over all earlier rows."""
    totals = staged.groupBy(*keys, "_bucket").agg(*[F.sum(f"t{i}").alias(f"t{i}") for i in range(n)])
    joined = staged.join(carry(totals), on=[*keys, "_bucket"], how="left")
    w = Window.partitionBy(*keys, "_bucket").orderBy("_day", *order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return joined, [F.coalesce(F.col(f"c{i}"), F.lit(0)) + F.coalesce(F.sum(f"t{i}").over(w), F.lit(0)) for i in range(n)]


def prior_sums(
    df: DataFrame,
    sums: Mapping[str, tuple[str, float]],
    *,
    keys: Sequence[str] = ("team",),
    date_col: str = "start_date",
    order_cols: Sequence[str] = ("match_id",),
    bucket_days: int = DEFAULT_BUCKET_DAYS,
) -> DataFrame:
    """Decayed sums over strictly earlier rows, for any number of measures and half-lives in one window.

    ``sums`` maps each new column to a measure and a half-life in days (``math.inf`` doesn't decay, and is
    exact for whole numbers).  The measures themselves are dropped.  Every row is shuffled once, however
    many half-lives there are.
    """
    keys, half_lives = list(keys), [float(h) for _, h in sums.values()]
    width = min(bucket_width(h, bucket_days) for h in half_lives)
    staged = _in_buckets(df, date_col, width)
    lift = _decays(F.col("_inside"), half_lives)
    terms = [(F.col(m).cast("double") * lift[float(h)]).alias(f"t{i}") for i, (m, h) in enumerate(sums.values())]
    joined, totals = _earlier(
        staged.select("*", *terms), lambda t: _carry_decayed(t, keys, half_lives, width), keys, order_cols, len(terms)
    )
    back = _decays(-F.col("_inside"), half_lives)
    used = {m for m, _ in sums.values()}
    others = [c for c in df.columns if c not in used]
    return joined.select(*others, *[(back[h] * total).alias(name) for name, h, total in zip(sums, half_lives, totals, strict=True)])


def decayed_prior_sums(
    df: DataFrame,
    measures: Sequence[str],
    *,
    keys: Sequence[str] = ("team",),
    date_col: str = "start_date",
    order_cols: Sequence[str] = ("match_id",),
    half_life: float | None = DEFAULT_HALF_LIFE,
    bucket_days: int = DEFAULT_BUCKET_DAYS,
    weight: Column | str | None = None,
    plain_type: str = "bigint",
) -> DataFrame:
    """Replace each measure column by its decayed sum over strictly earlier rows.

    Rows are grouped by ``keys`` (for example a team) and ordered by
    ``(date_col, *order_cols)``.  ``half_life`` is a positive number of days, or
    ``None`` for plain sums (of type ``plain_type``).  A row with no earlier
    row gets 0.

    ``weight`` replaces the half-life by any positive weight series ``w``: row
    *i* then gets ``w_i * sum over earlier rows j of x_j / w_j``, which is the
    exponential decay when ``w`` is ``2^(-days / H)`` and a plain sum when
    ``w`` is constant.  It is a plain running sum of ``x / w`` (same buckets,
    same single shuffle) scaled by the row's own weight.
    """
    if weight is not None:
        return _weighted_prior_sums(df, measures, keys, date_col, order_cols, bucket_days, weight)
    keys, measures = list(keys), list(measures)
    if half_life is not None:
        each = {m: (m, half_life) for m in measures}
        return prior_sums(df, each, keys=keys, date_col=date_col, order_cols=order_cols, bucket_days=bucket_days)
    n = len(measures)
    terms = [F.col(m).cast(plain_type).alias(f"t{i}") for i, m in enumerate(measures)]
    staged = _in_buckets(df, date_col, int(bucket_days)).select("*", *terms)
    joined, totals = _earlier(staged, lambda t: _carry_plain(t, keys, n), keys, order_cols, n)
    others = [c for c in df.columns if c not in measures]
    return joined.select(*others, *[total.alias(m) for m, total in zip(measures, totals, strict=True)])


def _weighted_prior_sums(
    df: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str],
    date_col: str,
    order_cols: Sequence[str],
    bucket_days: int,
    weight: Column | str,
) -> DataFrame:
    """``w_i * sum of x_j / w_j`` over strictly earlier rows, as plain sums of ``x / w``."""
    w = F.col(weight) if isinstance(weight, str) else weight
    measures = list(measures)
    scaled = df.withColumn("_w", w.cast("double"))
    scaled = scaled.select(
        *[c for c in scaled.columns if c not in measures],
        *[(F.col(m).cast("double") / F.col("_w")).alias(m) for m in measures],
    )
    sums = decayed_prior_sums(
        scaled,
        measures,
        keys=keys,
        date_col=date_col,
        order_cols=order_cols,
        half_life=None,
        bucket_days=bucket_days,
        plain_type="double",
    )
    others = [c for c in df.columns if c not in measures]
    return sums.select(*others, *[(F.col("_w") * F.col(m)).alias(m) for m in measures])


def decay_weights(base: DataFrame, half_life: float = DEFAULT_HALF_LIFE) -> DataFrame:
    """Per base match: ``2^(-(days since the earliest start_date) / half_life)``.

    The earliest date is a scalar subquery, so no rows reach the driver.
    """
    if half_life <= 0:
        raise ValueError("half_life must be positive")
    earliest = base.agg(F.min("start_date")).scalar()
    days = F.datediff(F.col("start_date"), earliest)
    return base.select(
        "match_id",
        "start_date",
        F.pow(F.lit(2.0), -days.cast("double") / F.lit(float(half_life))).alias("weight"),
    )
