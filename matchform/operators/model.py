"""Outcome model: predict the winning side from the pre-match features.

A logistic regression (Spark ML, trained with distributed tree-aggregated
gradients) on the twelve feature-table inputs: both sides' home advantage and
five form ratios, standardised.  The label is ``result``: 1 when
``team_1`` won.  Features use only matches before the one they describe, so
the label never leaks into its own row.

``evaluate_by_date`` holds out the latest matches: it trains on matches
before a split date (an approximate quantile of ``start_date``) and scores the
ones on or after it, the way the model would be used on upcoming fixtures.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.schemas import FEATURES as INPUTS


def _pipeline(reg_param: float) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=INPUTS, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="_features",
                labelCol="_label",
                predictionCol="prediction",
                probabilityCol="_probability",
                rawPredictionCol="_raw_prediction",
                regParam=reg_param,
                maxIter=100,
            ),
        ]
    )


def _labelled(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("result").isNotNull() & _complete()).withColumn("_label", F.col("result").cast("double"))


def fit(labelled: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the model on labelled feature rows (``labelled_features``)."""
    return _pipeline(reg_param).fit(_labelled(labelled))


def coefficients(model: PipelineModel) -> DataFrame:
    """One row per model input (on the standardised scale), plus the intercept."""
    lr = model.stages[-1]
    spark = lr.summary.predictions.sparkSession
    weights = [float(w) for w in lr.coefficients.toArray()]
    rows = [(name, w) for name, w in zip(INPUTS, weights)] + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _complete() -> Column:
    """Whether a row has all inputs."""
    return reduce(and_, [F.col(name).isNotNull() for name in INPUTS])


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Feature rows with ``p_team_1`` (probability that team_1 wins) and ``prediction``.

    The rows need no label.  Both columns are null for a row without usable history, that is with a null input.
    """
    scored, known = model.transform(rows), _complete()
    return scored.select(
        *rows.columns,
        F.when(known, vector_to_array("_probability")[1]).alias("p_team_1"),
        F.when(known, F.col("prediction").cast("int")).alias("prediction"),
    )


def fixture_predictions(labelled: DataFrame, fixtures: DataFrame, features: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """The chance of either side in every row of ``fixtures``, from a model fitted on all ``labelled`` rows.

    ``features`` are the fixtures' own (``form.fixture_features``).  Chances are null where a side has no
    usable history, and even if there is nothing to learn from.
    """
    if labelled.isEmpty():
        scored = features.withColumn("p_team_1", F.when(_complete(), F.lit(0.5)))
    else:
        scored = predict(fit(labelled, reg_param), features)
    chance = F.col("p_team_1")
    dated = fixtures.select("fixture_id", F.col("date").cast("date").alias("date"))
    scored = scored.select(F.col("fixture_id").alias("_id"), "team_0", "team_1", (1 - chance).alias("win_probability_0"), chance.alias("win_probability_1"))
    return dated.join(scored, F.col("fixture_id").cast("string") == F.col("_id")).drop("_id")


def split_date(labelled: DataFrame, train_share: float = 0.8) -> Column:
    """The date before which about ``train_share`` of the matches fall (a scalar subquery)."""
    day = F.datediff(F.col("start_date"), F.lit("1970-01-01").cast("date"))
    q = labelled.agg(F.percentile_approx(day, float(train_share), 10_000).alias("d"))
    return F.date_add(F.lit("1970-01-01").cast("date"), q.scalar().cast("int"))


def evaluate_by_date(
    labelled: DataFrame, train_share: float = 0.8, reg_param: float = 0.01
) -> DataFrame:
    """Train on matches before the split date, score the later ones.

    One row: the split date, train and test sizes, test accuracy, log loss,
    Brier score, and the accuracy of always picking the training majority.
    """
    split = split_date(labelled, train_share)
    dated = labelled.withColumn("_test", F.col("start_date") >= split).checkpoint()
    train = dated.where(~F.col("_test")).drop("_test")
    test = dated.where(F.col("_test")).drop("_test")
    model = fit(train, reg_param)
    scored = predict(model, test)
    p = F.least(F.greatest(F.col("p_team_1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("result").cast("double")
    majority = train.agg(F.when(F.avg("result") >= 0.5, 1).otherwise(0).alias("m")).scalar()
    stats = scored.agg(
        F.count(F.lit(1)).alias("test_matches"),
        F.avg((F.col("prediction") == F.col("result")).cast("double")).alias("accuracy"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg((F.col("p_team_1") - y) * (F.col("p_team_1") - y)).alias("brier"),
        F.avg((F.col("result") == majority).cast("double")).alias("majority_accuracy"),
        F.min("start_date").alias("first_test_date"),
    )
    train_n = train.agg(F.count(F.lit(1))).scalar()
    return stats.select(
        F.col("first_test_date").alias("split_date"),
        train_n.alias("train_matches"),
        "test_matches",
        "accuracy",
        "log_loss",
        "brier",
        "majority_accuracy",
    )
