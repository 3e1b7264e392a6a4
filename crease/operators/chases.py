"""How a chase stands after each over, and how likely such a chase is won.

Chases are compared by their state: runs needed, balls left and wickets left.  There are
only so many states however many matches there are, so models are trained on one
weighted row per state, outcome and fold.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators import scorecards as S

#: Legal balls and wickets of a full innings.
INNINGS_BALLS = 120
INNINGS_WICKETS = 10
#: Each match is predicted by a model trained on the matches of the other folds.
FOLDS = 5

STATE = ["runs_needed", "balls_left", "wickets_left"]


def chase_states(deliveries: DataFrame) -> DataFrame:
    """One row per over of each decided match's second innings: its state, and whether the chase was ``won``.

    A draw isn't won.  Matches that lack an innings are left out.
    """
    results = S.match_results(S.innings_totals(deliveries)).where("result is not null")
    second = deliveries.where("innings = 2")
    legal = second.where("over_no is not null").groupBy("match_id", "over_no").agg(F.count_if("legal").alias("legal"))
    so_far = Window.partitionBy("match_id").orderBy("over_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    legal = legal.withColumn("balls_left", INNINGS_BALLS - F.sum("legal").over(so_far))
    overs = S.over_progression(second).join(legal, ["match_id", "over_no"])
    return overs.join(results, "match_id").select(
        "match_id",
        "over_no",
        (F.col("runs1") + 1 - F.col("total_runs")).alias("runs_needed"),
        "balls_left",
        (INNINGS_WICKETS - F.col("total_wickets")).alias("wickets_left"),
        (F.col("result") == "Team2").alias("won"),
    )


def _features() -> list[Column]:
    """Runs needed and still to be expected, both against how far the rest of the innings can stray."""
    spread = F.sqrt(F.greatest(F.col("balls_left"), F.lit(0)) + 1)
    return [F.col("runs_needed") / spread, spread, F.col("wickets_left").cast("double"), F.col("wickets_left") / spread]


def win_probabilities(states: DataFrame) -> DataFrame:
    """``states``, a written table, with ``win_probability`` from logistic models trained on other matches alone.

    Where no other match can be learned from, the chances are even.
    """
    fold = F.pmod(F.xxhash64("match_id"), F.lit(FOLDS))
    weighted = states.groupBy(fold.alias("fold"), *STATE, F.col("won").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    weighted = weighted.select("fold", "label", "weight", array_to_vector(F.array(*_features())).alias("features")).persist()
    learner = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50)
    chance = F.lit(0.5)
    for left_out in range(FOLDS):
        training = weighted.where(F.col("fold") != left_out)
        if training.isEmpty():
            continue
        model = learner.fit(training)
        score = F.lit(float(model.intercept))
        for weight, feature in zip(model.coefficients, _features()):
            score = score + F.lit(float(weight)) * feature
        chance = F.when(fold == left_out, 1 / (1 + F.exp(-score))).otherwise(chance)
    weighted.unpersist()
    return states.withColumn("win_probability", chance)
