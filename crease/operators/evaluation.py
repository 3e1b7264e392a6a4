"""How well models predict: squared errors over the seven outcomes of a delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.distributions import clip01
from crease.operators.factors import predict
from crease.operators.resolve import PAIR, with_clusters
from crease.schemas import OUTCOMES, PROB_COLUMNS


def _sum(columns) -> Column:
    return reduce(lambda a, b: a + b, columns)


def summed_error(probabilities: list[Column]) -> Column:
    """Summed error over the ``balls`` of a pair of which ``n_<outcome>`` had each outcome.

    The error of one delivery is the sum over outcomes of (probability - y) squared, y
    being 1 for what happened and else 0.  Summed up, only the counts matter.
    """
    seen = _sum(p * F.col(f"n_{o}") for p, o in zip(probabilities, OUTCOMES))
    return F.col("balls") * (_sum(p * p for p in probabilities) + 1) - 2 * seen


def outcome_pair_counts(modelled: DataFrame) -> DataFrame:
    """``balls`` and ``n_<outcome>`` of every (batter, bowler), however few balls."""
    each = [F.count_if(F.col("outcome") == o).alias(f"n_{o}") for o in OUTCOMES]
    return modelled.groupBy(*PAIR).agg(F.count("*").alias("balls"), *each)


def compare_models(
    test: DataFrame, shares: list[float | None], pairs: DataFrame, clusters: DataFrame, bat: DataFrame, bowl: DataFrame, factors: DataFrame
) -> DataFrame:
    """Mean errors on ``test`` deliveries of a constant, the segment model and the factor model.

    ``shares`` are the constant's seven probabilities.  Rows by ``scope``: 'exact' where
    the pair was observed in training, 'fallback' where both models have a prediction for
    an unseen pair, else 'none', with null errors of both models.
    """
    counts = outcome_pair_counts(test)

    def predictions(table: DataFrame, keys: list[str], name: str, column=F.col) -> DataFrame:
        return table.select(*keys, F.array(*[column(p) for p in PROB_COLUMNS]).alias(name))

    predicted = predictions(predict(counts, factors, prefix="p"), PAIR, "factor", lambda p: clip01(F.col(p)))
    joined = (
        with_clusters(counts, bat, bowl)
        .join(predictions(pairs, PAIR, "exact"), PAIR, "left")
        .join(predicted, PAIR, "left")
        # One row per pair of segments.
        .join(F.broadcast(predictions(clusters, ["bat_cluster", "bowl_cluster"], "cluster")), ["bat_cluster", "bowl_cluster"], "left")
    )
    both = F.col("cluster").isNotNull() & F.col("factor").isNotNull()
    scope = F.when(F.col("exact").isNotNull(), "exact").when(both, "fallback").otherwise("none")

    def mean_error(probabilities: list[Column]) -> Column:
        return F.sum(summed_error(probabilities)) / F.sum("balls")

    def of_model(fallback: str) -> Column:
        used = F.when(F.col("scope") == "exact", F.col("exact")).when(F.col("scope") == "fallback", F.col(fallback))
        return mean_error([F.get(used, F.lit(i)) for i in range(len(OUTCOMES))])

    return joined.withColumn("scope", scope).groupBy("scope").agg(
        F.sum("balls").alias("balls"),
        mean_error([F.lit(s).cast("double") for s in shares]).alias("constant_error"),
        of_model("cluster").alias("segment_error"),
        of_model("factor").alias("factor_error"),
    )
