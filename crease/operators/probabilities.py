"""Outcome counts and probabilities per batter-bowler pair and per segment pair.

Every pair statistic is one hash aggregation keyed on ``(batter,
bowler)`` with seven conditional counts, so the shuffle carries partial
counts rather than deliveries.  A bowler who appears on a large share of
all deliveries still spreads over many keys, because the key includes
the batter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.schemas import OUTCOMES, PROB_COLUMNS

PAIR = ["batter", "bowler"]
MIN_BALLS = 10


def _outcome_count_columns() -> list[F.Column]:
    return [F.count_if(F.col("outcome") == F.lit(o)).alias(f"n_{o}") for o in OUTCOMES]


def _share_columns(total: str = "balls") -> list[F.Column]:
    return [(F.col(f"n_{o}") / F.col(total)).alias(p) for o, p in zip(OUTCOMES, PROB_COLUMNS)]


def outcome_counts(modelled: DataFrame) -> DataFrame:
    """Deliveries per ``(batter, bowler, outcome)``, no support threshold."""
    return modelled.groupBy("batter", "bowler", "outcome").agg(F.count(F.lit(1)).alias("balls"))


def pair_counts_wide(modelled: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Supported pairs with their modelled balls and one count column ``n_<outcome>`` per outcome."""
    counts = modelled.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("balls"), *_outcome_count_columns())
    return counts.filter(F.col("balls") > F.lit(min_balls))


def pair_outcome_table(modelled: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Supported pairs (more than ``min_balls`` modelled deliveries) with balls, wickets and PROBS.

    Columns: batter, bowler, balls, wickets, p0 .. pw.  Each row's
    probabilities sum to 1; unseen outcomes are 0.
    """
    return shares_from_wide(pair_counts_wide(modelled, min_balls))


def shares_from_wide(wide: DataFrame) -> DataFrame:
    """batter, bowler, balls, wickets and PROBS from ``pair_counts_wide`` rows."""
    return wide.select(*PAIR, "balls", F.col("n_w").alias("wickets"), *_share_columns())


def pair_probabilities(modelled: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """``pair_matchups``: batter, bowler and the seven outcome probabilities."""
    return pair_outcome_table(modelled, min_balls).select(*PAIR, *PROB_COLUMNS)


def pair_shares(modelled: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Long form of supported pairs: one row per observed outcome with its share.

    One aggregation pass (wide counts), then an unpivot, so no window
    over the pair is needed.
    """
    wide = modelled.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("total"), *_outcome_count_columns())
    kept = wide.filter(F.col("total") > F.lit(min_balls))
    long = kept.select(
        *PAIR,
        "total",
        F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"n_{o}").alias("balls")) for o in OUTCOMES])).alias(
            "_o"
        ),
    )
    return long.filter(F.col("_o.balls") > 0).select(
        *PAIR, F.col("_o.outcome").alias("outcome"), F.col("_o.balls").alias("balls"),
        (F.col("_o.balls") / F.col("total")).alias("share"),
    )


def pair_confidence(modelled: DataFrame, min_balls: int = MIN_BALLS, z: float = 1.96) -> DataFrame:
    """Every outcome's share of a supported pair's balls, between the bounds of its Wilson interval.

    Seven rows per pair, outcomes never seen included.  ``low`` is exactly 0 at a
    share of 0, and ``high`` exactly 1 at a share of 1.
    """
    wide = pair_counts_wide(modelled, min_balls)
    each = F.explode(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(f"n_{o}").alias("seen")) for o in OUTCOMES]))
    share, n = F.col("share"), F.col("balls")
    middle = share + z * z / (2 * n)
    half = z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    scale = 1 + z * z / n
    return (
        wide.select(*PAIR, "balls", each.alias("_o"))
        .select(*PAIR, "_o.outcome", "balls", (F.col("_o.seen") / n).alias("share"))
        .withColumn("low", F.when(share == 0, 0.0).otherwise((middle - half) / scale))
        .withColumn("high", F.when(share == 1, 1.0).otherwise((middle + half) / scale))
    )


def supported_pairs(modelled: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Pairs with more than ``min_balls`` modelled deliveries: balls, wickets, matches."""
    agg = modelled.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("balls"),
        F.count_if(F.col("outcome") == F.lit("w")).alias("wickets"),
        F.count_distinct("match_id").alias("matches"),
    )
    return agg.filter(F.col("balls") > F.lit(min_balls))


def grouped_probabilities(modelled: DataFrame, keys: list[str], min_balls: int = MIN_BALLS) -> DataFrame:
    """Outcome shares per arbitrary key set, kept when it has more than ``min_balls`` deliveries."""
    counts = modelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("balls"), *_outcome_count_columns())
    return counts.filter(F.col("balls") > F.lit(min_balls)).select(*keys, "balls", *_share_columns())


def top_bowlers_by_wicket_share(pairs: DataFrame, n: int = 3) -> DataFrame:
    """For each batter, the ``n`` bowlers with the highest ``pw`` (ties by bowler name).

    ``pairs`` needs batter, bowler, pw and balls.  The window is
    partitioned by batter, whose group size is bounded by the bowlers the
    batter has faced often enough to be supported.
    """
    order = Window.partitionBy("batter").orderBy(F.col("pw").desc(), F.col("bowler").asc())
    ranked = pairs.select("batter", "bowler", "pw", "balls", F.row_number().over(order).cast("int").alias("rank"))
    return ranked.filter(F.col("rank") <= F.lit(n)).select("batter", "rank", "bowler", "pw", "balls")


def cluster_probabilities(matchups: DataFrame) -> DataFrame:
    """Unweighted mean PROBS per ``(bat_cluster, bowl_cluster)``: each pair counts once."""
    return matchups.groupBy("bat_cluster", "bowl_cluster").agg(*[F.avg(p).alias(p) for p in PROB_COLUMNS])


def weighted_cluster_probabilities(wide_with_clusters: DataFrame) -> DataFrame:
    """Ball-weighted PROBS per segment pair, pooling the deliveries of its supported pairs.

    Input: ``pair_counts_wide`` rows with bat_cluster and bowl_cluster.
    Summing per-pair counts gives the same shares as pooling the
    deliveries, without touching the deliveries again.
    """
    counts = wide_with_clusters.groupBy("bat_cluster", "bowl_cluster").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("balls").alias("balls"),
        *[F.sum(f"n_{o}").alias(f"n_{o}") for o in OUTCOMES],
    )
    return counts.select("bat_cluster", "bowl_cluster", "pairs", "balls", *_share_columns())
