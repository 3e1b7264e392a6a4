"""Cheap estimates from mergeable sketches.

HyperLogLog sketches (``hll_sketch_agg``) are built per partition and
merged in the shuffle, so a distinct count costs a few kilobytes per
group instead of shipping every distinct key.  While a sketch holds few
items it keeps them as a list of 26-bit hash coupons, which makes small
counts exact in practice; ``lg_k`` sets the error of large counts
(relative standard error about 1.04 / sqrt(2**lg_k)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.session import keep

PERCENTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def distinct_estimate(column: F.Column, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def distinct_batters_per_bowler(deliveries_df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct strikers per bowler (standard error about 0.8% at ``lg_k`` 14)."""
    named = deliveries_df.filter(F.col("striker").isNotNull() & F.col("bowler").isNotNull())
    return named.groupBy("bowler").agg(distinct_estimate(F.col("striker"), lg_k).alias("batters"))


def pair_key(batter: F.Column, bowler: F.Column) -> F.Column:
    """64-bit key of a (batter, bowler) pair for sketching."""
    return F.xxhash64(batter, bowler)


def distinct_pairs_by_year(modelled_with_year: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct pairs per match year (null year included) and overall.

    The per-year sketches are merged into the overall estimate, so the
    deliveries are aggregated once.
    """
    per_year = modelled_with_year.groupBy("year").agg(
        F.hll_sketch_agg(pair_key(F.col("batter"), F.col("bowler")), lg_k).alias("sketch")
    )
    per_year = keep(modelled_with_year.sparkSession, per_year, "pair-sketches")
    years = per_year.select(
        F.lit("year").alias("scope"), "year", F.hll_sketch_estimate("sketch").cast("double").alias("pairs")
    )
    overall = per_year.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit("all").alias("scope"), F.lit(None).cast("int").alias("year"),
        F.hll_sketch_estimate("sketch").cast("double").alias("pairs"),
    )
    return years.unionByName(overall)


def innings_total_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of innings totals for innings 1 and 2.

    ``percentile_approx`` returns actual totals with rank error at most
    n / ``accuracy``.
    """
    qs = F.array(*[F.lit(q) for q in PERCENTILES])
    per_innings = totals.filter(F.col("innings").isin(1, 2)).groupBy("innings").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("runs", qs, accuracy).alias("values"),
    )
    return per_innings.select(
        "innings",
        F.posexplode("values").alias("i", "runs_at_q"),
        "n",
    ).select(
        "innings",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        "n",
        F.col("runs_at_q").cast("long").alias("runs_at_q"),
    )
