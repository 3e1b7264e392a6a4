"""Approximate answers from sketches: distinct batters, distinct pairs, par-score percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import deliveries as D
from crease.operators import scorecards as S
from crease.operators import sketches as K
from crease.plans.feed import deliveries_of
from crease.sources.tables import read_feed


def approx_distinct_batters_per_bowler(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of different batters each bowler has bowled to."""
    return K.distinct_batters_per_bowler(deliveries_of(spark, tables))


def approx_distinct_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct batter-bowler pairs per match year and overall."""
    feed = read_feed(spark, tables)
    years = D.match_info(feed).select("match_id", F.year("match_date").cast("int").alias("year"))
    modelled = D.modelled_deliveries(D.deliveries(feed)).join(years, "match_id", "left")
    return K.distinct_pairs_by_year(modelled)


def approx_innings_total_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate innings-total percentiles for first and second innings."""
    return K.innings_total_percentiles(S.innings_totals(deliveries_of(spark, tables)))
