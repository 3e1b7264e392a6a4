"""Feed hygiene: quarantine rules, per-match dirtiness and dismissal spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions import outcomes as O
from crease.schemas import NON_BOWLER_DISMISSALS

LATE_AFTER_HOURS = 6


def quarantine_reason() -> F.Column:
    """First failing check of a delivery, or null when it is usable.

    Checks, in order: innings is 1 or 2; over number in 1-20; striker and
    bowler present and non-empty; runs off the bat in 0-7; extras
    non-negative.  White-space-only names are not blank.
    """
    innings, over_no = F.col("innings"), F.col("over_no")
    runs, extras = F.col("runs_off_bat"), F.col("extras")
    return (
        F.when(innings.isNull() | ~innings.isin(1, 2), F.lit("innings"))
        .when(over_no.isNull() | (over_no < 1) | (over_no > 20), F.lit("over"))
        .when(F.col("striker").isNull() | (F.col("striker") == ""), F.lit("striker"))
        .when(F.col("bowler").isNull() | (F.col("bowler") == ""), F.lit("bowler"))
        .when(runs.isNull() | (runs < 0) | (runs > 7), F.lit("runs"))
        .when(extras.isNull() | (extras < 0), F.lit("extras"))
    )


def split_deliveries(deliveries_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable deliveries, quarantined deliveries with a ``reason`` column)."""
    tagged = deliveries_df.withColumn("reason", quarantine_reason())
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantined


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per match: ball rows, deliveries, re-sent rows, corrected and late deliveries.

    Ball rows are hash-partitioned on ``match_id`` once, for all counting.  For the
    match's first arrival each task sends only one row per match.
    """
    first_seen = feed.groupBy("match_id").agg(F.min("ingested_at").alias("first_seen"))
    balls = feed.filter(F.col("tag") == F.lit("ball")).repartition("match_id")
    distinct_rows = balls.groupBy(*balls.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_line = distinct_rows.groupBy("match_id", "line_no").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.max("ingested_at").alias("latest"),
    )
    joined = per_line.join(first_seen, "match_id")
    late = F.col("latest") > F.col("first_seen") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    return joined.groupBy("match_id").agg(
        F.sum("rows").cast("long").alias("ball_rows"),
        F.count(F.lit(1)).alias("deliveries"),
        (F.sum("rows") - F.sum("variants")).cast("long").alias("resent"),
        F.count_if(F.col("variants") >= 2).alias("corrected"),
        F.count_if(late).alias("late"),
        F.min("first_seen").alias("first_seen"),
    )


def dismissal_kinds(deliveries_df: DataFrame) -> DataFrame:
    """Every stored dismissal spelling with its count and how the outcome rule treats it."""
    kinds = deliveries_df.filter(F.col("wicket_kind").isNotNull()).groupBy("wicket_kind").agg(
        F.count(F.lit(1)).alias("deliveries")
    )
    return kinds.select(
        "wicket_kind",
        "deliveries",
        ((F.col("wicket_kind") != F.lit("")) & ~F.col("wicket_kind").isin(*NON_BOWLER_DISMISSALS)).alias(
            "counts_as_wicket"
        ),
        F.lower(F.trim(F.col("wicket_kind"))).alias("normalized"),
    )
