"""Streaming and incremental maintenance: batch boundaries, restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crease.operators import deliveries as D
from crease.operators import probabilities as P
from crease.schemas import FEED_SCHEMA
from crease.sources.tables import read_feed
from crease.streaming.pair_counts import PairCounts


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_by_year(spark, tables, landing):
    """Write the feed as one file per arrival year, in arrival order."""
    feed = read_feed(spark, tables).withColumn("_y", F.year("ingested_at"))
    years = [r["_y"] for r in feed.select("_y").distinct().orderBy("_y").collect()]
    for y in years:
        feed.filter(F.col("_y") == y).drop("_y").coalesce(1).write.parquet(f"{landing}/arrived_{y}")
    return years


def made_up_ball(line, runs, at, kind=None):
    return (7, line, "ball", 1, "0.1", "T", "A", "B", "P", runs, 0, None, kind, None, None, None, at)


def test_counts_after_every_day_and_a_day_applied_again(spark, scratch):
    day = lambda n: dt.datetime(2024, 1, n, 12)
    # Made-up arrivals: a re-send and a correction on day two, a correction to an unmodelled ball on day four.
    rows = [made_up_ball(1, 1, day(1)), made_up_ball(2, 4, day(1)), made_up_ball(2, 4, day(2)), made_up_ball(1, 6, day(2)), made_up_ball(2, 5, day(4))]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    counts = PairCounts(f"{scratch}/counts")
    of_day = lambda n: feed.filter(F.col("ingested_at") == F.lit(day(n)))
    expected = {n: P.outcome_counts(D.modelled_deliveries(D.deliveries(feed.filter(F.col("ingested_at") <= F.lit(day(n)))))) for n in (1, 2, 3, 4)}
    for n in (1, 2, 3, 4):
        # Only the day's own rows are passed; what they replace comes from the stored state.
        counts.apply(of_day(n))
        assert same_rows(counts.table(spark), expected[n])
    for n in (2, 1, 4):
        counts.apply(of_day(n))
    for n in (1, 2, 3, 4):
        assert same_rows(counts.table(spark, dt.date(2024, 1, n)), expected[n])
    at_once = PairCounts(f"{scratch}/at-once")
    at_once.apply(feed)
    assert same_rows(at_once.table(spark, dt.date(2024, 1, 2)), expected[2]) and same_rows(at_once.table(spark), expected[4])
