"""The states of chases worked out by hand, and how well their chances are told."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.operators import chases
from crease.plans import scorecards


def test_states_by_hand(spark):
    # Made-up balls: match 1 is won by the chase, match 2 drawn, and match 3 has no second innings.
    balls = [
        (1, 1, 1, True, 5, None), (1, 2, 1, True, 2, None), (1, 2, 1, False, 1, None), (1, 2, 3, True, 0, "bowled"), (1, 2, 3, True, 4, None),
        (2, 1, 1, True, 1, None), (2, 2, 1, True, 1, None), (3, 1, 1, True, 6, None),
    ]
    table = spark.createDataFrame(balls, "match_id long, innings int, over_no int, legal boolean, runs_off_bat int, wicket_kind string")
    table = table.withColumns({"extras": F.lit(0), "extra_kind": F.lit(None).cast("string"), "batting_team": F.lit("side")})
    found = {tuple(r)[:2]: tuple(r)[2:] for r in chases.chase_states(table).collect()}
    assert found == {(1, 1): (3, 119, 10, True), (1, 3): (-1, 117, 9, True), (2, 1): (1, 119, 10, False)}


def test_chances_without_matches(spark):
    nothing = spark.createDataFrame([], "match_id long, over_no int, runs_needed long, balls_left long, wickets_left long, won boolean")
    assert chases.win_probabilities(nothing).count() == 0
    alone = spark.createDataFrame([(1, 1, 5, 100, 10, True)], nothing.schema)
    assert [r["win_probability"] for r in chases.win_probabilities(alone).collect()] == [0.5]


def test_chances_beat_the_overall_share(spark, medium_tables):
    found = scorecards.chase_win_probability(spark, medium_tables).withColumn("y", F.col("won").cast("double"))
    share = found.agg(F.avg("y")).first()[0]
    p = F.col("win_probability")
    model, constant, least, most = found.agg(F.avg((p - F.col("y")) ** 2), F.avg((F.lit(share) - F.col("y")) ** 2), F.min(p), F.max(p)).first()
    assert model < 0.8 * constant and 0 <= least <= most <= 1
    assert found.where("win_probability is null").isEmpty()
