"""Factor models, sketches and forecasts: laws that hold whatever the fitted values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crease.operators import deliveries as D
from crease.operators import factors as X
from crease.operators import scorecards as S
from crease.plans import estimates as E
from crease.plans import factor_models as FM
from crease.session import keep
from crease.sources.tables import read_feed


def test_dot_product_example(spark):
    factors = spark.createDataFrame(
        [(o, "bat", "A", [1.0, 2.0]) for o in ["0", "1", "2", "3", "4", "6", "w"]]
        + [(o, "bowl", "P", [0.5, -0.5]) for o in ["0", "1", "2", "3", "4", "6", "w"]],
        "outcome string, role string, player string, features array<double>",
    )
    requests = spark.createDataFrame([("A", "P"), ("A", "Nobody")], "batter string, bowler string")
    rows = X.predict(requests, factors, dims=2).collect()
    assert len(rows) == 1 and rows[0]["r0"] == -0.5 and rows[0]["rw"] == -0.5


def test_factors_move_once_per_group_and_not_with_every_pair(spark):
    players = spark.range(40).selectExpr("concat('p', id) AS player", "explode(array('bat', 'bowl')) AS role")
    factors = X.hashed_factors(players)
    requests = spark.range(41).selectExpr("concat('p', id) AS batter").crossJoin(spark.range(41).selectExpr("concat('p', id) AS bowler"))
    requests = keep(spark, requests.unionByName(requests.limit(1)), "requests")
    predicted = X.predict(requests, factors)
    assert "Join" not in predicted._jdf.queryExecution().optimizedPlan().toString()
    vectors = {(r["outcome"], r["role"], r["player"]): r["features"] for r in factors.collect()}
    rows = predicted.collect()
    assert len(rows) == 40 * 40 + 1
    for r in rows:
        bat, bowl = vectors["w", "bat", r["batter"]], vectors["w", "bowl", r["bowler"]]
        assert r["rw"] == pytest.approx(sum(b * w for b, w in zip(bat, bowl)))


def test_missing_factors_of_an_outcome_give_null(spark):
    rows = [(o, role, "A", [1.0, 2.0]) for o in ["0", "1", "2", "3", "4", "6"] for role in ("bat", "bowl")]
    factors = spark.createDataFrame(rows, "outcome string, role string, player string, features array<double>")
    requests = spark.createDataFrame([("A", "A"), (None, "A")], "batter string, bowler string")
    (row,) = X.predict(requests, factors, dims=2).collect()
    assert row["r0"] == 5.0 and row["rw"] is None


def test_index_example(spark):
    pairs = spark.createDataFrame([(n, "P") for n in ["c", "b", "b", "a", "z"]], "batter string, bowler string")
    got = {r["player"]: r["idx"] for r in X.player_index(pairs).filter("role = 'bat'").collect()}
    assert got == {"b": 0, "a": 1, "c": 2, "z": 3}


def test_factor_models_beat_constant_baseline(spark, small_tables):
    factors, ratings, index = FM.trained_factors(spark, small_tables)
    rows = factors.collect()
    assert rows and all(len(r["features"]) == 10 and all(math.isfinite(x) for x in r["features"]) for r in rows)
    players = index.count()
    assert len(rows) == 7 * players
    for r in X.fit_error(ratings, factors, index).collect():
        assert r["rmse"] < r["baseline_rmse"], r


def test_distinct_estimates_within_error(spark, medium_tables):
    deliveries = D.deliveries(read_feed(spark, medium_tables)).filter("striker IS NOT NULL AND bowler IS NOT NULL")
    exact = {r["bowler"]: r["n"] for r in deliveries.groupBy("bowler").agg(F.count_distinct("striker").alias("n")).collect()}
    for r in E.approx_distinct_batters_per_bowler(spark, medium_tables).collect():
        n = exact[r["bowler"]]
        if n <= 50:
            assert r["batters"] == n
        else:
            assert abs(r["batters"] - n) <= 0.05 * n
    est = {(r["scope"], r["year"]): r["pairs"] for r in E.approx_distinct_pairs(spark, medium_tables).collect()}
    modelled = D.modelled_deliveries(D.deliveries(read_feed(spark, medium_tables)))
    total = modelled.select("batter", "bowler").distinct().count()
    assert abs(est[("all", None)] - total) <= 0.02 * total


def test_percentiles_are_actual_totals_within_rank_error(spark, medium_tables):
    totals = S.innings_totals(D.deliveries(read_feed(spark, medium_tables)))
    for r in E.approx_innings_total_percentiles(spark, medium_tables).collect():
        values = sorted(x["runs"] for x in totals.filter(F.col("innings") == r["innings"]).collect())
        n = len(values)
        assert r["n"] == n and r["runs_at_q"] in values
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["runs_at_q"]]
        assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
