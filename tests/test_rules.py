"""Hand-worked cases for the modelling rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from crease.functions.distributions import cdf_over_all_outcomes, cdf_over_runs, clip01, draw_runs
from crease.functions.hashing import hash_uniform
from crease.operators import careers as C
from crease.operators import deliveries as D
from crease.operators import probabilities as P
from crease.operators import scorecards as S
from crease.schemas import BATTING_CAREER_SCHEMA, BOWLING_CAREER_SCHEMA, FEED_SCHEMA

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


def feed_rows(spark, balls):
    """Ball rows (batter, bowler, runs, wicket_kind) of one innings; everything else filled in."""
    rows = []
    for i, (bat, bowl, runs, kind) in enumerate(balls, start=1):
        rows.append(
            (1, i, "ball", 1, f"{(i - 1) // 6}.{(i - 1) % 6 + 1}", "T", bat, "X", bowl, runs, 0, None, kind,
             bat if kind else None, None, None, T0 + dt.timedelta(minutes=i))
        )
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_hash_uniform_known_values(spark):
    got = spark.range(2).select(hash_uniform(1, F.col("id")).alias("u")).orderBy("id").collect()
    assert got[0]["u"] == pytest.approx(0.5066227111965418, abs=1e-15)
    assert got[1]["u"] == pytest.approx(0.8153891034889966, abs=1e-15)


def test_outcome_rules(spark):
    balls = [("A", "P", 0, "caught"), ("A", "P", 1, "run out"), ("A", "P", 0, "retired hurt"), ("A", "P", 4, None),
             ("A", "P", 0, "lbw"), ("A", "P", 2, ""), ("A", "P", 0, "Caught"), ("A", "P", 1, "run out ")]
    classified = D.classify(D.deliveries(feed_rows(spark, balls))).orderBy("line_no").collect()
    assert [r["outcome"] for r in classified] == ["w", "1", "0", "4", "w", "2", "w", "w"]
    strict = D.classify(D.deliveries(feed_rows(spark, balls[4:5])), min_kind_length=4).collect()
    assert strict[0]["outcome"] == "0"


def test_support_threshold_and_unmodelled_runs(spark):
    # 11 balls for (A, P); 10 for (B, P); 11 for (C, P) of which one is a five.
    balls = [("A", "P", 1, None)] * 11 + [("B", "P", 1, None)] * 10 + [("C", "P", 1, None)] * 10 + [("C", "P", 5, None)]
    balls += [("C", "P", 7, None), ("C", "P", None, None)]
    pairs = P.pair_probabilities(D.modelled_deliveries(D.deliveries(feed_rows(spark, balls)))).collect()
    assert [(r["batter"], r["p1"]) for r in pairs] == [("A", 1.0)]


def test_fifteen_ball_example(spark):
    balls = [("A", "P", 0, None)] * 7 + [("A", "P", 1, None)] * 4 + [("A", "P", 2, None)] + [("A", "P", 4, None)] * 3
    row = P.pair_probabilities(D.modelled_deliveries(D.deliveries(feed_rows(spark, balls)))).collect()[0]
    assert [row[c] for c in ["p0", "p1", "p2", "p3", "p4", "p6", "pw"]] == pytest.approx(
        [7 / 15, 4 / 15, 1 / 15, 0, 3 / 15, 0, 0]
    )


def test_cdf_over_all_outcomes_and_draws(spark):
    df = spark.createDataFrame([(0.25, 0.25, 0.125, 0.0, 0.125, 0.125, 0.125)], "p0 double, p1 double, p2 double, p3 double, p4 double, p6 double, pw double")
    cdf = df.select(cdf_over_all_outcomes().alias("cdf")).collect()[0]["cdf"]
    assert cdf == pytest.approx([0.25, 0.5, 0.625, 0.625, 0.75, 0.875])
    us = spark.createDataFrame([(u,) for u in [0.0, 0.25, 0.5, 0.625, 0.75, 0.9]], "u double")
    drawn = us.select(draw_runs(F.array(*[F.lit(c) for c in cdf]), F.col("u")).alias("r")).collect()
    assert [r["r"] for r in drawn] == [0, 1, 2, 4, 6, 6]
    nulls = us.select(draw_runs(F.lit(None).cast("array<double>"), F.col("u")).alias("r")).collect()
    assert all(r["r"] is None for r in nulls)


def test_cdf_over_runs_clips_and_falls_back(spark):
    cols = ["r0", "r1", "r2", "r3", "r4", "r6", "rw"]
    df = spark.createDataFrame(
        [(1, 0.25, 0.25, 0.125, 0.0, 0.125, 0.125, 0.125), (2, -0.1, 0.0, -2.0, 0.0, 0.0, -0.3, 1.4),
         (3, None, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1)],
        "id int, " + ", ".join(f"{c} double" for c in cols),
    )
    out = df.select("id", cdf_over_runs([clip01(F.col(c)) for c in cols[:6]]).alias("cdf"), clip01(F.col("rw")).alias("pw")).orderBy("id").collect()
    assert out[0]["cdf"] == pytest.approx([2 / 7, 4 / 7, 5 / 7, 5 / 7, 6 / 7, 1])
    assert out[0]["pw"] == 0.125
    assert out[1]["cdf"] == pytest.approx([1 / 6, 2 / 6, 3 / 6, 4 / 6, 5 / 6, 1])
    assert out[1]["pw"] == 1.0
    assert out[2]["cdf"] is None


@pytest.mark.parametrize("pw,out_ball", [(0.25, 3), (0.125, 5), (0.05, 11), (0.0, None)])
def test_survival_threshold(spark, pw, out_ball):
    rows = [Row(match_id=1, innings=1, seq=i, batter="A", pw=pw) for i in range(1, 21)]
    got = S.survival_status(spark.createDataFrame(rows)).orderBy("seq").collect()
    statuses = [r["status"] for r in got]
    if out_ball is None:
        assert set(statuses) == {"in"}
    else:
        assert statuses.index("out") == out_ball - 1
        assert statuses[: out_ball - 1] == ["in"] * (out_ball - 1)
        assert set(statuses[out_ball:]) <= {"after"}


def test_over_numbering(spark):
    df = spark.createDataFrame([(s,) for s in [1, 2, 6, 7, 8, 115]], "seq int")
    six = [r[0] for r in df.select(S.over_of_legal_ball(F.col("seq"), 6)).collect()]
    one = [r[0] for r in df.select(S.over_of_legal_ball(F.col("seq"), 1)).collect()]
    assert six == [1, 1, 1, 2, 2, 20]
    assert one == [1, 2, 2, 2, 3, 20]


def test_match_results_example(spark):
    totals = spark.createDataFrame(
        [(1, 1, "A", 150), (1, 2, "B", 149), (2, 1, "A", 149), (2, 2, "B", 150), (3, 1, "A", 150), (3, 2, "B", 150),
         (4, 1, "A", 150)],
        "match_id long, innings int, batting_team string, runs long",
    )
    got = {r["match_id"]: r["result"] for r in S.match_results(totals).collect()}
    assert got == {1: "Team1", 2: "Team2", 3: "Draw", 4: None}


def test_feature_examples(spark):
    header = ["Player", "Span", "Mat", "Inns", "NO", "Runs", "HS", "Ave", "BF", "SR", "100", "50", "0", "4s", "6s"]
    bat = spark.createDataFrame(
        [
            tuple(header),
            ("A", "x", "10", "x", "x", "x", "x", "40.0", "x", "125.0", "x", "2", "x", "30", "10"),
            tuple(header),
            ("Zero", "x", "0", "x", "x", "x", "x", "40.0", "x", "125.0", "x", "2", "x", "30", "10"),
            ("Dash", "x", "10", "x", "x", "x", "x", "-", "x", "125.0", "x", "2", "x", "30", "10"),
            ("Twice", "x", "10", "x", "x", "x", "x", "1", "x", "1", "x", "1", "x", "1", "1"),
            ("Twice", "x", "11", "x", "x", "x", "x", "1", "x", "1", "x", "1", "x", "1", "1"),
            ("Same", "x", "10", "x", "x", "x", "x", " 1", "x", "1", "x", "1", "x", "1", "1"),
            ("Same", "x", "10", "x", "x", "x", "x", " 1", "x", "1", "x", "1", "x", "1", "1"),
        ],
        BATTING_CAREER_SCHEMA,
    )
    feats = {r["player"]: r["features"] for r in C.batting_features(C.batting_careers(bat)).collect()}
    assert feats["A"] == pytest.approx([40, 125, 0.2, 3, 1])
    assert feats["Zero"] is None and feats["Dash"] is None
    assert "Twice" not in feats and "Player" not in feats
    assert feats["Same"] == pytest.approx([1, 1, 0.1, 0.1, 0.1])
    bowl = spark.createDataFrame(
        [("P", "x", "10", "x", "x", "1", "x", "15", "x", "20", "7.5", "16.0", "x", "x")], BOWLING_CAREER_SCHEMA
    )
    row = C.bowling_features(C.bowling_careers(bowl)).collect()[0]
    assert row["features"] == pytest.approx([0.1, 1.5, 20, 7.5, 16])
