"""Errors worked out by hand, and segments followed over seasons against a plain NumPy version."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import careers as C
from crease.operators import deliveries as D
from crease.operators import evaluation as E
from crease.plans import evaluation, segments
from crease.schemas import OUTCOMES, PAIR_LAYOUT, CLUSTER_LAYOUT
from crease.session import keep
from crease.sources.tables import read_feed


def test_errors_by_hand(spark):
    balls = [("A", "P", "0"), ("A", "P", "w"), ("B", "P", "w"), ("B", "P", "0"), ("B", "P", "0"), ("C", "P", "1")]
    test = spark.createDataFrame(balls, "batter string, bowler string, outcome string")
    pairs = spark.createDataFrame([("A", "P", 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)], PAIR_LAYOUT)
    clusters = spark.createDataFrame([(0, 1, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5)], CLUSTER_LAYOUT)
    bat = spark.createDataFrame([("A", 0), ("B", 0), ("C", 0)], "player string, cluster int")
    bowl = spark.createDataFrame([("P", 1)], "player string, cluster int")
    # The factors predict 1.5, taken as 1, for no run, and -0.5, taken as 0, for all else; C has none.
    factors = spark.createDataFrame(
        [(o, "bat", "B", [1.5 if o == "0" else -0.5] + [0.0] * 9) for o in OUTCOMES] + [(o, "bowl", "P", [1.0] + [0.0] * 9) for o in OUTCOMES],
        "outcome string, role string, player string, features array<double>",
    )
    shares = [0.5, 0.5, 0.0, 0.0, 0.0, 0.0, 0.0]
    found = {r["scope"]: tuple(r)[1:] for r in E.compare_models(test, shares, pairs, clusters, bat, bowl, factors).collect()}
    assert found == {
        "exact": (2, pytest.approx((0.5 + 1.5) / 2), pytest.approx(1.0), pytest.approx(1.0)),
        "fallback": (3, pytest.approx((1.5 + 0.5 + 0.5) / 3), pytest.approx(0.5), pytest.approx(2 / 3)),
        "none": (1, pytest.approx(0.5), None, None),
    }


def plain_fit(players: dict[str, np.ndarray], centres: list[np.ndarray]):
    """Rounds of assignment and means from given centres until they move by at most the tolerance."""
    names, values = list(players), np.array(list(players.values()))
    nearest = lambda: ((values[:, None] - np.array(centres)[None]) ** 2).sum(-1).argmin(1)
    for _ in range(segments.MAX_ROUNDS):
        chosen = nearest()
        moved = [values[chosen == i].mean(0) if (chosen == i).any() else c for i, c in enumerate(centres)]
        shift = sum(((a - b) ** 2).sum() for a, b in zip(centres, moved))
        centres = moved
        if shift <= segments.TOLERANCE:
            break
    return dict(zip(names, nearest().tolist())), centres


def test_segments_followed_over_three_seasons(spark, scratch):
    """Made-up players; bowlers skip the second season."""
    rng = np.random.default_rng(8)
    players = {
        (role, season): {f"{role}{i}": rng.normal(rng.integers(0, 4) * 3.0, 1.5, 5) for i in rng.choice(90, 60, replace=False)}
        for season in (2020, 2021, 2023) for role in ("bat", "bowl") if (role, season) != ("bowl", 2021)
    }
    table = [(s, p, v.tolist(), r) for (r, s), members in players.items() for p, v in members.items()]
    points = keep(spark, spark.createDataFrame(table, "season int, player string, features array<double>, role string"), "points")
    evaluation.write_season_segments(points, f"{scratch}/segments")
    written = spark.read.schema("role string, player string, cluster int, season int").parquet(f"{scratch}/segments")

    expected, drift = {}, {}
    for role in ("bat", "bowl"):
        centres, before = None, None
        for season in (2020, 2021, 2023):
            if (role, season) not in players:
                continue
            members = players[role, season]
            if centres is None:
                order = sorted(members, key=lambda p: (int(hashlib.md5(f"1:{p}".encode()).hexdigest()[:8], 16), p))
                centres = [members[p] for p in order[: segments.K_SEGMENTS]]
            found, centres = plain_fit(members, centres)
            expected |= {(role, season, p): c for p, c in found.items()}
            returning = [p for p in found if p in (before or {})]
            changed = sum(found[p] != before[p] for p in returning)
            drift[role, season] = (len(found), len(returning), changed, changed / len(returning) if returning else None)
            before = found
    assert {(r["role"], r["season"], r["player"]): r["cluster"] for r in written.collect()} == expected
    assert {(r["role"], r["season"]): tuple(r)[2:] for r in evaluation.segment_changes(written).collect()} == drift


def test_season_figures_are_those_of_its_deliveries_alone(spark, small_tables):
    feed = read_feed(spark, small_tables)
    points = evaluation.season_points(feed)
    season = points.agg(F.max("season")).first()[0]
    alone = D.dated_deliveries(feed).where(F.col("year") == season)
    for role, features in (("bat", C.batting_features(C.batting_from_feed(alone))), ("bowl", C.bowling_features(C.bowling_from_feed(alone)))):
        mine = points.where((F.col("season") == season) & (F.col("role") == role)).select("player", "features")
        assert sorted(mine.collect()) == sorted(features.where("features is not null").collect())
