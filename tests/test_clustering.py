"""K-means: the hand-worked steps, and whole fits against a plain NumPy version."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.operators import clustering as K
from crease.plans import segments as G


def points_frame(spark, values, role="bat"):
    return spark.createDataFrame(
        [(role, f"p{i}", [float(v)] + [0.0] * 4) for i, v in enumerate(values)], "role string, player string, features array<double>"
    )


def test_nearest_ties_go_to_lower_cluster(spark):
    points = points_frame(spark, [5.0])
    centres = {("bat",): [[0.0] * 5, [10.0] + [0.0] * 4]}
    row = K.assign(points, ["role"], centres).collect()[0]
    assert row["cluster"] == 0 and row["distance"] == 25.0


def test_one_update_round_and_shift(spark):
    points = points_frame(spark, [0, 2, 10, 12])
    seeds = spark.createDataFrame(
        [("bat", i, [float(v)] + [0.0] * 4) for i, v in enumerate([0, 10, 99])], "role string, cluster int, features array<double>"
    )
    centres = K.centres_from_rows(seeds, ["role"])
    updated = K.update_step(K.assign(points, ["role"], centres), points, seeds, ["role"], 5)
    got = {r["cluster"]: (r["members"], r["features"][0]) for r in updated.collect()}
    assert got == {0: (2, 1.0), 1: (2, 11.0), 2: (0, 99.0)}
    shift = K.centre_shift(seeds, updated, ["role"], 5).collect()[0]["shift"]
    assert shift == pytest.approx(2.0)


def _numpy_kmeans(points: dict[str, np.ndarray], k: int, tol: float, max_iter: int):
    def h(p: str) -> float:
        return int(hashlib.md5(("1:" + p).encode("utf-8")).hexdigest()[:8], 16) / 2**32

    order = sorted(points, key=lambda p: (h(p), p.encode("utf-8")))
    centres = [points[p].copy() for p in order[:k]]
    names = list(points)
    X = np.array([points[p] for p in names])
    rounds = 0
    for rounds in range(1, max_iter + 1):
        d = ((X[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        new = [X[a == i].mean(0) if (a == i).any() else centres[i] for i in range(len(centres))]
        moved = sum(((o - n) ** 2).sum() for o, n in zip(centres, new))
        centres = new
        if moved <= tol:
            break
    d = ((X[:, None, :] - np.array(centres)[None, :, :]) ** 2).sum(-1)
    return dict(zip(names, d.argmin(1).tolist())), rounds, float(d.min(1).sum())


@pytest.mark.parametrize("role", ["bat", "bowl"])
def test_segments_match_numpy(spark, medium_tables, role):
    points = {r["player"]: np.array(r["features"]) for r in G.points_of(spark, medium_tables, (role,)).collect()}
    want, _, _ = _numpy_kmeans(points, G.K_SEGMENTS, G.TOLERANCE, G.MAX_ROUNDS)
    got = {r["player"]: r["cluster"] for r in G.segment_role(spark, medium_tables, role).collect()}
    assert got == want


def test_cost_by_k_matches_numpy(spark, small_tables):
    got = {(r["role"], r["k"]): r for r in G.kmeans_cost_by_k(spark, small_tables).collect()}
    for role in ("bat", "bowl"):
        points = {r["player"]: np.array(r["features"]) for r in G.points_of(spark, small_tables, (role,)).collect()}
        for k in range(2, 9):
            _, rounds, cost = _numpy_kmeans(points, k, G.TOLERANCE, G.MAX_ROUNDS)
            row = got[(role, k)]
            assert row["rounds"] == rounds and row["players"] == len(points)
            assert row["cost"] == pytest.approx(cost, rel=1e-9)
    bat_costs = [got[("bat", k)]["cost"] for k in range(2, 9)]
    assert bat_costs[0] > bat_costs[-1]


def test_profiles_cover_every_player(spark, small_tables):
    profiles = G.segment_profiles(spark, small_tables).collect()
    points = G.points_of(spark, small_tables).groupBy("role").count().collect()
    for p in points:
        assert sum(r["members"] for r in profiles if r["role"] == p["role"]) == p["count"]
    assert all(r["cost"] >= 0 for r in profiles)


def test_resume_from_saved_rounds(spark, small_tables, scratch):
    points = G.points_of(spark, small_tables, ("bowl",)).persist()
    init = K.centres_from_rows(K.seed_centres(points, ["role"], 4), ["role"])
    full, full_rounds = K.fit(points, ["role"], init, 1e-4, 100)
    state = f"{scratch}/state"
    K.fit(points, ["role"], init, 1e-4, 3, state_dir=state)
    resumed, resumed_rounds = K.fit(points, ["role"], init, 1e-4, 100, state_dir=state)
    assert resumed_rounds == full_rounds
    for a, b in zip(full[("bowl",)], resumed[("bowl",)]):
        assert a == pytest.approx(b)
    saved = spark.read.parquet(state).select(F.max("round")).collect()[0][0]
    assert saved == full_rounds[("bowl",)]


def test_state_of_other_points_is_refused(spark, small_tables, scratch):
    points = G.points_of(spark, small_tables, ("bat",))
    G.fit_segments(points, k=2, max_iter=2, state_dir=f"{scratch}/state")
    with pytest.raises(ValueError):
        G.fit_segments(points.limit(50), k=2, max_iter=2, state_dir=f"{scratch}/state")
