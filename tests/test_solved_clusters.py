"""The clustering jobs against plain NumPy versions that compare every point with every center."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.plans import incremental_jobs, kcenter_jobs

SETTING = {"k": 4, "z": 6, "shards": 3}


def _distances(xy, centers):
    return np.sqrt((xy[:, None, 0] - centers[None, :, 0]) ** 2 + (xy[:, None, 1] - centers[None, :, 1]) ** 2)


def _traversal(xy, count):
    """Indexes of the picks, and each point's distance to its nearest pick after every pick."""
    picks, near = [0], [_distances(xy, xy[:1])[:, 0]]
    while len(picks) < count and near[-1].max() > 0:
        picks.append(int(near[-1].argmax()))
        near.append(np.minimum(near[-1], _distances(xy, xy[picks[-1:]])[:, 0]))
    return picks, near


def _cover(xy, weight, k, r):
    """Greedy heaviest balls of radius r, each removing what lies within 3 r: (index, ball weight, weight left)."""
    apart, left, rows = _distances(xy, xy), weight.copy(), []
    while len(rows) < k and left.sum() > 0:
        balls = (apart <= r) @ left
        best = int(balls.argmax())
        left[apart[best] <= 3 * r] = 0
        rows.append((best, int(balls[best]), int(left.sum())))
    return rows


def _located(points, key):
    rows = points.orderBy(key).collect()
    return np.array([r[key] for r in rows]), np.array([(r["x"], r["y"]) for r in rows]), rows


@pytest.fixture(scope="module")
def pickups(spark, sf001):
    return _located(kcenter_jobs.valid_pickups(spark, sf001, ("recorded_at",)), "point_id")


@pytest.fixture(scope="module")
def sites(spark, sf001):
    ids, xy, rows = _located(kcenter_jobs.valid_sites(kcenter_jobs.read_demand_sites(spark, sf001)), "site_id")
    return ids, xy, np.array([r["weight"] for r in rows])


@pytest.fixture(scope="module")
def solved(spark, sf001, pickups):
    """Nearest center, distance and outlier rank order of every pickup."""
    ids, xy, _ = pickups
    rows = kcenter_jobs.kcenter_coreset_centers(spark, sf001, **SETTING).orderBy("center_rank").collect()
    apart = _distances(xy, np.array([r["features"] for r in rows]))
    return apart.argmin(axis=1), apart.min(axis=1), np.lexsort((ids, -apart.min(axis=1)))


def test_assignment_flags_the_farthest_points(spark, sf001, pickups, solved):
    ids = pickups[0]
    nearest, distance, order = solved
    outliers = set(ids[order[:6]])
    got = {r["point_id"]: r for r in kcenter_jobs.kcenter_assign_points(spark, sf001, **SETTING).collect()}
    assert sorted(got) == list(ids)
    assert [got[i]["center_rank"] for i in ids] == list(nearest)
    assert [got[i]["distance"] for i in ids] == pytest.approx(list(distance), rel=1e-12)
    assert {i for i, r in got.items() if r["is_outlier"]} == outliers


def test_outlier_points_are_ranked(spark, sf001, pickups, solved):
    rows = kcenter_jobs.kcenter_outlier_points(spark, sf001, **SETTING).orderBy("outlier_rank").collect()
    assert [(r["outlier_rank"], r["point_id"]) for r in rows] == list(enumerate(pickups[0][solved[2][:6]], 1))


def test_cluster_sizes(spark, sf001, solved):
    nearest, distance, order = solved
    outlier = np.zeros(len(nearest), dtype=bool)
    outlier[order[:6]] = True
    for r in kcenter_jobs.kcenter_cluster_sizes(spark, sf001, **SETTING).collect():
        inside = nearest == r["center_rank"]
        assert (r["members"], r["outliers"]) == (inside.sum(), (inside & outlier).sum())
        kept = distance[inside & ~outlier]
        assert r["radius"] == (pytest.approx(kept.max(), rel=1e-12) if len(kept) else None)


def test_summary_and_sweep_report_the_objective(spark, sf001, pickups, solved):
    objective = pytest.approx(solved[1][solved[2][6]], rel=1e-12)
    summary = kcenter_jobs.kcenter_summary(spark, sf001, **SETTING).first()
    rows = spark.read.parquet(f"{sf001}/pickups.parquet").count()
    assert (summary["n"], summary["invalid"], summary["objective"]) == (len(pickups[0]), rows - len(pickups[0]), objective)
    swept = kcenter_jobs.kcenter_sweep(spark, sf001, settings=((4, 6), (2, 3)), shards=3).collect()
    assert [(r["k"], r["z"]) for r in swept] == [(4, 6), (2, 3)]
    figures = ["initial_guess", "final_guess", "guesses", "objective"]
    assert [swept[0][c] for c in figures] == [summary[c] for c in figures]


def test_plain_kcenter_and_its_radius_profile(spark, sf001, pickups):
    ids, xy, _ = pickups
    picks, near = _traversal(xy, 12)
    rows = kcenter_jobs.farthest_first_kcenter(spark, sf001, k=5).orderBy("center_rank").collect()
    assert [r["point_id"] for r in rows] == list(ids[picks[:5]])
    assert [r["radius"] for r in rows] == pytest.approx([near[4].max()] * 5, rel=1e-12)
    profile = kcenter_jobs.kcenter_radius_profile(spark, sf001, max_k=12).orderBy("centers").collect()
    assert [r["radius"] for r in profile] == pytest.approx([n.max() for n in near], rel=1e-12)


def test_shard_coresets_and_their_radius(spark, sf001, pickups):
    ids, xy, _ = pickups
    want, radius = [], {}
    for shard in range(3):
        inside = ids % 3 == shard
        picks, near = _traversal(xy[inside], 11)
        weights = np.bincount(_distances(xy[inside], xy[inside][picks]).argmin(axis=1), minlength=len(picks))
        want += [(shard, rank, ids[inside][pick], weights[rank]) for rank, pick in enumerate(picks)]
        radius[shard] = (inside.sum(), len(picks), pytest.approx(near[-1].max(), rel=1e-12))
    got = kcenter_jobs.shard_coresets(spark, sf001, **SETTING).drop("features").collect()
    assert sorted(map(tuple, got)) == want
    rows = kcenter_jobs.shard_coreset_radius(spark, sf001, **SETTING).collect()
    assert {r["shard"]: (r["points"], r["picks"], r["radius"]) for r in rows} == radius


def test_greedy_cover_reports_what_each_ball_leaves(spark, sf001, sites):
    ids, xy, weight = sites
    rows = kcenter_jobs.greedy_cover_trial(spark, sf001, k=5, r=0.02).orderBy("center_rank").collect()
    want = [(ids[i], ball, left) for i, ball, left in _cover(xy, weight, 5, 0.02)]
    assert [(r["site_id"], r["ball_weight"], r["uncovered_after"]) for r in rows] == want


def test_every_radius_guess_is_traced(spark, sf001, sites):
    _, xy, weight = sites
    rows = kcenter_jobs.radius_guess_trace(spark, sf001, k=5, z=50).orderBy("guess").collect()
    for r in rows:
        trial = _cover(xy, weight, 5, r["radius"])
        assert (r["centers"], r["uncovered_weight"]) == (len(trial), trial[-1][2])
        assert r["accepted"] == (trial[-1][2] <= 50) == (r is rows[-1])


def test_anomalies_lie_beyond_the_learned_radius(spark, sf001, pickups):
    ids, xy, rows = pickups
    cutoff = dt.datetime(2024, 7, 1)
    earlier = np.array([r["recorded_at"] is not None and r["recorded_at"] < cutoff for r in rows])
    later = np.array([r["recorded_at"] is not None and r["recorded_at"] >= cutoff for r in rows])
    train = kcenter_jobs.valid_pickups(spark, sf001, ("recorded_at",)).where(F.col("recorded_at") < F.lit(cutoff))
    solution = kcenter_jobs.coreset_kcenter(train, 4, 6, 3)
    centers = np.array([c[1:3] for c in solution.centers], dtype=float)
    threshold = np.sort(_distances(xy[earlier], centers).min(axis=1))[::-1][6]
    distance = _distances(xy[later], centers).min(axis=1)
    got = incremental_jobs.pickup_anomaly_detection(spark, sf001, **SETTING).collect()
    assert sorted(r["point_id"] for r in got) == list(ids[later])
    assert {r["point_id"] for r in got if r["is_anomaly"]} == set(ids[later][distance > threshold])


def test_summaries_of_longer_periods_are_built_from_shorter_ones(spark, sf001, pickups):
    ids, xy, rows = pickups
    at = dict(zip(ids.tolist(), xy))
    found = {}
    for r in kcenter_jobs.coreset_calendar(spark, sf001, k=2, z=1).collect():
        found.setdefault((r["period"], r["start"]), []).append(r)
    days = {r["point_id"]: r["recorded_at"].date() for r in rows if r["recorded_at"] is not None}
    starts = {"day": lambda d: d, "month": lambda d: d.replace(day=1), "year": lambda d: d.replace(month=1, day=1)}
    kept = {p: {r["point_id"] for (period, _), own in found.items() if period == p for r in own} for p in starts}
    assert kept["year"] <= kept["month"] <= kept["day"]
    for factor, (period, start_of) in zip((2, 4, 6), starts.items()):
        members = {}
        for point, day in days.items():
            members.setdefault(start_of(day), []).append(point)
        assert {s for p, s in found if p == period} == set(members)
        for start, own in members.items():
            picks = found[period, start]
            places = np.array([at[p] for p in own])
            assert len(picks) <= 4 and {r["point_id"] for r in picks} <= set(own)
            assert sum(r["weight"] for r in picks) == len(own) and min(r["weight"] for r in picks) >= 1
            reach = _distances(places, np.array([at[r["point_id"]] for r in picks])).min(axis=1).max()
            assert {r["reach"] for r in picks} == {reach}
            assert reach <= factor * _traversal(places, 4)[1][-1].max() * (1 + 1e-12)


def test_stability_compares_every_pair(spark, sf001):
    rows = kcenter_jobs.kcenter_stability(spark, sf001, k=3, z=4, shards=(2, 3, 2)).collect()
    assert [(r["L_a"], r["L_b"]) for r in rows] == [(2, 3), (2, 2), (3, 2)]
    same = rows[1]
    assert same["kept"] == same["centers_a"] == same["centers_b"] and same["shift"] == 0
    assert rows[0]["shift"] == rows[2]["shift"] and rows[0]["kept"] <= rows[0]["centers_a"]


def test_gap_to_the_direct_solution(spark, sf001, sites):
    ids, xy, weight = sites

    def objective(centers):
        far = _distances(xy, np.array([r["features"] for r in centers])).min(axis=1)
        return min(d for d in [0.0, *far] if weight[far > d].sum() <= 20)

    row = kcenter_jobs.coreset_vs_direct_gap(spark, sf001, k=3, z=20, shards=(2,)).first()
    assert row["direct_objective"] == objective(kcenter_jobs.weighted_kcenter_sites(spark, sf001, k=3, z=20).collect())
    assert row["coreset_objective"] == objective(kcenter_jobs.weighted_coreset_kcenter_sites(spark, sf001, k=3, z=20, shards=2).collect())
    assert row["ratio"] == row["coreset_objective"] / row["direct_objective"] and row["coreset_rows"] <= len(ids)
