import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.functions.vectors import distances
from orrery.operators import cover, traversal
from orrery.plans import kcenter_jobs


def _points(spark, xy, weights=None, key="point_id"):
    rows = [(i, float(x), float(y), int(weights[i]) if weights is not None else 1) for i, (x, y) in enumerate(xy)]
    return spark.createDataFrame(rows, f"{key} bigint, x double, y double, weight bigint")


def _brute_traversal(xy, count):
    xy = np.asarray(xy, dtype=float)
    picks, gaps = [0], [None]
    while len(picks) < count:
        d = np.array([min(np.sqrt((p[0] - xy[q][0]) ** 2 + (p[1] - xy[q][1]) ** 2) for q in picks) for p in xy])
        i = int(np.argmax(d))
        if d[i] == 0:
            break
        picks.append(i)
        gaps.append(float(d[i]))
    return picks, gaps


def _made_up_cloud(seed=3, n=300):
    # Made up for the test: three tight clusters, repeated locations and far strays.
    rng = np.random.default_rng(seed)
    centers = np.array([[0.0, 0.0], [5.0, 0.0], [0.0, 5.0]])
    pts = centers[rng.integers(0, 3, n)] + rng.normal(0, 0.3, (n, 2))
    pts = np.round(pts, 2)
    pts[10] = pts[3]
    pts[11] = pts[3]
    pts[50] = [40.0, 40.0]
    pts[51] = [-30.0, 12.0]
    return pts


@pytest.mark.parametrize("pool", [3, 7, 4096])
def test_whole_table_traversal_matches_brute_force(spark, pool):
    xy = _made_up_cloud()
    pts = _points(spark, xy)
    picks = traversal.farthest_first(pts, 12, pool=pool)
    want, gaps = _brute_traversal(xy, 12)
    assert [p.key for p in picks] == want
    assert [p.gap for p in picks][1:] == pytest.approx(gaps[1:], rel=0, abs=0)


def test_many_copies_of_the_farthest_location_hide_nothing(spark):
    # Five copies of the far corner, more than the pool holds.
    xy = [(0.0, 0.0)] + [(100.0, 100.0)] * 5 + [(1.0, 0.0), (5.0, 2.0), (40.0, 3.0)]
    pts = _points(spark, xy)
    want, gaps = _brute_traversal(xy, 6)
    for pool in (1, 3, 5):
        picks = traversal.farthest_first(pts, 6, pool=pool)
        assert [p.key for p in picks] == want
        assert [p.gap for p in picks][1:] == pytest.approx(gaps[1:], rel=0, abs=0)


def test_traversal_stops_when_all_points_coincide(spark):
    pts = _points(spark, [(1.0, 2.0)] * 5)
    assert [p.key for p in traversal.farthest_first(pts, 4)] == [0]


@pytest.mark.parametrize("dimension", [1, 2, 3, 64])
@pytest.mark.parametrize("pool", [5, 65_536])
def test_grouped_traversal_matches_brute_force(spark, dimension, pool):
    # Made-up points; rounding makes some of them coincide.
    rng = np.random.default_rng(dimension)
    at = np.round(rng.normal(0, 2, (240, dimension)), 0 if dimension < 3 else 1)
    weights = np.arange(240) % 4
    rows = [(i, "ab"[i % 2] if i % 3 else None, at[i].tolist(), int(weights[i])) for i in range(240)]
    pts = spark.createDataFrame(rows, "point_id bigint, name string, features array<double>, weight bigint")
    got = traversal.traverse_groups(pts, ["name"], 9, weight="weight", pool=pool).collect()
    for name in (None, "a", "b"):
        own = [r[0] for r in rows if r[1] == name]
        apart = distances(at[own].T[:, :, None], at[own].T[:, None, :])
        picks = [0]
        while len(picks) < 9 and apart[picks].min(axis=0).max() > 0:
            picks.append(int(apart[picks].min(axis=0).argmax()))
        nearest = apart[picks].argmin(axis=0)
        mine = sorted((r for r in got if r["name"] == name), key=lambda r: r["pick_rank"])
        assert [r["point_id"] for r in mine] == [own[p] for p in picks]
        assert [r["weight"] for r in mine] == [weights[own][nearest == k].sum() for k in range(len(picks))]
        assert [r["gap"] for r in mine] == [None] + [apart[picks[:k]].min(axis=0).max() for k in range(1, len(picks))]
        assert {(r["points"], r["radius"]) for r in mine} == {(len(own), apart[picks].min(axis=0).max())}


def test_four_point_weighted_case():
    sol = cover.solve_local([0, 1, 2, 3], [0.0, 2.0, 100.0, 1000.0], [0.0] * 4, [10, 10, 5, 5], k=2, z=1, alpha=0.0)
    assert sol.initial_guess == 1.0
    assert sol.guesses == 7 and sol.final_guess == 64.0
    assert [c[0] for c in sol.centers] == [0, 3]


@pytest.mark.parametrize("alpha", [0.0, 2.0])
@pytest.mark.parametrize("k,z", [(3, 0), (3, 2), (2, 5)])
def test_distributed_solver_matches_local(spark, alpha, k, z):
    xy = _made_up_cloud(seed=11, n=120)
    weights = [(i * 7) % 5 for i in range(len(xy))]
    loc = cover.solve_local(range(len(xy)), xy[:, 0], xy[:, 1], weights, k, z, alpha)
    dist = cover.solve_distributed(_points(spark, xy, weights), k, z, alpha, weight="weight")
    assert [t.radius for t in dist.trials] == [t.radius for t in loc.trials]
    assert [t.centers for t in dist.trials] == [t.centers for t in loc.trials]
    assert [t.uncovered_weight for t in dist.trials] == [t.uncovered_weight for t in loc.trials]


def test_repeats_among_first_points_try_zero_first(spark):
    xy = [(0.0, 0.0), (0.0, 0.0), (3.0, 0.0), (9.0, 0.0)]
    loc = cover.solve_local(range(4), [p[0] for p in xy], [p[1] for p in xy], [1] * 4, k=1, z=0, alpha=0.0)
    assert loc.trials[0].radius == 0.0 and loc.initial_guess == 1.5
    dist = cover.solve_distributed(_points(spark, xy), 1, 0, 0.0)
    assert [t.radius for t in dist.trials] == [t.radius for t in loc.trials]
    assert dist.centers == loc.centers


def test_invalid_parameters_are_rejected(spark):
    with pytest.raises(ValueError):
        cover.solve_local([0], [0.0], [0.0], [1], k=0, z=0, alpha=0.0)
    with pytest.raises(ValueError):
        cover.solve_local([0], [0.0], [0.0], [1], k=1, z=-1, alpha=0.0)


def test_objective_within_three_final_guesses(spark):
    xy = _made_up_cloud(seed=2, n=200)
    sol = cover.solve_local(range(len(xy)), xy[:, 0], xy[:, 1], [1] * len(xy), 3, 4, 0.0)
    d = np.min([np.sqrt((xy[:, 0] - c[1]) ** 2 + (xy[:, 1] - c[2]) ** 2) for c in sol.centers], axis=0)
    objective = np.sort(d)[::-1][4]
    assert objective <= 3 * sol.final_guess


def test_coreset_pipeline_on_pickups(spark, sf001):
    pts = kcenter_jobs.valid_pickups(spark, sf001)
    cs = kcenter_jobs.coresets(pts, 3, 4, 4).collect()
    n = pts.count()
    assert sum(r["weight"] for r in cs) == n
    assert all(r["pick_rank"] < 8 for r in cs)
    sol = kcenter_jobs.coreset_kcenter(pts, 3, 4, 4)
    assert 1 <= len(sol.centers) <= 3
    assert sol.trials[-1].accepted
    keys = {r["point_id"] for r in cs}
    assert all(c[0] in keys for c in sol.centers)


@pytest.mark.parametrize("path", ["cells", "bounded_rounds"])
def test_every_execution_path_matches_local(spark, monkeypatch, path):
    monkeypatch.setattr(cover, "WAVE_PAIR_TARGET", 0)
    monkeypatch.setattr(cover, "SINGLE_PAIR_LIMIT", 0)
    if path == "bounded_rounds":
        monkeypatch.setattr(cover, "MAX_SUMMARY_CELLS", 0)
    xy = _made_up_cloud(seed=7, n=150)
    weights = [(i * 3) % 4 for i in range(len(xy))]
    for k, z, alpha in [(3, 2, 0.0), (2, 6, 2.0)]:
        loc = cover.solve_local(range(len(xy)), xy[:, 0], xy[:, 1], weights, k, z, alpha)
        dist = cover.solve_distributed(_points(spark, xy, weights), k, z, alpha, weight="weight")
        assert [t.radius for t in dist.trials] == [t.radius for t in loc.trials]
        assert [t.centers for t in dist.trials] == [t.centers for t in loc.trials]
        assert [t.ball_weights for t in dist.trials] == [t.ball_weights for t in loc.trials]
        assert [t.uncovered_weight for t in dist.trials] == [t.uncovered_weight for t in loc.trials]


def test_first_distinct_locations_behind_long_repeats(spark):
    # Made up: 500 fixes at one spot before any other location appears.
    xy = [(1.0, 1.0)] * 500 + [(2.0, 2.0), (1.0, 1.0), (3.0, 3.0), (4.0, 4.0)]
    pts = _points(spark, xy)
    xs, ys = kcenter_jobs.first_distinct_locations(pts, 3)
    assert list(zip(xs, ys)) == [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]
    xs, ys = kcenter_jobs.first_distinct_locations(pts, 10)
    assert list(zip(xs, ys)) == [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0)]


def test_daily_figures_equal_separate_runs(spark, sf001):
    daily = {r["day"]: r for r in kcenter_jobs.daily_kcenter(spark, sf001, k=2, z=1, shards=2).collect()}
    pts = kcenter_jobs.valid_pickups(spark, sf001, ("recorded_at",)).where(F.col("recorded_at").isNotNull())
    pts = pts.withColumn("day", F.to_date(F.col("recorded_at")))
    busiest = [r["day"] for r in pts.groupBy("day").count().orderBy(F.col("count").desc(), "day").limit(3).collect()]
    for day in busiest:
        one = pts.where(F.col("day") == F.lit(day))
        sol = kcenter_jobs.coreset_kcenter(one, 2, 1, 2)
        n, obj = kcenter_jobs.proximity.outlier_objective(kcenter_jobs.assign_to_solution(one, sol), 1)
        row = daily[day]
        assert (row["n"], row["guesses"]) == (n, sol.guesses)
        assert row["initial_guess"] == sol.initial_guess and row["final_guess"] == sol.final_guess
        assert row["objective"] == obj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_initial_radius_matches_sql(spark, scale):
    import os

    from tests.conftest import duck, duck_rows, spark_rows

    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_rows(kcenter_jobs.initial_radius_guess(spark, tables))
    assert got == duck_rows(duck(tables), kcenter_jobs.INITIAL_RADIUS_GUESS_SQL)


def test_a_pass_takes_few_points_from_many_partitions(spark):
    # Every partition gives its share of the pool only, so the task that goes on among them stays small.
    points = spark.range(20_000).select(
        F.lit(1).alias("name"), F.col("id").alias("_k"), F.array(F.col("id").cast("double")).alias("_at"), (F.col("id") % 500).cast("double").alias("_d")
    ).repartition(40)
    pool = traversal._pool(points, ["name"], 5)
    assert pool.count() == 40 * 5
    left_out = points.join(pool, "_k", "left_anti").agg(F.max("_d")).collect()[0][0]
    assert pool.agg(F.max("_beyond")).collect()[0][0] == left_out
    assert pool.orderBy(F.desc("_d"), "_k").first()["_k"] == 499
    whole = traversal._pool(points, ["name"], 1000)
    assert whole.count() == 20_000 and whole.agg(F.max("_beyond")).collect()[0][0] == float("-inf")


def test_one_traversal_gives_the_coresets_of_several_sizes(spark, monkeypatch):
    points = _points(spark, _made_up_cloud()).withColumn("half", F.col("point_id") % 2)
    want = [sorted(traversal.traverse_groups(points, ["half"], n, weight="weight").collect()) for n in (3, 9)]
    traversals, traverse = [], traversal._traverse
    monkeypatch.setattr(traversal, "_traverse", lambda *given: traversals.append(1) or traverse(*given))
    found = traversal.traverse_to(points, ["half"], [3, 9], weight="weight")
    assert [sorted(c.collect()) for c in found] == want
    assert len(traversals) == 1
