import os

import pytest
from pyspark.sql import functions as F

from orrery.functions.geometry import nearest_center
from orrery.plans import depot_jobs
from tests.conftest import duck, duck_rows, spark_rows

CASES = [
    (depot_jobs.point_depot_distances, depot_jobs.POINT_DEPOT_DISTANCES_SQL),
    (depot_jobs.nearest_depot, depot_jobs.NEAREST_DEPOT_SQL),
    (depot_jobs.depot_weights, depot_jobs.DEPOT_WEIGHTS_SQL),
    (depot_jobs.farthest_from_depots, depot_jobs.FARTHEST_FROM_DEPOTS_SQL),
    (depot_jobs.depot_objective, depot_jobs.DEPOT_OBJECTIVE_SQL),
    (depot_jobs.depot_ball_weights, depot_jobs.DEPOT_BALL_WEIGHTS_SQL),
    (depot_jobs.uncovered_by_depots, depot_jobs.UNCOVERED_BY_DEPOTS_SQL),
    (depot_jobs.depot_coverage_curve, depot_jobs.DEPOT_COVERAGE_CURVE_SQL),
    (depot_jobs.weighted_depot_objective, depot_jobs.WEIGHTED_DEPOT_OBJECTIVE_SQL),
    (depot_jobs.point_quality_report, depot_jobs.POINT_QUALITY_REPORT_SQL),
    (depot_jobs.distinct_point_weights, depot_jobs.DISTINCT_POINT_WEIGHTS_SQL),
    (depot_jobs.site_neighbor_pairs, depot_jobs.SITE_NEIGHBOR_PAIRS_SQL),
    (depot_jobs.device_fault_report, depot_jobs.DEVICE_FAULT_REPORT_SQL),
    (depot_jobs.depot_load_balance, depot_jobs.DEPOT_LOAD_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is absent")
    assert spark_rows(job(spark, tables)) == duck_rows(duck(tables), sql)


@pytest.mark.parametrize("radius", [0.0, 0.002, 0.01])
def test_neighbor_pairs_brute_force(spark, sf01, radius):
    sql = depot_jobs.SITE_NEIGHBOR_PAIRS_SQL.replace("<= 0.0003", f"<= {radius!r}")
    got = spark_rows(depot_jobs.site_neighbor_pairs(spark, sf01, radius))
    assert got == duck_rows(duck(sf01), sql)


def test_approx_objective_rank_error(spark, sf01):
    con = duck(sf01)
    dists = sorted((r[0] for r in con.execute(f"SELECT distance FROM ({depot_jobs.NEAREST_DEPOT_SQL})").fetchall()), reverse=True)
    row = depot_jobs.approx_depot_objective(spark, sf01).collect()[0]
    n, z = len(dists), 20
    assert row["n"] == n
    est = row["estimate"]
    ranks = [i + 1 for i, d in enumerate(dists) if d == est] or [
        i + 1 for i in range(n - 1) if dists[i] >= est >= dists[i + 1]
    ]
    assert any(abs(q - (z + 1)) <= 0.001 * n + 1 for q in ranks)


def test_many_centers_are_searched_like_few(spark):
    centers = [(i, float((i * 37) % 101), float((i * 53) % 97)) for i in range(300)]
    points = spark.range(200).selectExpr("id", "double(id * 7 % 100) + 0.5 AS x", "double(id * 11 % 90) AS y")
    got = points.select("x", "y", nearest_center(F.col("x"), F.col("y"), centers).alias("c")).collect()
    for r in got:
        want = min((((r["x"] - cx) * (r["x"] - cx) + (r["y"] - cy) * (r["y"] - cy)) ** 0.5, i) for i, cx, cy in centers)
        assert (r["c"]["distance"], r["c"]["id"]) == want
