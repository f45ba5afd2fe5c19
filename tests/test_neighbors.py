import os

import numpy as np
import pytest
from orrery.plans import depot_jobs, kcenter_jobs
from tests.conftest import duck, duck_rows, spark_rows


def _frames(spark, places, sites):
    return (
        spark.createDataFrame([tuple(map(float, p)) for p in places], "x double, y double"),
        spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(sites)], "site_id bigint, x double, y double"),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recounted_demand_matches_sql(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_rows(depot_jobs.demand_site_refresh(spark, tables))
    assert got == duck_rows(duck(tables), depot_jobs.DEMAND_SITE_REFRESH_SQL)


def test_site_plan_serves_every_pickup(spark, sf001):
    rows = depot_jobs.depot_site_plan(spark, sf001, k=4, z=50, shards=3).collect()
    assert sum(r["pickups"] for r in rows) == kcenter_jobs.valid_pickups(spark, sf001).count()
    depots = spark.read.parquet(f"{sf001}/depots.parquet").collect()
    sites = {r["site_id"]: r["features"] for r in spark.read.parquet(f"{sf001}/demand_sites.parquet").collect()}
    for r in rows:
        apart = [(float(np.hypot(*np.subtract(sites[r["site_id"]], d["features"]))), d["depot_id"]) for d in depots]
        assert min(apart) == (pytest.approx(r["depot_distance"]), r["depot_id"])
