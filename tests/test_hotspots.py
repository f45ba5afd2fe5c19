import os

import numpy as np
import pytest

from orrery.operators import hotspots
from orrery.plans import depot_jobs
from tests.conftest import duck


def plain_hotspots(ids, at, radius, least):
    """Hotspot of every crowded point, by measuring all pairs."""
    near = np.sqrt((at[:, None, 0] - at[None, :, 0]) ** 2 + (at[:, None, 1] - at[None, :, 1]) ** 2) <= radius
    crowded = near.sum(axis=1) >= least
    near &= crowded[None, :]
    found = {}
    for start in np.argsort(ids):
        if not crowded[start] or ids[start] in found:
            continue
        wave = np.array([start])
        seen = np.zeros(len(ids), bool)
        while len(wave):
            seen[wave] = True
            wave = np.flatnonzero(near[wave].any(axis=0) & ~seen)
        found |= {i: int(ids[start]) for i in ids[seen].tolist()}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_equals_measuring_all_pairs(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is absent")
    rows = duck(tables).execute(f"SELECT point_id, x, y FROM ({depot_jobs.VALID_PICKUPS_SQL}) ORDER BY point_id").fetchall()
    ids, at = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows])
    found = plain_hotspots(ids, at, 0.005, max(5, len(ids) / 500))
    want = []
    for name in sorted(set(found.values())):
        own = at[[found.get(i) == name for i in ids.tolist()]]
        want.append((name, len(own), own[:, 0].min(), own[:, 0].max(), own[:, 1].min(), own[:, 1].max()))
    assert sorted(map(tuple, depot_jobs.pickup_hotspots(spark, tables).collect())) == want


@pytest.mark.parametrize("least", [3, 12, 40])
def test_dense_and_far_places(spark, least):
    # Made-up places: a dense spot, a thin line, steps of exactly the radius, and numbers far beyond any map.
    rng = np.random.default_rng(3)
    spots = [rng.normal(0, 0.4, (400, 2)), np.c_[np.linspace(2, 9, 150), np.full(150, 3.0)], rng.uniform(-6, 6, (300, 2))]
    steps = [[20 + 0.5 * i, 0.0] for i in range(30)] + [[-20.0, 0.5 * i] for i in range(30)]
    far = [[1e300, 0.0], [1e300, 0.25], [-1e300, 1e300], [1e12, 5.0], [1e12, 5.25]]
    at = np.unique(np.concatenate([*spots, steps, far]), axis=0)
    at = at[rng.permutation(len(at))]
    ids = np.arange(len(at)) * 3 + 1
    rows = [(int(i), float(x), float(y), 1) for i, (x, y) in zip(ids, at)]
    places = spark.createDataFrame(rows, "point_id bigint, x double, y double, weight bigint")
    with np.errstate(over="ignore"):
        want = plain_hotspots(ids, at, 0.5, least)
    got = {r["point_id"]: r["hotspot_id"] for r in hotspots.hotspots(places, 0.5, least).collect()}
    assert got == want


def test_no_places(spark):
    none = spark.createDataFrame([], "point_id bigint, x double, y double, weight bigint")
    assert hotspots.hotspots(none, 1.0, 5).collect() == []
    with pytest.raises(ValueError):
        hotspots.hotspots(none, 0.0, 5)
