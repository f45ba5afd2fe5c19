"""Two-round clustering of vectors against a plain NumPy version."""

import numpy as np
import pytest

from orrery.functions.vectors import distances
from orrery.operators import cover
from orrery.plans import kcenter_jobs


def _vectors(spark, at, odd=()):
    rows = [(i, row.tolist()) for i, row in enumerate(at)] + [(1000 + i, row) for i, row in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id bigint, features array<double>")


def _solved(at, k, z, shards):
    """Coresets of every shard, then greedy covers of doubling radius over their union."""
    picked, weights = [], []
    for shard in range(shards):
        own = np.arange(len(at))[np.arange(len(at)) % shards == shard]
        apart = distances(at[own].T[:, :, None], at[own].T[:, None, :])
        picks = [0]
        while len(picks) < k + z + 1 and apart[picks].min(axis=0).max() > 0:
            picks.append(int(apart[picks].min(axis=0).argmax()))
        picked += own[picks].tolist()
        weights += np.bincount(apart[picks].argmin(axis=0), minlength=len(picks)).tolist()
    weights, apart = np.array(weights), distances(at[picked].T[:, :, None], at[picked].T[:, None, :])
    first = apart[: k + z + 1, : k + z + 1]
    r = first[np.triu_indices(len(first), 1)].min() / 2
    while True:
        left, centers = weights.copy(), []
        while len(centers) < k and left.sum():
            best = int(((apart <= 5 * r) @ left).argmax())
            centers.append(picked[best])
            left[apart[best] <= 11 * r] = 0
        if left.sum() <= z:
            return centers
        r *= 2


@pytest.mark.parametrize("dimension", [3, 64])
def test_clusters_equal_the_plain_version(spark, dimension):
    # Made-up clusters with a few far strays.
    rng = np.random.default_rng(dimension)
    middles = rng.normal(0, 20, (4, dimension))
    at = middles[rng.integers(0, 4, 300)] + rng.normal(0, 1, (300, dimension))
    at[[5, 77, 130]] += 300
    k, z = 4, 5
    centers = _solved(at, k, z, 3)
    apart = distances(at.T[:, :, None], at[centers].T[:, None, :])
    odd = [None, [], [1.0], [None] * dimension, [float("nan")] * dimension]
    got = {r["vec_id"]: r for r in kcenter_jobs.cluster_vectors(_vectors(spark, at, odd), k, z, 3, key="vec_id").collect()}
    assert sorted(got) == list(range(300))
    assert [got[i]["center_id"] for i in range(300)] == [centers[c] for c in apart.argmin(axis=1)]
    near = apart.min(axis=1)
    assert [got[i]["distance"] for i in range(300)] == near.tolist()
    assert {i for i, r in got.items() if r["is_outlier"]} == set(np.lexsort((np.arange(300), -near))[:z].tolist())


def test_no_usable_vectors(spark):
    assert kcenter_jobs.cluster_vectors(_vectors(spark, [], [None, []]), key="vec_id").collect() == []


def test_too_large_unions_of_other_dimensions_are_refused(spark, monkeypatch):
    monkeypatch.setattr(cover, "MAX_LOCAL_POINTS", 10)
    with pytest.raises(ValueError, match="fewer shards"):
        kcenter_jobs.coreset_kcenter(_vectors(spark, np.arange(90.0).reshape(30, 3)), 2, 5, 2, "vec_id")
