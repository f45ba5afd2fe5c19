import numpy as np
import pytest

from orrery.functions.vectors import distances
from orrery.operators import balls


@pytest.mark.parametrize("radius", [0.02, 0.4, 3.0])
def test_heaviest_balls_in_many_blocks_equal_measuring_all_pairs(spark, radius):
    # Made-up places in 5 blocks, many of them with the same weight around them.
    rng = np.random.default_rng(5)
    at = np.unique(np.round(rng.normal(0, 0.5, (17_000, 2)), 4), axis=0)
    at = rng.permutation(at)
    w = rng.integers(0, 3, len(at))
    rows = [(i, float(x), float(y), int(v)) for i, ((x, y), v) in enumerate(zip(at, w))]
    points = spark.createDataFrame(rows, "key bigint, x double, y double, w bigint")
    box = (*map(float, (at[:, 0].min(), at[:, 0].max(), at[:, 1].min(), at[:, 1].max())),)
    found = balls.HeaviestBalls(points, box, 2, 100, 10_000, 10_000)
    search, known, free = balls.Search(radius, 3 * radius), {}, np.ones(len(at), bool)
    try:
        assert len(found.top) <= len(at) // balls.BLOCK + 2
        for _ in range(3):
            [(left, best)] = found.next_centers([search], [known], 3)
            assert left == w[free].sum()
            if not left:
                assert best is None
                break
            now = np.where(free, w, 0)
            around = np.concatenate([(distances(at.T[:, None, :], at[i:i + 500].T[:, :, None]) <= radius) @ now for i in range(0, len(at), 500)])
            heaviest = int(around.argmax())
            assert best == (around[heaviest], heaviest, *at[heaviest])
            search.centers.append(best[1:])
            free &= distances(at.T, at[heaviest]) > 3 * radius
    finally:
        found.release()


def test_a_search_for_the_next_center_goes_on_from_the_cells_it_has(spark):
    # Made-up crowds of different sizes, far from each other.
    rng = np.random.default_rng(8)
    sizes = [6000, 5000, 4000, 3000]
    at = np.concatenate([rng.normal(100 * i, 1, (n, 2)) for i, n in enumerate(sizes)])
    points = spark.createDataFrame([(i, float(x), float(y), 1) for i, (x, y) in enumerate(at)], "key bigint, x double, y double, w bigint")
    found = balls.HeaviestBalls(points, (*map(float, (at[:, 0].min(), at[:, 0].max(), at[:, 1].min(), at[:, 1].max())),), 2, 1000, 10_000, 10_000)
    steps, weigh = [], found._weigh
    found._weigh = lambda *asked: steps.append(1) or weigh(*asked)
    search, known = balls.Search(10.0, 30.0), {}
    try:
        for i, n in enumerate(sizes):
            steps.clear()
            [(left, best)] = found.next_centers([search], [known], 4)
            assert (left, best[0]) == (sum(sizes[i:]), n)
            assert len(steps) <= (4 if i == 0 else 1)
            search.centers.append(best[1:])
    finally:
        found.release()
