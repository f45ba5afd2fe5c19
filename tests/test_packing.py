import numpy as np
import pytest

from orrery.operators import cover, packing


def _made_up_sites(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A crowded town, a spread-out country and a few stray places."""
    rng = np.random.default_rng(seed)
    at = np.concatenate([rng.normal(0, 0.1, (n // 2, 2)), rng.uniform(-3, 3, (n // 2, 2)), rng.uniform(-90, 90, (4, 2))])
    return rng.permutation(at), rng.integers(0, 9, len(at))


def _table(spark, at, w):
    rows = [(i, float(x), float(y), int(v)) for i, ((x, y), v) in enumerate(zip(at, w))]
    return spark.createDataFrame(rows, "point_id bigint, x double, y double, w bigint")


@pytest.mark.parametrize("k, z, alpha", [(3, 0, 0.0), (4, 60, 0.0), (2, 9, 2.0)])
def test_radii_that_must_fail_are_not_tried(spark, monkeypatch, k, z, alpha):
    at, w = _made_up_sites(4, 1500)
    table, tried = _table(spark, at, w), []
    run = cover._run_trials
    monkeypatch.setattr(cover, "_run_trials", lambda locs, search, radii, *rest: tried.extend(radii) or run(locs, search, radii, *rest))
    found = cover.solve_distributed(table, k, z, alpha, weight="w", trace=False)
    every = cover.solve_local(range(len(at)), at[:, 0], at[:, 1], w, k, z, alpha)
    assert (found.centers, found.guesses, found.initial_guess, found.final_guess) == (every.centers, every.guesses, every.initial_guess, every.final_guess)
    assert sum(t.radius in tried for t in every.trials) <= every.guesses // 2
    # The bound never exceeds what a cover in fact leaves.
    assert all(ours.uncovered_weight <= theirs.uncovered_weight for ours, theirs in zip(found.trials, every.trials))


def test_regions_of_a_block_hold_all_its_weight():
    at, w = _made_up_sites(6, 900)
    regions = packing._regions(*at.T, w, 40)
    assert len(regions) == 40 and regions[:, 3].sum() == w.sum()
    assert len(packing._regions(*np.zeros((2, 5)), np.ones(5, int), 40)) == 1
