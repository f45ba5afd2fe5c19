"""Outlier-tolerant k-center: radius doubling over greedy heaviest-ball covers.

Semantics (shared by both executions below). Points come in a fixed order
with integer weights >= 0. Let m = k + z + 1 (all points if fewer).

* Guesses: r = 0 first when the first m points repeat a location; then
  r0 = half the smallest distance among the first m distinct locations, and
  2 r0, 4 r0, ...; with one distinct location only r = 0 is tried.
* A trial at r starts with every point uncovered. While it has fewer than k
  centers and some weight is uncovered, the point (covered or not) with the
  most uncovered weight within (1 + 2 alpha) r, inclusive, becomes a center,
  ties to the earliest point; then every uncovered point within
  (3 + 4 alpha) r of it is covered.
* The first trial that leaves at most z weight uncovered is accepted.

``solve_distributed`` runs on a table of any size. Points sharing a location
are first collapsed into one weighted row (they always have equal ball
weights, and the earliest of them wins ties). Several guesses then run side by
side, and every round finds the heaviest ball of each of them exactly, without
measuring all pairs (see ``balls``). Unless every trial is asked for, radii at
which any k centers would leave too much uncovered are rejected without
choosing centers (see ``packing``). The chosen centers stay on the Spark
driver (at most k per guess), and what they leave uncovered is worked out from
them, so no table is rewritten between rounds. ``solve_local`` runs the same
rules with NumPy on a small, size-checked input such as the union of the
coresets.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.functions.vectors import distances
from orrery.operators.balls import HeaviestBalls, Search, Steps
from orrery.operators.packing import least_uncovered, regions_of
from orrery.operators.traversal import place_of

# Largest input the NumPy solver accepts (its distance matrix is n x n).
MAX_LOCAL_POINTS = 6_000


@dataclass
class Trial:
    radius: float
    centers: list[tuple[int, float, float]] = field(default_factory=list)
    ball_weights: list[int] = field(default_factory=list)
    uncovered_after: list[int] = field(default_factory=list)
    uncovered_weight: int = 0
    accepted: bool = False


@dataclass
class Solution:
    centers: list[tuple[int, float, float]]
    trials: list[Trial]
    initial_guess: float | None
    final_guess: float

    @property
    def guesses(self) -> int:
        return len(self.trials)


def selection_radius(r: float, alpha: float) -> float:
    return (1 + 2 * alpha) * r


def cover_radius(r: float, alpha: float) -> float:
    return (3 + 4 * alpha) * r


def _half_min_distance(*axes: np.ndarray) -> float | None:
    """Half the smallest distance between two points, given by their coordinates."""
    n = len(axes[0])
    if n < 2:
        return None
    return min(float(distances([a[i + 1:] for a in axes], [a[i] for a in axes]).min()) for i in range(n - 1)) / 2


def guess_start(first_xs, first_ys, distinct_xs, distinct_ys) -> tuple[bool, float | None]:
    """(try r = 0 first?, r0) from the first m points and the first m distinct locations."""
    keys = {(float(x) + 0.0, float(y) + 0.0) for x, y in zip(first_xs, first_ys)}
    repeats = len(keys) < len(first_xs)
    r0 = _half_min_distance(np.asarray(distinct_xs, float), np.asarray(distinct_ys, float))
    return repeats, r0


def guess_sequence(zero_first: bool, r0: float | None):
    if zero_first or r0 is None:
        yield 0.0
    if r0 is None:
        return
    r = r0
    while True:
        yield r
        r *= 2


# ---------------------------------------------------------------------------
# NumPy execution for small inputs.


def solve_local(keys, xs, ys, ws, k: int, z: int, alpha: float, max_points: int = MAX_LOCAL_POINTS) -> Solution:
    """``solve_vectors`` for points in the plane."""
    return solve_vectors(keys, np.array([xs, ys], dtype=np.float64), ws, k, z, alpha, max_points)


def solve_vectors(keys, axes: np.ndarray, ws, k: int, z: int, alpha: float, max_points: int = MAX_LOCAL_POINTS) -> Solution:
    """Solve on points already in input order; ``axes`` has a row per coordinate, ``keys`` identify the points."""
    keys = np.asarray(keys, dtype=np.int64)
    ws = np.asarray(ws, dtype=np.int64)
    n = len(keys)
    _check_params(n, k, z, alpha)
    if n > max_points:
        raise ValueError(f"{n} points exceed the local solver limit of {max_points}")
    if (ws < 0).any():
        raise ValueError("weights must not be negative")
    m = min(k + z + 1, n)
    seen: dict[tuple, int] = {}
    for i, place in enumerate((axes.T + 0.0).tolist()):
        seen.setdefault(tuple(place), i)
        if len(seen) >= m:
            break
    first_distinct = sorted(seen.values())
    zero_first = first_distinct[:m] != list(range(m))
    r0 = _half_min_distance(*axes[:, first_distinct])
    dist = distances(axes[:, :, None], axes[:, None, :])
    total = int(ws.sum())
    trials: list[Trial] = []
    for r in guess_sequence(zero_first, r0):
        sel = (dist <= selection_radius(r, alpha)).astype(np.float64)
        cov = dist <= cover_radius(r, alpha)
        uncovered = np.ones(n, dtype=bool)
        left = total
        trial = Trial(radius=r)
        while len(trial.centers) < k and left > 0:
            ball = sel @ np.where(uncovered, ws, 0).astype(np.float64)
            c = int(np.argmax(ball))
            trial.centers.append((int(keys[c]), *axes[:, c].tolist()))
            trial.ball_weights.append(int(round(ball[c])))
            uncovered &= ~cov[c]
            left = int(ws[uncovered].sum())
            trial.uncovered_after.append(left)
        trial.uncovered_weight = left
        trial.accepted = left <= z
        trials.append(trial)
        if trial.accepted:
            break
    positive = [t.radius for t in trials if t.radius > 0]
    return Solution(trials[-1].centers, trials, positive[0] if positive else None, trials[-1].radius)


def _check_params(n: int, k: int, z: int, alpha: float) -> None:
    if n == 0:
        raise ValueError("no valid points to cluster")
    if k < 1:
        raise ValueError("k must be at least 1")
    if z < 0 or alpha < 0:
        raise ValueError("z and alpha must not be negative")


# ---------------------------------------------------------------------------
# Distributed execution.

# Most cells of a radius that one step of the search splits.
MAX_SUMMARY_CELLS = 10_000
# Pairs of a ball and a group of points, and of a ball and a point, that a task compares at once.
SINGLE_PAIR_LIMIT = 500_000
WAVE_PAIR_TARGET = 500_000
# Guesses that run side by side.
GUESSES_AT_ONCE = 8


def _partitions(locations: int) -> int:
    """Enough tasks to share the work, each with a moderate number of points."""
    return max(8, min(locations // 50_000, 32), locations // 500_000)


def collapse_locations(points: DataFrame, key: str, weight: str | None) -> DataFrame:
    """One row per distinct location: earliest key, its coordinates, summed and least weight."""
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    keyed = points.select(
        F.col(key).alias("key"), "x", "y", w.alias("w"),
        (F.col("x") + F.lit(0.0)).alias("_kx"), (F.col("y") + F.lit(0.0)).alias("_ky"),
    )
    return keyed.groupBy("_kx", "_ky").agg(
        F.min("key").alias("key"),
        F.min_by("x", "key").alias("x"),
        F.min_by("y", "key").alias("y"),
        F.sum("w").alias("w"),
        F.min("w").alias("least"),
    ).select("key", "x", "y", "w", "least")


def first_points(points: DataFrame, key: str, m: int) -> tuple[list[float], list[float]]:
    rows = points.select(key, "x", "y").orderBy(key).limit(m).collect()
    return [float(r["x"]) for r in rows], [float(r["y"]) for r in rows]


def solve_distributed(
    points: DataFrame,
    k: int,
    z: int,
    alpha: float = 0.0,
    key: str = "point_id",
    weight: str | None = None,
    trials_only: list[float] | None = None,
    trace: bool = True,
) -> Solution:
    """Radius search on a table of any size (columns ``key``, x, y and optional weight).

    ``trials_only`` runs exactly the given radii instead of the search.
    Without ``trace``, trials that are bound to be rejected get no centers, and
    their uncovered weight is the least it could be. The solution is the same.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if z < 0 or alpha < 0:
        raise ValueError("z and alpha must not be negative")
    locs = collapse_locations(points, key, weight).persist(StorageLevel.MEMORY_AND_DISK)
    search = None
    try:
        found = locs.agg(
            F.count(F.lit(1)).alias("n"), F.sum("w").alias("total"), F.min("least").alias("least"),
            F.min("x"), F.max("x"), F.min("y"), F.max("y"),
        ).first()
        if found["n"] == 0:
            raise ValueError("no valid points to cluster")
        if found["least"] < 0:
            raise ValueError("weights must not be negative")
        m = k + z + 1
        fx, fy = first_points(points, key, m)
        dx, dy = first_points(locs, "key", m)
        zero_first, r0 = guess_start(fx, fy, dx, dy)
        radii = iter(trials_only) if trials_only is not None else guess_sequence(zero_first, r0)
        trials: list[Trial] = []
        while trials_only is not None or not (trials and trials[-1].accepted):
            group = list(islice(radii, 1 if not trials and zero_first else GUESSES_AT_ONCE))
            if not group:
                break
            if any(group) and search is None:
                search = HeaviestBalls(locs, tuple(found)[3:], _partitions(found["n"]), MAX_SUMMARY_CELLS, SINGLE_PAIR_LIMIT, WAVE_PAIR_TARGET)
                regions = None if trace or trials_only is not None else regions_of(search.blocks, len(search.top))
            if search and regions is not None:
                while group and (least := least_uncovered(regions, cover_radius(group[0], alpha), k, z)):
                    trials.append(Trial(group[0], uncovered_weight=least))
                    group = [*group[1:], next(radii)]
            for t in _run_trials(locs, search, group, int(found["total"]), k, alpha):
                t.accepted = t.uncovered_weight <= z
                trials.append(t)
                if t.accepted and trials_only is None:
                    break
    finally:
        if search:
            search.release()
        locs.unpersist()
    positive = [t.radius for t in trials if t.radius > 0]
    return Solution(trials[-1].centers, trials, positive[0] if positive else None, trials[-1].radius)


def _zero_trial(locs: DataFrame, total: int, k: int) -> Trial:
    """At r = 0 a ball is one location, so the trial takes the k heaviest locations."""
    trial = Trial(radius=0.0, uncovered_weight=total)
    for row in locs.where(F.col("w") > 0).orderBy(F.col("w").desc(), F.col("key").asc()).limit(k).collect():
        trial.centers.append((int(row["key"]), float(row["x"]), float(row["y"])))
        trial.ball_weights.append(int(row["w"]))
        trial.uncovered_weight -= int(row["w"])
        trial.uncovered_after.append(trial.uncovered_weight)
    return trial


def _run_trials(locs: DataFrame, search: HeaviestBalls | None, radii: list[float], total: int, k: int, alpha: float) -> list[Trial]:
    """A greedy cover for each radius. All covers share the jobs, but none waits for the next center of another."""
    trials = [Trial(radius=r) if r else _zero_trial(locs, total, k) for r in radii]

    def cover(trial: Trial) -> Steps:
        state, known = Search(selection_radius(trial.radius, alpha), cover_radius(trial.radius, alpha)), {}
        while True:
            left, best = yield from search.next_center(state, known, k)
            if trial.centers:
                trial.uncovered_after.append(left)
            trial.uncovered_weight = left
            if best is None:
                return
            ball, *center = best
            trial.ball_weights.append(ball)
            trial.centers.append(tuple(center))
            state.centers.append(tuple(center))

    if search:
        search.run([cover(t) for t in trials if t.radius])
    return trials


# ---------------------------------------------------------------------------
# Round 2 of the coreset algorithm: the solver on the union of the coresets.

TRIAL_SCHEMA = (
    "grp bigint, guess int, radius double, keys array<bigint>, places array<array<double>>, "
    "balls array<bigint>, after array<bigint>, uncovered bigint, accepted boolean"
)


def _trial_rows(grp: int, sol: Solution) -> list[tuple]:
    rows = []
    for i, t in enumerate(sol.trials):
        rows.append((
            grp, i + 1, t.radius,
            [c[0] for c in t.centers], [list(c[1:]) for c in t.centers],
            list(t.ball_weights), list(t.uncovered_after), t.uncovered_weight, t.accepted,
        ))
    return rows


def solution_from_rows(rows) -> Solution:
    rows = sorted(rows, key=lambda r: r["guess"])
    trials = []
    for r in rows:
        t = Trial(radius=float(r["radius"]))
        t.centers = [(int(k), *map(float, at)) for k, at in zip(r["keys"], r["places"])]
        t.ball_weights = [int(b) for b in r["balls"]]
        t.uncovered_after = [int(a) for a in r["after"]]
        t.uncovered_weight = int(r["uncovered"])
        t.accepted = bool(r["accepted"])
        trials.append(t)
    positive = [t.radius for t in trials if t.radius > 0]
    return Solution(trials[-1].centers, trials, positive[0] if positive else None, trials[-1].radius)


def solve_groups_in_tasks(
    rows: DataFrame, group: str | None, order: list[str], k: int, z: int, alpha: float
) -> DataFrame:
    """Run ``solve_vectors`` once per group inside a Python worker.

    ``rows`` has ``point_id``, ``features`` (or ``x`` and ``y``), ``weight`` and the ``order``
    columns; each group must be small (a union of coresets, whose size is
    bounded by the number of shards times k + z + 1). Returns the trial rows
    of every group (``TRIAL_SCHEMA``).
    """
    import pandas as pd

    gcol = F.col(group).cast("bigint") if group else F.lit(0).cast("bigint")
    slim = rows.select(gcol.alias("grp"), *order, "point_id", place_of(rows).alias("at"), F.col("weight").cast("bigint").alias("weight"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        axes = np.ascontiguousarray(np.stack(pdf["at"].to_numpy()).T)
        sol = solve_vectors(pdf["point_id"], axes, pdf["weight"], k, z, alpha)
        out = _trial_rows(int(pdf["grp"].iloc[0]), sol)
        cols = [f.split(" ")[0] for f in TRIAL_SCHEMA.split(", ")]
        return pd.DataFrame(out, columns=cols)

    return slim.groupBy("grp").applyInPandas(run, TRIAL_SCHEMA)


def solve_coreset(coreset: DataFrame, k: int, z: int, alpha: float = 2.0) -> Solution:
    """Round 2 on a coreset table (shard, pick_rank, point_id, x, y, weight).

    Rows are taken in (shard, pick_rank) order. A union small enough for one
    task is solved there; a larger one runs on the distributed solver with
    the same order key.
    """
    size = coreset.count()
    if size <= MAX_LOCAL_POINTS:
        rows = solve_groups_in_tasks(coreset, None, ["shard", "pick_rank"], k, z, alpha).collect()
        return solution_from_rows(rows)
    if coreset.where(F.size(place_of(coreset)) != 2).limit(1).count():
        raise ValueError(f"{size} coreset points in other than two dimensions; at most {MAX_LOCAL_POINTS} can be solved, so use fewer shards")
    width = int(coreset.agg(F.max("pick_rank")).collect()[0][0]) + 1
    keyed = coreset.withColumn("_order", F.col("shard").cast("bigint") * F.lit(width) + F.col("pick_rank"))
    sol = solve_distributed(keyed, k, z, alpha, key="_order", weight="weight", trace=False)
    lookup = {
        int(r["_order"]): int(r["point_id"])
        for r in keyed.where(F.col("_order").isin([c[0] for t in sol.trials for c in t.centers]))
        .select("_order", "point_id").collect()
    }
    for t in sol.trials:
        t.centers = [(lookup[c[0]], c[1], c[2]) for c in t.centers]
    sol.centers = sol.trials[-1].centers
    return sol


ship_by_value(__name__)
