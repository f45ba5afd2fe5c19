"""Radii that no choice of k centers can serve, found without choosing any.

A center covers points within its cover radius, so it never reaches two groups
of points that lie more than twice that radius apart. If a table has k + j
groups that are all so far apart, k centers leave j of them uncovered. When
the lightest j outweigh the allowance, the radius fails whatever the centers are.

The groups are regions: parts of the blocks that ``balls`` packs, cut where
they are widest, so that crowded places and stray points both get narrow ones.
Their number is bounded, however many points there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from orrery.functions import ship_by_value
from orrery.functions.vectors import distances
from orrery.operators.balls import MARGIN, box_distances, unpacked

# Regions of a table, and of a block at most. A table of more blocks than that has one for each.
REGIONS = 20_000
BLOCK_REGIONS = 1024


def _regions(x: np.ndarray, y: np.ndarray, w: np.ndarray, count: int) -> np.ndarray:
    """At most ``count`` parts of a block: the middle, how far a point is from it, and the weight."""

    def part(start: int, end: int) -> tuple:
        own = x[start:end], y[start:end]
        box = own[0].min(), own[0].max(), own[1].min(), own[1].max()
        middle = box[0] / 2 + box[1] / 2, box[2] / 2 + box[3] / 2
        return -float(box_distances(*middle, *box)[1]) * (1 + MARGIN), start, end, *middle

    parts = [part(0, len(x))]
    while len(parts) < count and parts[0][0] < 0:
        _, start, end, *_ = heapq.heappop(parts)
        # A single point's reach can come out above zero, by rounding.
        if end - start == 1:
            heapq.heappush(parts, (0.0, start, end, x[start], y[start]))
            continue
        heapq.heappush(parts, part(start, (start + end) // 2))
        heapq.heappush(parts, part((start + end) // 2, end))
    return np.array([(at_x, at_y, -reach, w[start:end].sum()) for reach, start, end, at_x, at_y in parts])


def regions_of(blocks: DataFrame, number: int) -> np.ndarray:
    """The regions of a packed table of ``number`` blocks, a row each: x, y, reach and weight. Weightless points are left out."""
    count = min(max(REGIONS // number, 1), BLOCK_REGIONS)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            found = [_regions(x[w > 0], y[w > 0], w[w > 0], count).tobytes() for x, y, w in unpacked(f) if (w > 0).any()]
            yield pd.DataFrame({"regions": found})

    rows = blocks.select("x", "y", "w").mapInPandas(run, "regions binary").collect()
    return np.concatenate([np.zeros((0, 4)), *(np.frombuffer(r[0]).reshape(-1, 4) for r in rows)])


def _far_apart(regions: np.ndarray, gap: float, count: int, first: int) -> np.ndarray:
    """Up to ``count`` regions with more than ``gap`` between any two, each as close to the earlier ones as that allows."""
    x, y, reach, _ = regions.T
    between = np.full(len(regions), np.inf)
    taken = [first]
    while len(taken) < count:
        i = taken[-1]
        between = np.minimum(between, distances((x, y), (x[i], y[i])) * (1 - MARGIN) - reach - reach[i])
        free = np.flatnonzero(between > gap)
        if not len(free):
            break
        taken.append(free[between[free].argmin()])
    return np.array(taken)


def least_uncovered(regions: np.ndarray, cover: float, k: int, z: int) -> int:
    """A weight above ``z`` that any k centers leave uncovered, or 0 if none was found."""
    spare = 1
    while True:
        heavy = regions[regions[:, 3] >= z // spare + 1]
        if len(heavy) >= k + spare:
            for first in {int(heavy[:, axis].argmin()) for axis in range(3)}:
                taken = _far_apart(heavy, 2 * cover * (1 + MARGIN), k + spare, first)
                if len(taken) == k + spare:
                    return int(np.sort(heavy[taken, 3])[:spare].sum())
        if spare > z:
            return 0
        spare = min(2 * spare, z + 1)


ship_by_value(__name__)
