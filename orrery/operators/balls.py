"""The heaviest ball around any point of a large table, for many radii at once.

Points that lie close together are packed into blocks of up to ``BLOCK``
points. A block is halved again and again into smaller cells, down to single
points. No ball around a point of a cell weighs more than the ball around the
cell's middle that is wider by half the cell's diagonal. So the search weighs
those wider balls, splits only the cells that may still hold the heaviest ball,
and ends at single points, whose balls are weighed exactly.

A new center only takes weight away. So bounds found for earlier centers still
hold, and a search goes on from the cells it has: it weighs again only those
that the new center reaches and that may still hold the heaviest ball.

Each worker weighs all balls of a step against its own blocks: a block or a
leaf (``LEAF`` points) wholly inside or outside a ball counts as a whole, and
distances are measured only to points of leaves that the ball's edge crosses.
The Spark driver keeps one row per block and a bounded number of cells.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.functions.vectors import distances

BLOCK = 4096
# Each step splits a cell into this many.
SPLIT = 16
LEAF = 32
# Relative margin that keeps rounding from ever making a bound too tight.
MARGIN = 1e-9
# Cells of a step whose earliest points' balls are weighed, to have a good ball early.
TRIED = 512
# Most cells that a search keeps from one center to the next; more are put together to their blocks again.
KEPT = 200_000
# How many of the likely next centers a step already looks for, and the most cells it splits for each of them.
AHEAD = 4
AHEAD_CELLS = 500

# The arrays of a block are stored as bytes, which reach the workers without a conversion of every number.
BLOCK_SCHEMA = "block bigint, key binary, x binary, y binary, w binary"
BLOCK_TYPES = {"key": np.int64, "x": np.float64, "y": np.float64, "w": np.int64}
# A cell's ``node`` is 1 for a whole block, and the parts of node i are SPLIT * i, SPLIT * i + 1, ...
# ``bound`` is the most that a ball around one of its points weighs, and ``centers`` how many centers that takes into account.
CELL = np.dtype([
    ("block", np.int64), ("node", np.int64), ("x", float), ("y", float), ("reach", float),
    ("key", np.int64), ("kx", float), ("ky", float), ("bound", np.int64), ("centers", np.int64),
])


@dataclass
class Search:
    """The state of one radius: its ball and cover radius, and the centers chosen so far."""

    ball: float
    cover: float
    centers: list[tuple[int, float, float]] = field(default_factory=list)


def _spread_bits(v: np.ndarray) -> np.ndarray:
    """The low 31 bits of each number, with a zero bit between neighbours."""
    v = v.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v | (v << np.uint64(shift))) & np.uint64(mask)
    return v


def blocks_of(points: DataFrame, box: tuple[float, float, float, float], partitions: int) -> DataFrame:
    """Pack ``key, x, y, w`` rows into blocks of neighbouring points, along a curve that visits the plane square by square."""
    x0, x1, y0, y1 = box

    @F.pandas_udf("bigint")
    def along_curve(x: pd.Series, y: pd.Series) -> pd.Series:
        def step(v, low, high):
            share = (v.to_numpy() / 2 - low / 2) / max(high / 2 - low / 2, 1e-300)
            return (np.clip(share, 0, 1) * (2**31 - 1)).astype(np.int64)

        return pd.Series(((_spread_bits(step(x, x0, x1)) << np.uint64(1)) | _spread_bits(step(y, y0, y1))).astype(np.int64))

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            whole = len(rest) // BLOCK * BLOCK
            if whole:
                yield packed(rest[:whole])
                rest = rest[whole:]
        if rest is not None and len(rest):
            yield packed(rest)

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        cuts = range(0, len(frame), BLOCK)
        arrays = {c: [frame[c].to_numpy(kind)[i:i + BLOCK] for i in cuts] for c, kind in BLOCK_TYPES.items()}
        # The earliest key names the block: keys are unique, so no two blocks share it.
        return pd.DataFrame({"block": [int(k.min()) for k in arrays["key"]]} | {c: [v.tobytes() for v in own] for c, own in arrays.items()})

    ordered = points.withColumn("_at", along_curve("x", "y")).repartitionByRange(partitions, "_at").sortWithinPartitions("_at")
    # Crowded places cost most, so neighbouring blocks go to different tasks.
    return ordered.select("key", "x", "y", "w").mapInPandas(pack, BLOCK_SCHEMA).repartition(partitions, "block")


def unpacked(frame: pd.DataFrame) -> Iterator[tuple]:
    """The columns of each block in a batch, bytes as arrays."""
    kinds = [BLOCK_TYPES.get(c) for c in frame.columns]
    for row in zip(*(frame[c] for c in frame.columns)):
        yield tuple(np.frombuffer(v, kind) if kind else v for v, kind in zip(row, kinds))


def box_distances(qx, qy, x0, x1, y0, y1) -> tuple[np.ndarray, np.ndarray]:
    """From places to the nearest and to the farthest spot of boxes."""
    left, right, low, high = x0 - qx, qx - x1, y0 - qy, qy - y1
    dx, dy = np.maximum(np.maximum(left, right), 0), np.maximum(np.maximum(low, high), 0)
    fx, fy = np.maximum(np.abs(left), np.abs(right)), np.maximum(np.abs(low), np.abs(high))
    return np.sqrt(dx * dx + dy * dy), np.sqrt(fx * fx + fy * fy)


def uncovered(x: np.ndarray, y: np.ndarray, search: Search) -> np.ndarray | None:
    """Which points no center covers yet; None if the block is covered as a whole."""
    free = np.ones(len(x), bool)
    if not search.centers:
        return free
    cx, cy = np.array([c[1:] for c in search.centers]).T
    near, far = box_distances(cx, cy, x.min(), x.max(), y.min(), y.max())
    if (far <= search.cover * (1 - MARGIN)).any():
        return None
    for i in np.flatnonzero(near <= search.cover * (1 + MARGIN)):
        free &= distances((x, y), (cx[i], cy[i])) > search.cover
    return free


def weigh(x, y, w, qx, qy, qr, boxes_at_once: int, pairs_at_once: int) -> np.ndarray:
    """The weight of the points within ``qr`` of each place, exactly."""
    found = np.zeros(len(qx), np.int64)
    x0, x1, y0, y1 = x.min(), x.max(), y.min(), y.max()
    wide = qr * (1 + MARGIN)
    close = np.flatnonzero((qx - wide <= x1) & (qx + wide >= x0))
    near, far = box_distances(qx[close], qy[close], x0, x1, y0, y1)
    inside = far <= qr[close] * (1 - MARGIN)
    found[close[inside]] = w.sum()
    crossed = close[~inside & (near <= wide[close])]
    if not len(crossed):
        return found
    # The last leaf is filled up with weightless copies of the last point.
    fill = -len(x) % LEAF
    lx, ly = (np.concatenate([v, np.full(fill, v[-1])]).reshape(-1, LEAF) for v in (x, y))
    lw = np.concatenate([w, np.zeros(fill, w.dtype)]).reshape(-1, LEAF)
    box = lx.min(axis=1), lx.max(axis=1), ly.min(axis=1), ly.max(axis=1)
    whole = lw.sum(axis=1)
    step = max(boxes_at_once // len(lx), 1)
    for i in range(0, len(crossed), step):
        q = crossed[i:i + step]
        r = qr[q, None]
        near, far = box_distances(qx[q, None], qy[q, None], *box)
        inside = far <= r * (1 - MARGIN)
        found[q] += np.where(inside, whole, 0).sum(axis=1)
        at, leaf = np.nonzero(~inside & (near <= r * (1 + MARGIN)))
        few = max(pairs_at_once // LEAF, 1)
        for j in range(0, len(at), few):
            a, b = q[at[j:j + few]], leaf[j:j + few]
            hit = distances((lx[b], ly[b]), (qx[a, None], qy[a, None])) <= qr[a, None]
            np.add.at(found, a, np.where(hit, lw[b], 0).sum(axis=1))
    return found


def _cells(block: int, key: np.ndarray, x: np.ndarray, y: np.ndarray, size: int, parts: np.ndarray) -> np.ndarray:
    """The given parts of a block, each ``size`` points long, with their middle, reach and earliest point."""
    cells = np.zeros(len(parts), CELL)
    starts = np.arange(0, len(x), size)
    (low_x, low_y), (high_x, high_y) = ([f.reduceat(v, starts)[parts] for v in (x, y)] for f in (np.minimum, np.maximum))
    keys = np.concatenate([key, np.full(-len(key) % size, np.iinfo(np.int64).max)]).reshape(-1, size)
    first = parts * size + keys[parts].argmin(axis=1)
    cells["block"], cells["node"] = block, BLOCK // size + parts
    cells["key"], cells["kx"], cells["ky"] = key[first], x[first], y[first]
    if size == 1:
        cells["x"], cells["y"] = x[parts], y[parts]
    else:
        cells["x"], cells["y"] = low_x / 2 + high_x / 2, low_y / 2 + high_y / 2
        cells["reach"] = box_distances(cells["x"], cells["y"], low_x, high_x, low_y, high_y)[1] * (1 + MARGIN)
    return cells


def _collected(cells: DataFrame) -> np.ndarray:
    return np.concatenate([np.zeros(0, CELL), *(np.frombuffer(row[0], CELL) for row in cells.collect())])


# A search gives cells to split and gets their parts; then it gives itself and balls to weigh, and gets
# the weight left uncovered and that in each ball; and so on by turns.
Steps = Generator[Any, Any, Any]


class HeaviestBalls:
    """Finds the next center of several searches over one packed table."""

    def __init__(self, points: DataFrame, box, partitions: int, cells_at_once: int, boxes_at_once: int, pairs_at_once: int):
        self.blocks = blocks_of(points, box, partitions).persist(StorageLevel.MEMORY_AND_DISK)
        self.cells_at_once = max(cells_at_once, SPLIT)
        self.chunks = boxes_at_once, pairs_at_once

        def tops(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                yield pd.DataFrame({"cells": [_cells(*own, BLOCK, np.zeros(1, np.int64)).tobytes() for own in unpacked(f)]})

        self.top = np.sort(_collected(self.blocks.select("block", "key", "x", "y").mapInPandas(tops, "cells binary")), order="block")
        self.top["bound"], self.top["centers"] = np.iinfo(np.int64).max, -1

    def release(self) -> None:
        self.blocks.unpersist()

    def _weigh(self, searches: list[Search], asked: list[np.ndarray]) -> list[tuple[int, np.ndarray]]:
        """For each search, the uncovered weight, and that in each ball asked for (rows of x, y and radius)."""
        chunks = self.chunks

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            left = np.zeros(len(searches), np.int64)
            total = [np.zeros(len(q), np.int64) for q in asked]
            for f in frames:
                for x, y, w in unpacked(f):
                    for i, (search, q) in enumerate(zip(searches, asked)):
                        free = uncovered(x, y, search)
                        if free is None:
                            continue
                        free = free & (w > 0)
                        if free.any():
                            left[i] += w[free].sum()
                            total[i] += weigh(x[free], y[free], w[free], q[:, 0], q[:, 1], q[:, 2], *chunks)
            sums = np.concatenate([left, *total])
            hit = np.flatnonzero(sums)
            yield pd.DataFrame({"ball": hit, "w": sums[hit]})

        rows = self.blocks.select("x", "y", "w").mapInPandas(run, "ball bigint, w bigint").groupBy("ball").agg(F.sum("w").alias("w")).toArrow()
        sums = np.zeros(len(searches) + sum(len(q) for q in asked), np.int64)
        sums[rows["ball"].to_numpy()] = rows["w"].to_numpy()
        left, *found = np.split(sums, np.cumsum([len(searches), *(len(q) for q in asked)])[:-1])
        return list(zip(left.tolist(), found))

    def _named(self, cells: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """A number for each node of the cells' blocks."""
        return np.searchsorted(self.top["block"], cells["block"]) * 2 * BLOCK + nodes

    def _split(self, asked: list[np.ndarray]) -> list[np.ndarray]:
        """The parts of the cells that each search asked for, with the bounds of those cells."""
        names = [self._named(cells, cells["node"]) for cells in asked]
        once = np.concatenate(asked)[np.unique(np.concatenate(names), return_index=True)[1]]
        if not len(once):
            return asked
        cuts = np.flatnonzero(np.diff(once["block"])) + 1
        wanted = {int(own["block"][0]): own["node"] for own in np.split(once[["block", "node"]], cuts)}

        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                found = []
                for block, key, x, y in unpacked(f):
                    inner = (wanted[block][:, None] * SPLIT + np.arange(SPLIT)).ravel()
                    size = BLOCK
                    while size > 1:
                        size //= SPLIT
                        parts = inner[(inner >= BLOCK // size) & (inner < 2 * BLOCK // size)] - BLOCK // size
                        found.append(_cells(block, key, x, y, size, parts[parts * size < len(x)]).tobytes())
                yield pd.DataFrame({"cells": [b"".join(found)]})

        near = self.blocks.where(f"block IN ({', '.join(map(str, wanted))})").select("block", "key", "x", "y")
        parts = _collected(near.mapInPandas(run, "cells binary"))
        above, found = self._named(parts, parts["node"] // SPLIT), []
        for cells, own in zip(asked, names):
            order = np.argsort(own)
            at = order[np.minimum(np.searchsorted(own, above, sorter=order), len(own) - 1)] if len(own) else np.zeros(0, int)
            mine = own[at] == above if len(own) else np.zeros(len(parts), bool)
            found.append(parts[mine])
            found[-1]["bound"] = cells["bound"][at[mine]] if len(own) else 0
        return found

    def run(self, searches: list[Steps]) -> list:
        """Take all searches to their end, each step of all of them in the same jobs; gives what they return."""
        results = [None] * len(searches)
        going = {}
        for i, steps in enumerate(searches):
            going[i] = next(steps)
        while going:
            asked = {i: searches[i].send(parts) for i, parts in zip(going, self._split(list(going.values())))}
            going = {}
            for i, found in zip(asked, self._weigh(*map(list, zip(*asked.values())))):
                try:
                    going[i] = searches[i].send(found)
                except StopIteration as end:
                    results[i] = end.value
        return results

    def next_centers(self, searches: list[Search], known: list[dict], k: int) -> list[tuple[int, tuple[int, int, float, float] | None]]:
        """``next_center`` of each search."""
        return self.run([self.next_center(s, own, k) for s, own in zip(searches, known)])

    def next_center(self, s: Search, known: dict, k: int) -> Steps:
        """The weight left uncovered, and the heaviest ball as (weight, key, x, y), ties to the earliest key.

        A search with ``k`` centers or nothing left uncovered gets None.
        ``known`` keeps cells and balls between the calls for one search.
        """
        now, left, best = len(s.centers), None, None
        if now == k:
            yield self.top[:0]
            return (yield s, np.zeros((0, 3)))[0], None
        cells, tried = known.get("cells", self.top.copy()), known.get("tried", self.top[:0])
        for kept in (cells, tried):
            for i in range(known.get("centers", 0), now):
                kept["centers"][_unreached(kept, s, s.centers[i][1:]) & (kept["centers"] == i)] = i + 1
                # All balls around the points of these cells lie within what the center covers.
                within = distances((kept["x"], kept["y"]), s.centers[i][1:]) + s.ball + kept["reach"] <= s.cover * (1 - MARGIN)
                kept["bound"][within] = 0
        cells, tried = cells[cells["bound"] > 0], tried[tried["bound"] > 0]
        best = _better(best, tried[tried["centers"] == now])
        while True:
            sure = cells["centers"] == now
            exact = sure & (cells["reach"] == 0) & (cells["node"] >= BLOCK)
            best = _better(best, cells[exact])
            rest = np.flatnonzero(~exact & _promising(cells, best))
            if left is not None and not (left and len(rest)):
                break
            taken = _likeliest(cells, rest, self.cells_at_once)
            if now + 1 < k:
                taken = np.union1d(taken, self._ahead(s, cells, tried[tried["centers"] == now], exact, best, k - now - 1))
            parts = yield cells[taken[sure[taken]]]
            again = cells[taken[~sure[taken]]]
            new = np.concatenate([again, parts])
            new = new[np.lexsort((new["key"], -new["bound"]))]
            own = new[:TRIED].copy()
            left, sums = yield s, np.concatenate([_wide(new, s), _own(own, s)])
            new["bound"], own["bound"] = np.split(sums, [len(new)])
            new["centers"] = own["centers"] = now
            own["x"], own["y"], own["reach"] = own["kx"], own["ky"], 0
            best = _better(best, own)
            tried = np.concatenate([tried, own])
            cells = np.concatenate([np.delete(cells, taken), new[new["bound"] > 0]])
        known["cells"], known["tried"], known["centers"] = self._fewer(cells), tried[np.argsort(-tried["bound"])[:8 * TRIED]], now
        return left, best if left else None

    def _ahead(self, s: Search, cells: np.ndarray, tried: np.ndarray, exact: np.ndarray, best: tuple | None, more: int) -> np.ndarray:
        """Cells that may hold the centers after the next one, if the best ball so far gives that one."""
        found = [np.zeros(0, int)]
        free = np.ones(len(cells), bool)
        for _ in range(min(AHEAD, more)):
            if best is None:
                break
            free &= _unreached(cells, s, best[2:])
            tried = tried[_unreached(tried, s, best[2:])]
            best = _better(_better(None, tried), cells[free & exact])
            found.append(_likeliest(cells, np.flatnonzero(free & ~exact & _promising(cells, best)), min(AHEAD_CELLS, self.cells_at_once)))
        return np.concatenate(found)

    def _fewer(self, cells: np.ndarray) -> np.ndarray:
        """At most ``KEPT`` cells besides whole blocks: blocks whose balls weigh least are put together again."""
        if len(cells) <= KEPT:
            return cells
        block = np.searchsorted(self.top["block"], cells["block"])
        most = np.zeros(len(self.top), np.int64)
        np.maximum.at(most, block, cells["bound"])
        order = np.argsort(-most)
        whole = order[np.cumsum(np.bincount(block, minlength=len(most))[order]) > KEPT]
        again = self.top[whole]
        again["bound"] = most[whole]
        return np.concatenate([cells[~np.isin(block, whole)], again[again["bound"] > 0]])


def _unreached(cells: np.ndarray, s: Search, center: tuple[float, float]) -> np.ndarray:
    """Which cells keep their bound when the center covers its surroundings."""
    return distances((cells["x"], cells["y"]), center) > (s.ball + s.cover + cells["reach"]) * (1 + MARGIN)


def _likeliest(cells: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Of some rows, the ``count`` cells with the heaviest bounds, ties to the earliest point."""
    return rows[np.lexsort((cells["key"][rows], -cells["bound"][rows]))[:count]]


def _wide(cells: np.ndarray, s: Search) -> np.ndarray:
    """Balls that hold every ball around a point of a cell."""
    reach = cells["reach"]
    return np.stack([cells["x"], cells["y"], np.where(reach > 0, (s.ball + reach) * (1 + MARGIN), s.ball)], axis=1)


def _own(cells: np.ndarray, s: Search) -> np.ndarray:
    """The balls around the cells' earliest points."""
    return np.stack([cells["kx"], cells["ky"], np.full(len(cells), s.ball)], axis=1)


def _better(best: tuple | None, points: np.ndarray) -> tuple | None:
    """The heaviest of the balls around single points, whose bounds are exact, and the best so far."""
    if not len(points):
        return best
    row = points[np.lexsort((points["key"], -points["bound"]))[0]]
    found = int(row["bound"]), int(row["key"]), float(row["kx"]), float(row["ky"])
    return found if best is None or (-found[0], found[1]) < (-best[0], best[1]) else best


def _promising(cells: np.ndarray, best: tuple | None) -> np.ndarray:
    """Which cells may hold a heavier ball than the best, or one as heavy around an earlier point."""
    if best is None:
        return np.ones(len(cells), bool)
    return (cells["bound"] > best[0]) | ((cells["bound"] == best[0]) & (cells["key"] < best[1]))


ship_by_value(__name__)
