"""Farthest-first traversal and the weighted coresets built from it.

Within a group (the whole table, a shard, a day), points are taken in
ascending order key. Pick 0 is the first point; each next pick is the point
farthest from its nearest earlier pick, ties to the smallest key, and the
traversal stops after ``count`` picks or when that distance is 0. A pick's
weight is the number (or summed weight) of the group's points whose nearest
pick it is, ties to the lower pick rank, so a pick counts itself.

Points have any dimension. They stay spread over the cluster, however large a
group is, and every point keeps its distance to the nearest pick so far. A
pass takes a bounded pool from each group: of every partition, the points
farthest from the picks, as many as the partition's share of the pool. All
others are no farther than the last one taken from their partition, so the
traversal goes on exactly among the pool for as long as its best point beats
the farthest of those. Then the points are measured against the new picks
alone, and the next pass begins. A group that fits into the pool takes one pass.

Only the picks reach the Spark driver: ``count`` points for each group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.functions import ship_by_value, shipped
from orrery.functions.vectors import distances, matrix

# Points that a pass takes from each group, over all partitions.
POOL = 65_536


@dataclass
class Pick:
    rank: int
    key: int
    place: tuple[float, ...]
    gap: float | None


def place_of(points: DataFrame) -> Column:
    """A point's coordinates as an array: ``features`` if the table has it, else ``x`` and ``y``."""
    return F.col("features") if "features" in points.columns else F.array("x", "y")


def _extended(pool: pd.DataFrame, room: int) -> tuple[list[tuple[int, np.ndarray, float]], bool]:
    """The next picks of one group, as far as the pool proves them, and whether there may be more."""
    keys, near = pool["_k"].to_numpy(), pool["_d"].to_numpy().copy()
    axes = np.ascontiguousarray(np.stack(pool["_at"].to_numpy()).T)
    # Nothing outside the pool is farther than this.
    beyond = pool["_beyond"].max()
    picks: list[tuple[int, np.ndarray, float]] = []
    while len(picks) < room:
        best = near.max()
        if picks and best <= beyond:
            return picks, True
        if best == 0:
            return picks, False
        tied = np.flatnonzero(near == best)
        i = tied[keys[tied].argmin()]
        picks.append((int(keys[i]), axes[:, i], float(best)))
        near = np.minimum(near, distances(axes, axes[:, i]))
    return picks, False


def _by_group(columns: list[pa.Array], rows: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """The rows of each combination of values in a batch."""
    codes = np.zeros(rows, np.int64)
    for column in columns:
        coded = column.dictionary_encode(null_encoding="encode")
        codes = np.unique(codes * len(coded.dictionary) + coded.indices.to_numpy(), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if rows else ():
        yield tuple(c[int(own[0])].as_py() for c in columns), own


def _measured(state: DataFrame, group: list[str], new: dict[tuple, list[Pick]]) -> DataFrame:
    """Every point's distance to its nearest pick, and that pick's rank, after the ``new`` picks of its group."""
    picks_of = shipped(state.sparkSession, {name: [(p.rank, p.place) for p in own] for name, own in new.items()})
    place, near, rank = (state.columns.index(c) for c in ("_at", "_d", "_rank"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = batch.column(near).to_numpy(zero_copy_only=False).copy()
            of = batch.column(rank).to_numpy(zero_copy_only=False).copy()
            axes = matrix(batch.column(place))
            for name, own in _by_group([batch.column(k) for k in range(len(group))], batch.num_rows):
                picks = picks_of().get(name, ())
                mine = axes[:, own] if picks else None
                for number, at in picks:
                    d = distances(mine, at)
                    closer = d < best[own]
                    best[own[closer]], of[own[closer]] = d[closer], number
            columns = batch.columns
            columns[near], columns[rank] = pa.array(best), pa.array(of)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return state.mapInArrow(measure, state.schema)


def _pool(state: DataFrame, group: list[str], share: int) -> DataFrame:
    """Of every partition and group, the ``share`` points farthest from the picks, ties to the smallest key.

    ``_beyond`` is the distance that no point left out exceeds, or minus infinity when none is left out.
    """
    names = [*group, "_k", "_at", "_d"]
    schema = T.StructType([state.schema[n] for n in names]).add("_beyond", "double")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, tuple[pa.RecordBatch, float]] = {}
        for batch in batches:
            rows = batch.select(names)
            far = rows.column("_d").to_numpy(zero_copy_only=False)
            for name, own in _by_group([rows.column(g) for g in group], rows.num_rows):
                kept, beyond = best.get(name, (None, -np.inf))
                if kept is not None and kept.num_rows == share:
                    # What lies nearer than all the points kept can't replace one of them.
                    near = far[own] < kept.column("_d")[-1].as_py()
                    beyond = max(beyond, far[own[near]].max(initial=-np.inf))
                    own = own[~near]
                if not len(own):
                    best[name] = kept, beyond
                    continue
                more = rows.take(pa.array(own))
                if kept is not None:
                    more = pa.Table.from_batches([kept, more]).combine_chunks().to_batches()[0]
                d = more.column("_d").to_numpy(zero_copy_only=False)
                order = np.lexsort((more.column("_k").to_numpy(), -d))
                if len(order) > share:
                    beyond = max(beyond, d[order[share]])
                best[name] = more.take(pa.array(order[:share])), beyond
        for kept, beyond in best.values():
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(np.full(kept.num_rows, beyond))], names=[*names, "_beyond"])

    return state.mapInArrow(take, schema)


def _traverse(
    points: DataFrame, group: list[str], count: int, key: str, weight: Column, pool: int
) -> tuple[dict[tuple, list[Pick]], DataFrame, DataFrame]:
    """The picks of every group, and its places measured against all of them; and the table to release at the end.

    Points at one place enter once, by their smallest key, so a pool full of
    copies can't hide what lies elsewhere.
    """
    state = (
        points.select(*group, place_of(points).alias("_at"), F.col(key).cast("bigint").alias("_k"), weight.cast("bigint").alias("_w"))
        .groupBy(*group, "_at")
        .agg(F.min("_k").alias("_k"), F.sum("_w").alias("_w"), F.count(F.lit(1)).alias("_n"))
        .withColumns({"_d": F.lit(float("inf")), "_rank": F.lit(-1)})
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    picks: dict[tuple, list[Pick]] = {}
    # Counting the partitions also fills the cache, which the first pass reads.
    share = max(1, pool // max(1, state.select(F.spark_partition_id()).distinct().count()))
    schema = T.StructType([points.schema[g] for g in group])
    schema = schema.add("_k", "long").add("_at", T.ArrayType(T.DoubleType())).add("gap", "double").add("more", "boolean")
    before = None
    while True:
        taken = {name: len(own) for name, own in picks.items()}

        def extend(name: tuple, own: pd.DataFrame) -> pd.DataFrame:
            known = tuple(None if pd.isna(v) else v for v in name)
            found, again = _extended(own, count - taken.get(known, 0))
            return pd.DataFrame([(*name, k, at, gap, again) for k, at, gap in found], columns=schema.names)

        rows = _pool(state, group, share).groupBy(*group).applyInPandas(extend, schema).collect()
        if before is not None:
            before.unpersist()
        new: dict[tuple, list[Pick]] = {}
        for row in rows:
            name = tuple(row[: len(group)])
            own = picks.setdefault(name, [])
            own.append(Pick(len(own), row["_k"], tuple(row["_at"]), row["gap"] if own else None))
            new.setdefault(name, []).append(own[-1])
        measured = _measured(state, group, new)
        if not any(row["more"] for row in rows):
            return picks, measured, state
        before, state = state, measured.persist(StorageLevel.MEMORY_AND_DISK)


def farthest_first(points: DataFrame, count: int, key: str = "point_id", pool: int = POOL) -> list[Pick]:
    """The picks of one point set: ``key``, and ``features`` or ``x`` and ``y``."""
    picks, _, kept = _traverse(points.withColumn("_all", F.lit(0)), ["_all"], count, key, F.lit(1), pool)
    kept.unpersist()
    return picks.get((0,), [])


def traverse_groups(
    points: DataFrame, group: Sequence[str], count: int, key: str = "point_id", weight: str | None = None, pool: int = POOL
) -> DataFrame:
    """Traversal with pick weights in every group.

    Returns one row per pick: the group columns, ``pick_rank``, ``point_id``
    (the key), ``features``, its first two coordinates as ``x`` and ``y``,
    ``gap``, ``weight``, and the group's ``points`` and ``radius`` (largest
    distance from a group point to its nearest pick).
    """
    group = list(group)
    picks, measured, kept = _traverse(points, group, count, key, F.lit(1) if weight is None else F.col(weight), pool)
    try:
        return _weighed(points, group, picks, measured)
    finally:
        kept.unpersist()


def traverse_to(
    points: DataFrame, group: Sequence[str], counts: Sequence[int], key: str = "point_id", weight: str | None = None, pool: int = POOL
) -> list[DataFrame]:
    """``traverse_groups`` for several counts, with one traversal: a shorter one has the first picks of the longest."""
    group = list(group)
    picks, _, kept = _traverse(points, group, max(counts), key, F.lit(1) if weight is None else F.col(weight), pool)
    unmeasured = kept.withColumns({"_d": F.lit(float("inf")), "_rank": F.lit(-1)})
    try:
        found = []
        for count in counts:
            first = {name: own[:count] for name, own in picks.items()}
            found.append(_weighed(points, group, first, _measured(unmeasured, group, first)))
        return found
    finally:
        kept.unpersist()


def _weighed(points: DataFrame, group: list[str], picks: dict[tuple, list[Pick]], measured: DataFrame) -> DataFrame:
    """The rows of ``traverse_groups``, from the picks and all places measured against them."""
    sums = measured.groupBy(*group, "_rank").agg(F.sum("_w").alias("w"), F.sum("_n").alias("n"), F.max("_d").alias("d")).collect()
    weights = {tuple(r[: len(group) + 1]): r["w"] for r in sums}
    sizes: dict[tuple, tuple[int, float]] = {}
    for r in sums:
        n, d = sizes.get(tuple(r[: len(group)]), (0, 0.0))
        sizes[tuple(r[: len(group)])] = n + r["n"], max(d, r["d"])
    rows = [
        (*name, p.rank, p.key, list(p.place), p.gap, weights.get((*name, p.rank), 0), *sizes[name])
        for name, own in picks.items()
        for p in own
    ]
    schema = T.StructType([points.schema[g] for g in group]).add("pick_rank", T.IntegerType()).add("point_id", "long")
    schema = schema.add("features", T.ArrayType(T.DoubleType())).add("gap", "double").add("weight", "long").add("points", "long").add("radius", "double")
    found = points.sparkSession.createDataFrame(rows, schema)
    return found.select(*group, "pick_rank", "point_id", "features", F.get("features", 0).alias("x"), F.get("features", 1).alias("y"), "gap", "weight", "points", "radius")


def group_reach(points: DataFrame, group: Sequence[str], picks: DataFrame) -> DataFrame:
    """The group columns and ``reach``: how far a point of the group is from the nearest of its picks, at most.

    ``picks`` has the group columns and ``features``, a few rows for each group.
    """
    group = list(group)
    known: dict[tuple, list[Pick]] = {}
    for row in picks.select(*group, "features").collect():
        own = known.setdefault(tuple(row[: len(group)]), [])
        own.append(Pick(len(own), 0, tuple(row["features"]), None))
    unmeasured = points.select(*group, place_of(points).alias("_at"), F.lit(float("inf")).alias("_d"), F.lit(-1).alias("_rank"))
    return _measured(unmeasured, group, known).groupBy(*group).agg(F.max("_d").alias("reach"))


ship_by_value(__name__)
