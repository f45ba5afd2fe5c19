"""Links between embeddings of high cosine similarity, found tile by tile.

Vectors are scaled to length 1 and turned onto the principal axes of the whole
table, most important axis first. Turning changes no cosine, but gathers most
of a product in its first terms. Similar vectors lie close on every axis, so a
grid over the first few axes tells which tiles must be compared at all. Inside
a pair of tiles, products are summed over the leading dimensions first. What
the rest can add is at most the product of the remaining lengths; pairs that
cannot reach the threshold with it are dropped before the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.components import components
from orrery.llm.tables import written

#: Vectors per tile.
TILE = 4096
#: Vectors of either side multiplied at once inside a pair of tiles.
BLOCK = 1024
#: Axes of the grid.
GRID_AXES = 3
#: Products are summed in steps of so many dimensions.
STEP = 16
#: From this share of undecided pairs on, a step multiplies whole blocks instead of single pairs.
DENSE = 0.05


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Lists as rows of length 1, shorter ones with zeros behind."""
    x = np.zeros((len(vectors), dimensions))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    x[np.arange(dimensions) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Axes as columns, from products summed over all vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, dimensions))
        for batch in batches:
            x = _matrix(batch.column(0), dimensions)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(range(dimensions)), pa.array(list(total))], ["axis", "sums"])

    summed = (
        vectors.select("vector").mapInArrow(products, "axis long, sums array<double>")
        .select("axis", F.posexplode("sums").alias("other", "value"))
        .groupBy("axis", "other").agg(F.sum("value").alias("value"))
    )
    table = np.zeros((dimensions, dimensions))
    for r in summed.collect():
        table[r["axis"], r["other"]] = r["value"]
    return np.linalg.eigh((table + table.T) / 2)[1][:, ::-1]


def similar_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs with a product of at least ``threshold``; rows have length 1 and lead with their largest parts."""
    d = x.shape[1]

    def rest(m: np.ndarray) -> np.ndarray:
        squares = np.cumsum((m * m)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.column_stack([squares, np.zeros(len(m))]))

    rest_x, rest_y = rest(x), rest(y)
    slack = threshold - 1e-12
    at = min(STEP, d)
    dense = x[:, :at] @ y[:, :at].T
    i, j = np.nonzero(dense + np.outer(rest_x[:, at], rest_y[:, at]) >= slack)
    while at < d and len(i) > DENSE * dense.size:
        end = min(at + STEP, d)
        dense += x[:, at:end] @ y[:, at:end].T
        at = end
        i, j = np.nonzero(dense + np.outer(rest_x[:, at], rest_y[:, at]) >= slack)
    sums = dense[i, j]
    while at < d and len(i):
        end = min(at + STEP, d)
        sums = sums + np.einsum("ij,ij->i", x[i, at:end], y[j, at:end])
        at = end
        open_pairs = sums + rest_x[i, at] * rest_y[j, at] >= slack
        i, j, sums = i[open_pairs], j[open_pairs], sums[open_pairs]
    # Near the threshold, the order of summation must not decide.
    close = np.abs(sums - threshold) < 1e-9
    sums[close] = np.einsum("ij,ij->i", x[i[close]], y[j[close]])
    return i[sums >= threshold], j[sums >= threshold]


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the links reach."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_embeddings(
    vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``(id, n_links, component)``, one row per row of ``vectors``.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``, which must be above 0; ``component`` is the smallest id that
    links reach. A vector that is null, empty or zero, or that holds a null or
    a non-finite number, links with nothing. Shorter vectors count as having
    zeros behind. Equal vectors are compared once and counted as often as they
    occur. Every row counts as a vector of its own, also when ids repeat or are
    null. Other columns are ignored; an empty table gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    value = F.col(vector_column).cast("array<double>")
    usable = F.exists(value, lambda v: v != 0) & ~F.exists(
        value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    )
    rows = written(
        vectors.select(F.col(id_column).alias("id"), F.when(usable, value).alias("vector")).withColumn(
            "key", F.xxhash64("vector")
        ),
        "vectors",
    )
    distinct = written(
        rows.where("vector is not null").groupBy("key", "vector").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
        .withColumn("row", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    dimensions = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = _principal_axes(distinct, dimensions)
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    @F.arrow_udf("array<int>")
    def cell(batch: pa.Array) -> pa.Array:
        leading = _matrix(batch, dimensions) @ axes[:, :GRID_AXES]
        return pa.array(list(np.floor(leading / width).astype(np.int32)), pa.list_(pa.int32()))

    placed = written(distinct.select("row", "copies", "vector", cell("vector").alias("cell")), "placed-vectors")
    slots = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("slots"))
    tiles = written(
        placed.join(slots, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("row"), F.col("slots")).alias("slot"))
        .agg(F.collect_list(F.struct("row", "copies", "vector")).alias("own"))
        .withColumn("tile", F.monotonically_increasing_id()),
        "tiles",
    )
    moves = product((-1, 0, 1), repeat=min(GRID_AXES, dimensions))
    around = F.array(*[F.array(*[F.col("cell")[axis] + step for axis, step in enumerate(m)]) for m in moves])
    pairs = (
        tiles.select(F.col("tile").alias("a"), F.explode(around).alias("cell"))
        .join(tiles.select(F.col("tile").alias("b"), "cell"), "cell")
        .where("a <= b")
        .select("a", "b")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                same = batch.column(0)[k] == batch.column(1)[k]
                sides = [batch.column(c).slice(k, 1).flatten() for c in ((2,) if same else (2, 3))]
                ids = np.concatenate([s.field("row").to_numpy() for s in sides])
                copies = np.concatenate([s.field("copies").to_numpy() for s in sides])
                x = np.concatenate([_matrix(s.field("vector"), dimensions) for s in sides]) @ axes
                n, split = len(x), 0 if same else len(sides[0])
                links, root = np.zeros(n, dtype=np.int64), np.arange(n)
                for i0 in range(0, n if same else split, BLOCK):
                    i1 = min(i0 + BLOCK, n if same else split)
                    for j0 in range(i0 if same else split, n, BLOCK):
                        i, j = similar_pairs(x[i0:i1], x[j0 : j0 + BLOCK], threshold)
                        i, j = i + i0, j + j0
                        if same and i0 == j0:
                            i, j = i[i < j], j[i < j]
                        links += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
                        known = np.arange(n)
                        root = _smallest_reachable(n, np.concatenate([i, known]), np.concatenate([j, root]))
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])], ["row", "links", "near"]
                )

    sides = pairs.join(tiles.select(F.col("tile").alias("a"), F.col("own").alias("x")), "a").join(
        tiles.select(F.col("tile").alias("b"), F.col("own").alias("y")), "b"
    )
    found = written(
        sides.select("a", "b", "x", F.when(F.col("a") != F.col("b"), F.col("y")).alias("y")).mapInArrow(
            compare, "row long, links long, near long"
        ),
        "tile-links",
    )
    joined = components(found.select(F.col("row").alias("a"), F.col("near").alias("b")))
    counted = found.groupBy("row").agg(F.sum("links").alias("links"))
    labelled = written(
        distinct.join(counted, "row", "left").join(joined, F.col("row") == F.col("node"), "left").select(
            "key", "vector", "first",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "row").alias("root"),
        ),
        "labelled-vectors",
    )
    names = labelled.groupBy("root").agg(F.min("first").alias("component"))
    named = labelled.join(names, "root").select("key", "vector", "n_links", "component")
    return rows.join(named, ["key", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )


ship_by_value(__name__)
