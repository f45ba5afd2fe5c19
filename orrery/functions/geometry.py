"""Column expressions for 2-D points.

Distances are plain Euclidean, computed as ``sqrt(dx*dx + dy*dy)`` with the
squares added left to right in double precision. NumPy and DuckDB evaluate
the same IEEE operations in the same order, so all three agree bit for bit;
that matters because the clustering algorithms break ties on ``<=`` and on
arg-max comparisons.

Small center sets (depots, solved centers) are inlined as literals, so the
nearest-center search stays inside whole-stage codegen and the points are
never shuffled or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many centers one expression per center gets too large for
# generated code; the centers then go into one array that is searched per row.
MAX_INLINE_CENTERS = 256


def coordinate(features: str | Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array column, null when absent."""
    col = F.col(features) if isinstance(features, str) else features
    return F.get(col, index)


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def is_valid_point(features: str | Column) -> Column:
    """A non-null array of exactly two finite doubles."""
    col = F.col(features) if isinstance(features, str) else features
    return (
        col.isNotNull()
        & (F.size(col) == 2)
        & is_finite(coordinate(col, 0))
        & is_finite(coordinate(col, 1))
    )


def distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance between (ax, ay) and (bx, by), squares summed left to right."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def distance_to(x: Column, y: Column, cx: float, cy: float) -> Column:
    """Distance from a point column pair to a literal location."""
    return distance(x, y, F.lit(float(cx)), F.lit(float(cy)))


def euclidean_distance(a: str | Column, b: str | Column) -> Column:
    """Distance between two equal-length double arrays of any dimension.

    Squared differences are folded left to right, matching a scalar loop.
    """
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    squares = F.zip_with(a, b, lambda u, v: (u - v) * (u - v))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda acc, s: acc + s))


def nearest_center(
    x: Column, y: Column, centers: Sequence[tuple[int, float, float]]
) -> Column:
    """Struct ``(distance, id)`` of the nearest of ``centers``.

    ``centers`` holds ``(id, cx, cy)`` tuples. Equal distances go to the
    smaller id, because structs compare field by field. Returns null when
    ``centers`` is empty.
    """
    if not centers:
        return F.lit(None).cast("struct<distance:double,id:bigint>")
    if len(centers) > MAX_INLINE_CENTERS:
        ids, xs, ys = zip(*centers)
        table = F.arrays_zip(
            F.lit([int(i) for i in ids]).cast("array<bigint>").alias("id"),
            F.lit([float(c) for c in xs]).alias("cx"),
            F.lit([float(c) for c in ys]).alias("cy"),
        )
        return F.array_min(
            F.transform(table, lambda c: F.struct(distance(x, y, c["cx"], c["cy"]).alias("distance"), c["id"].alias("id")))
        )
    candidates = [
        F.struct(distance_to(x, y, cx, cy).alias("distance"), F.lit(int(cid)).cast("bigint").alias("id"))
        for cid, cx, cy in centers
    ]
    if len(candidates) == 1:
        return candidates[0]
    return F.least(*candidates)


def nearest_distance(
    x: Column, y: Column, centers: Sequence[tuple[float, float]]
) -> Column:
    """Distance to the nearest of ``centers`` (``(cx, cy)`` tuples)."""
    if not centers:
        return F.lit(None).cast("double")
    ds = [distance_to(x, y, cx, cy) for cx, cy in centers]
    return ds[0] if len(ds) == 1 else F.least(*ds)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(86_400_000_000.0)).cast("int")
    return F.date_from_unix_date(days)
