"""Distances between points of any dimension, on whole Arrow batches with NumPy.

Squares are added coordinate by coordinate from left to right, so the results
equal those of the column expressions in ``geometry`` bit for bit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.functions.geometry import is_finite


def matrix(points: pa.Array) -> np.ndarray:
    """An array column as one row per coordinate; all points must have the same dimension."""
    if not len(points):
        return np.zeros((0, 0))
    flat = points.flatten().to_numpy(zero_copy_only=False)
    if len(flat) % len(points) or (np.diff(points.offsets.to_numpy()) != len(flat) // len(points)).any():
        raise ValueError("points have different dimensions")
    return np.ascontiguousarray(flat.reshape(len(points), -1).T)


def distances(axes: np.ndarray, place: Sequence[float] | np.ndarray) -> np.ndarray:
    """From each point (a column of ``axes``) to one place; or pairwise, if both broadcast."""
    total = None
    for axis, at in zip(axes, place, strict=True):
        step = axis - at
        total = step * step if total is None else total + step * step
    return np.sqrt(total)


def is_vector(features: Column) -> Column:
    """A non-empty array of finite numbers."""
    return F.coalesce((F.size(features) > 0) & F.forall(features, lambda v: F.coalesce(is_finite(v), F.lit(False))), F.lit(False))


def nearest_place(features: Column, places: Sequence[Sequence[float]]) -> Column:
    """Struct ``(rank, distance)`` of the nearest of ``places``, ties to the earlier one."""
    table = np.array(places, dtype=float)

    @F.arrow_udf("struct<rank: int, distance: double>")
    def nearest(points: pa.Array) -> pa.Array:
        axes = matrix(points)
        best, rank = np.full(len(points), np.inf), np.zeros(len(points), np.int32)
        for i, place in enumerate(table) if len(points) else ():
            d = distances(axes, place)
            closer = d < best
            best[closer], rank[closer] = d[closer], i
        return pa.StructArray.from_arrays([pa.array(rank), pa.array(best)], ["rank", "distance"])

    return nearest(features)


ship_by_value(__name__)
