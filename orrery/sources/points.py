"""Point sets: validation, coordinates and small center tables.

A point is valid when its ``features`` column is a non-null array of exactly
two finite doubles. Valid points get ``x`` and ``y`` columns so that the
distance expressions read plain doubles instead of array elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions.geometry import coordinate, is_valid_point
from orrery.functions.vectors import is_vector

# Largest center table that is brought to the Spark driver.
MAX_CENTERS = 100_000


def with_xy(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("x", coordinate(features, 0)).withColumn("y", coordinate(features, 1))


def valid_points(df: DataFrame, features: str = "features") -> DataFrame:
    """Rows with a usable 2-D location, plus ``x`` and ``y``."""
    return with_xy(df.where(is_valid_point(features)), features)


def alike_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    """Rows with a vector of finite numbers, of those the ones of the commonest length (ties: the shorter)."""
    usable = df.where(is_vector(F.col(features)))
    lengths = usable.groupBy(F.size(features).alias("length")).count()
    common = lengths.orderBy(F.col("count").desc(), "length").first()
    return usable.where(F.size(features) == (common["length"] if common else 0))


def valid_sites(df: DataFrame, features: str = "features", weight: str = "weight") -> DataFrame:
    """Weighted sites with a usable location and a non-null weight (0 allowed)."""
    return valid_points(df.where(F.col(weight).isNotNull()), features)


def collect_centers(
    centers: DataFrame, id_col: str, features: str = "features", limit: int = MAX_CENTERS
) -> list[tuple[int, float, float]]:
    """Bring a small center table to the driver as ``(id, x, y)`` tuples, sorted by id.

    Only tables of at most ``limit`` rows are accepted, which is checked
    before anything is collected; invalid locations are dropped.
    """
    pts = valid_points(centers.select(id_col, features), features)
    n = pts.count()
    if n > limit:
        raise ValueError(f"center table has {n} rows, more than the limit of {limit}")
    rows = pts.select(id_col, "x", "y").orderBy(id_col).collect()
    return [(int(r[0]), float(r[1]), float(r[2])) for r in rows]
