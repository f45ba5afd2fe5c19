"""Distances between a large point table and a small set of centers.

The centers (depots, or the k centers a solver returns) arrive as a short
Python list of ``(id, x, y)`` tuples whose size has been checked. Each
distance becomes a literal expression evaluated in the same codegen stage as
the scan, so assigning points to centers needs no join and no shuffle; the
only exchanges left are the tiny partial aggregates of the summaries.

For point-to-point neighbourhoods, where neither side is small, the range
join runs on a grid: both sides get integer cell coordinates, each row of one
side is repeated into the 3 x 3 block of neighbouring cells, and the join is
an equi-join on the cell followed by the exact distance test.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orrery.functions.geometry import distance, distance_to, nearest_center
from orrery.operators.ordering import with_rank

Centers = Sequence[tuple[int, float, float]]

# Relative slack added to grid cell sizes, so that rounding in x / size can
# never push two points within the radius more than one cell apart.
CELL_SLACK = 1e-9


def assign_nearest(points: DataFrame, centers: Centers, id_name: str = "center_id") -> DataFrame:
    """Add ``id_name`` and ``distance``: each point's nearest center, ties to the smaller id."""
    best = nearest_center(F.col("x"), F.col("y"), centers)
    return (
        points.withColumn("_best", best)
        .withColumn(id_name, F.col("_best.id"))
        .withColumn("distance", F.col("_best.distance"))
        .drop("_best")
    )


def all_center_distances(
    points: DataFrame, centers: Centers, point_id: str, id_name: str
) -> DataFrame:
    """One row per (point, center) with their distance, generated without a join."""
    pairs = F.array(
        *[
            F.struct(F.lit(cid).cast("bigint").alias("cid"), distance_to(F.col("x"), F.col("y"), cx, cy).alias("d"))
            for cid, cx, cy in centers
        ]
    )
    return points.select(point_id, F.explode(pairs).alias("_p")).select(
        point_id, F.col("_p.cid").alias(id_name), F.col("_p.d").alias("distance")
    )


def center_table(spark: SparkSession, centers: Centers, id_name: str) -> DataFrame:
    """The ids of a checked-small center list as a DataFrame."""
    schema = T.StructType([T.StructField(id_name, T.LongType(), False)])
    return spark.createDataFrame([(int(c[0]),) for c in centers], schema)


def center_counts(
    assigned: DataFrame, centers: Centers, id_name: str, count_name: str, weight: str | None = None
) -> DataFrame:
    """Points (or weight) nearest to each center; centers nobody is nearest to get 0."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = assigned.groupBy(id_name).agg(agg.cast("bigint").alias(count_name))
    ids = center_table(assigned.sparkSession, centers, id_name)
    return (
        counts.join(F.broadcast(ids), id_name, "right")
        .select(id_name, F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
    )


def farthest_ranked(
    assigned: DataFrame, count: int, point_id: str = "point_id", rank_name: str = "rank"
) -> DataFrame:
    """The ``count`` rows with the largest ``distance``, ties by ascending point id."""
    order = [F.col("distance").desc(), F.col(point_id).asc()]
    return with_rank(assigned.orderBy(*order).limit(count), order, rank_name)


def kth_largest(values: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest value (1-based), repeats counted; None if fewer rows.

    Runs as a per-task top-k and a merge of at most ``k`` rows per task.
    """
    row = values.select(column).orderBy(F.col(column).desc()).offset(k - 1).limit(1).collect()
    return None if not row else float(row[0][0])


def outlier_objective(assigned: DataFrame, z: int) -> tuple[int, float | None]:
    """``(n, objective)``: the (z+1)-th largest nearest-center distance, None when n <= z."""
    n = assigned.count()
    if n <= z:
        return n, None
    return n, kth_largest(assigned, "distance", z + 1)


def approx_outlier_objective(
    assigned: DataFrame, z: int, accuracy: int = 10_000
) -> tuple[int, float | None]:
    """Like ``outlier_objective`` with a rank error of at most about n / accuracy.

    Uses Spark's mergeable quantile sketch, so no task sorts the distances.
    """
    n = assigned.count()
    if n <= z:
        return n, None
    share = (n - z) / n
    row = assigned.agg(F.percentile_approx("distance", share, accuracy).alias("q")).collect()
    return n, float(row[0]["q"])


def ball_weights_around(
    sites: DataFrame, centers: Centers, radius: float, id_name: str, weight: str = "weight"
) -> DataFrame:
    """Weight and number of sites within ``radius`` (inclusive) of every center.

    One pass over the sites computes a conditional sum per center; a site may
    count for several centers.
    """
    aggs = []
    for cid, cx, cy in centers:
        inside = distance_to(F.col("x"), F.col("y"), cx, cy) <= F.lit(float(radius))
        aggs.append(F.sum(F.when(inside, F.col(weight)).otherwise(0)).cast("bigint").alias(f"w{cid}"))
        aggs.append(F.sum(F.when(inside, 1).otherwise(0)).cast("bigint").alias(f"n{cid}"))
    sums = sites.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(cid).cast("bigint").alias(id_name),
                F.coalesce(F.col(f"w{cid}"), F.lit(0)).cast("bigint").alias("ball_weight"),
                F.coalesce(F.col(f"n{cid}"), F.lit(0)).cast("bigint").alias("sites"),
            )
            for cid, _, _ in centers
        ]
    )
    return sums.select(F.explode(rows).alias("r")).select("r.*")


def coverage_curve(sites: DataFrame, centers: Centers, radii: Sequence[float], weight: str = "weight") -> DataFrame:
    """Sites and weight within each radius of their nearest center, and the weight share."""
    near = assign_nearest(sites, centers, "_cid")
    aggs = [F.sum(F.col(weight)).cast("bigint").alias("_total")]
    for i, r in enumerate(radii):
        inside = F.col("distance") <= F.lit(float(r))
        aggs.append(F.sum(F.when(inside, 1).otherwise(0)).cast("bigint").alias(f"s{i}"))
        aggs.append(F.sum(F.when(inside, F.col(weight)).otherwise(0)).cast("bigint").alias(f"w{i}"))
    sums = near.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(r)).alias("radius"),
                F.coalesce(F.col(f"s{i}"), F.lit(0)).cast("bigint").alias("covered_sites"),
                F.coalesce(F.col(f"w{i}"), F.lit(0)).cast("bigint").alias("covered_weight"),
                F.when(
                    F.coalesce(F.col("_total"), F.lit(0)) != 0,
                    F.coalesce(F.col(f"w{i}"), F.lit(0)) / F.col("_total"),
                ).alias("share"),
            )
            for i, r in enumerate(radii)
        ]
    )
    return sums.select(F.explode(rows).alias("r")).select("r.*")


def weighted_outlier_radius(
    assigned: DataFrame, z: int, weight: str = "weight"
) -> tuple[int, float, int]:
    """``(total_weight, radius, uncovered_weight)`` for weighted sites and fixed centers.

    ``radius`` is the smallest site distance d with at most ``z`` weight
    strictly beyond d (0 when the total weight is at most z). Weights are
    non-negative integers, so at most ``z`` positive-weight sites can lie
    beyond the answer: a top-(z+1) of positive-weight sites by distance
    holds the crossing point, and nothing larger is ever gathered.
    """
    tot_row = assigned.agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("t"),
        F.coalesce(F.sum(F.when(F.col("distance") > 0, F.col(weight))), F.lit(0)).cast("bigint").alias("beyond0"),
    ).collect()[0]
    total, beyond_zero = int(tot_row["t"]), int(tot_row["beyond0"])
    if total <= z:
        return total, 0.0, beyond_zero
    top = (
        assigned.where(F.col(weight) > 0)
        .select("distance", weight)
        .orderBy(F.col("distance").desc())
        .limit(z + 1)
        .collect()
    )
    # Walk distinct distances from the top; the first group that pushes the
    # running weight above z is the answer, and the weight before it is left out.
    running = 0
    i = 0
    while i < len(top):
        d = top[i]["distance"]
        group = 0
        while i < len(top) and top[i]["distance"] == d:
            group += int(top[i][weight])
            i += 1
        if running + group > z:
            return total, float(d), running
        running += group
    raise AssertionError("positive weight above z must cross within the top z+1 sites")


def distinct_locations(points: DataFrame, point_id: str = "point_id", weight: str | None = None) -> DataFrame:
    """One row per distinct location: smallest id there, its stored features, and the weight.

    ``x + 0.0`` turns -0.0 into 0.0 so both compare equal. Every aggregate
    is partial, so a location repeated a billion times costs one row per task.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    keyed = points.withColumn("_kx", F.col("x") + F.lit(0.0)).withColumn("_ky", F.col("y") + F.lit(0.0))
    return keyed.groupBy("_kx", "_ky").agg(
        F.min(point_id).alias(point_id),
        F.min_by("features", point_id).alias("features"),
        w.cast("bigint").alias("weight"),
        F.min_by("x", point_id).alias("x"),
        F.min_by("y", point_id).alias("y"),
    ).drop("_kx", "_ky")


def cell_of(value: str, size: float) -> F.Column:
    """Grid cell index of a coordinate for cells of ``size``."""
    return F.floor(F.col(value) / F.lit(float(size)))


def pairs_within(points: DataFrame, radius: float, id_col: str) -> DataFrame:
    """Unordered pairs of distinct points at distance <= radius: ``(a, b, distance)`` with a < b.

    A point is repeated into its 3 x 3 neighbour cells on one side only, so
    every pair meets exactly once; the output size is the number of close
    pairs plus at most nine candidate rows per point.
    """
    if radius <= 0:
        size = None
    else:
        size = radius * (1 + CELL_SLACK)
    base = points.select(F.col(id_col).alias("_id"), "x", "y")
    if size is None:
        a = base.withColumn("_cx", F.col("x") + 0.0).withColumn("_cy", F.col("y") + 0.0)
        b = a
        left = a.select(F.col("_id").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"), "_cx", "_cy")
    else:
        a = base.withColumn("_cx", cell_of("x", size)).withColumn("_cy", cell_of("y", size))
        b = a
        offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        left = a.select(
            F.col("_id").alias("a"), F.col("x").alias("ax"), F.col("y").alias("ay"),
            F.explode(offsets).alias("_o"), "_cx", "_cy",
        ).select(
            "a", "ax", "ay",
            (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
            (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
        )
    right = b.select(F.col("_id").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"), "_cx", "_cy")
    joined = left.join(right, ["_cx", "_cy"]).where(F.col("a") < F.col("b"))
    d = distance(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    return joined.select("a", "b", d.alias("distance")).where(F.col("distance") <= F.lit(float(radius)))
