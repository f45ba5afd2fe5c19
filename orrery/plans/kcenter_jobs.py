"""k-center jobs on the pickup and demand-site tables.

The scalable path is the two-round coreset algorithm: round 1 builds, per
shard, a weighted coreset of k + z + 1 farthest-first picks; round 2 runs the
outlier-tolerant solver on the union of the coresets, whose size depends only
on the parameters. The direct path runs the same solver on the whole table
with the distributed cover of ``orrery.operators.cover``.

Every job reads whole tables; the objective is always evaluated exactly on
all valid points, never on the coreset.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery import storage
from orrery.functions.geometry import nearest_center, utc_date
from orrery.functions.vectors import distances, nearest_place
from orrery.operators import cover, proximity, traversal
from orrery.operators.ordering import with_rank
from orrery.sources.points import alike_vectors, valid_points, valid_sites
from orrery.sources.tables import read_demand_sites, read_pickups, table_path


def valid_pickups(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pickups with a usable 2-D location, with ``x`` and ``y`` columns."""
    return valid_points(read_pickups(spark, tables_dir).select("point_id", "features", *extra))


def _picks_frame(spark: SparkSession, picks: list[traversal.Pick]) -> DataFrame:
    rows = [(p.rank, p.key, list(p.place), p.gap) for p in picks]
    return spark.createDataFrame(rows, "pick_rank int, point_id bigint, features array<double>, gap double")


def farthest_first_traversal(spark: SparkSession, tables_dir: str, count: int = 31) -> DataFrame:
    """Farthest-first picks over all valid pickups in point_id order."""
    picks = traversal.farthest_first(valid_pickups(spark, tables_dir), count)
    return _picks_frame(spark, picks)


def farthest_first_kcenter(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first k picks as centers; the radius they reach is the next pick's gap.

    The (k+1)-th pick is by definition the point farthest from the first k,
    so its gap is the covering radius (0 when the traversal ran out of
    distinct locations).
    """
    picks = traversal.farthest_first(valid_pickups(spark, tables_dir), k + 1)
    radius = picks[k].gap if len(picks) > k else 0.0
    rows = [(p.rank, p.key, list(p.place), radius) for p in picks[:k]]
    return spark.createDataFrame(rows, "center_rank int, point_id bigint, features array<double>, radius double")


def kcenter_radius_profile(spark: SparkSession, tables_dir: str, max_k: int = 40) -> DataFrame:
    """Covering radius of the first j picks for j = 1..max_k (the gap of pick j+1)."""
    picks = traversal.farthest_first(valid_pickups(spark, tables_dir), max_k + 1)
    rows = []
    for j in range(1, min(max_k, len(picks)) + 1):
        rows.append((j, picks[j].gap if j < len(picks) else 0.0))
    return spark.createDataFrame(rows, "centers int, radius double")


def sharded(points: DataFrame, shards: int, key: str = "point_id") -> DataFrame:
    """Adds ``shard = key mod shards``."""
    return points.withColumn("shard", F.pmod(F.col(key), F.lit(shards)).cast("int"))


def coresets(points: DataFrame, k: int, z: int, shards: int, key: str = "point_id", weight: str | None = None) -> DataFrame:
    """Round 1: per-shard weighted coresets of k + z + 1 picks (shard = key mod shards)."""
    return traversal.traverse_groups(sharded(points, shards, key), ["shard"], k + z + 1, key, weight)


def shard_coresets(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Round 1 of the two-round solver: each shard's weighted farthest-first coreset."""
    cs = coresets(valid_pickups(spark, tables_dir), k, z, shards)
    return cs.select("shard", "pick_rank", "point_id", "features", "weight")


def shard_coreset_radius(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Per shard: points, coreset size and how far a point can be from its nearest pick."""
    cs = coresets(valid_pickups(spark, tables_dir), k, z, shards)
    return cs.groupBy("shard").agg(
        F.first("points").alias("points"),
        F.count(F.lit(1)).cast("int").alias("picks"),
        F.first("radius").alias("radius"),
    )


def point_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Write valid pickups partitioned by shard (point_id mod L) for reuse; report shard sizes.

    The written table is laid out one folder per shard, so per-shard jobs
    read only their own files. Spark splits a large shard over several tasks,
    each of which writes a file of moderate size.
    """
    out_dir = storage.job_dir(spark, "point_shards", table_path(tables_dir, "pickups"))
    table = sharded(valid_pickups(spark, tables_dir), shards).select("shard", "point_id", "features")
    stored = storage.write_table(table.hint("rebalance", F.col("shard")), f"{out_dir}/points", partition_by=["shard"])
    return stored.groupBy("shard").agg(
        F.count(F.lit(1)).alias("points"), F.min("point_id").alias("first_point_id")
    ).select(F.col("shard").cast("int").alias("shard"), "points", "first_point_id")


def coreset_kcenter(points: DataFrame, k: int, z: int, shards: int, key: str = "point_id", weight: str | None = None) -> cover.Solution:
    """Both rounds: coresets per shard, then the solver with alpha = 2 on their union."""
    cs = coresets(points, k, z, shards, key, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cover.solve_coreset(cs, k, z, alpha=2.0)
    finally:
        cs.unpersist()


def centers_frame(spark: SparkSession, sol: cover.Solution, id_name: str = "point_id") -> DataFrame:
    """Solved centers as rows (center_rank, id, features)."""
    rows = [(i, c[0], [c[1], c[2]]) for i, c in enumerate(sol.centers)]
    return spark.createDataFrame(rows, f"center_rank int, {id_name} bigint, features array<double>")


def assign_to_solution(points: DataFrame, sol: cover.Solution) -> DataFrame:
    """Nearest solved center (``center_rank``, ties to the lower rank) and ``distance``."""
    best = nearest_center(F.col("x"), F.col("y"), [(i, c[1], c[2]) for i, c in enumerate(sol.centers)])
    return points.withColumn("_b", best).withColumn("center_rank", F.col("_b.id").cast("int")).withColumn(
        "distance", F.col("_b.distance")
    ).drop("_b")


def kcenter_coreset_centers(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Centers of the two-round outlier k-center solver on all valid pickups."""
    sol = coreset_kcenter(valid_pickups(spark, tables_dir), k, z, shards)
    return centers_frame(spark, sol)


def kcenter_summary(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Sizes, radius-search figures and exact objective of the two-round solution."""
    raw = read_pickups(spark, tables_dir)
    pts = valid_points(raw.select("point_id", "features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = raw.count()
        sol = coreset_kcenter(pts, k, z, shards)
        n, obj = proximity.outlier_objective(assign_to_solution(pts, sol), z)
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        [(n, total - n, k, z, shards, sol.initial_guess, sol.final_guess, sol.guesses, obj)],
        "n bigint, invalid bigint, k int, z int, L int, initial_guess double, final_guess double, guesses int, objective double",
    )


def flag_outliers(assigned: DataFrame, z: int, key: str = "point_id") -> DataFrame:
    """Add ``is_outlier``: true on the z rows first by (distance desc, key asc).

    The cut row is found with a bounded top-z; every row is then compared
    with it in place, so no global sort or window is needed.
    """
    if z <= 0:
        return assigned.withColumn("is_outlier", F.lit(False))
    cut = assigned.select("distance", key).orderBy(F.col("distance").desc(), F.col(key).asc()).limit(z).collect()
    if len(cut) < z:
        return assigned.withColumn("is_outlier", F.lit(True))
    d, pid = cut[-1]["distance"], cut[-1][key]
    flag = (F.col("distance") > F.lit(d)) | ((F.col("distance") == F.lit(d)) & (F.col(key) <= F.lit(pid)))
    return assigned.withColumn("is_outlier", flag)


def cluster_vectors(vectors: DataFrame, k: int = 10, z: int = 20, shards: int = 8, key: str = "point_id") -> DataFrame:
    """Both rounds on vectors of any length: every vector's nearest center, and the z that fit worst.

    ``vectors`` has ``key`` and ``features``; vectors that aren't all finite
    numbers, or not of the commonest length, are left out. The result has
    ``key``, ``center_id`` (the center's key), ``distance`` and ``is_outlier``.
    """
    points = alike_vectors(vectors.select(key, F.col("features").cast("array<double>").alias("features")))
    if points.isEmpty():
        return points.select(key, F.col(key).alias("center_id"), F.lit(0.0).alias("distance"), F.lit(False).alias("is_outlier"))
    sol = coreset_kcenter(points, k, z, shards, key)
    centers = F.array(*[F.lit(c[0]).cast("bigint") for c in sol.centers])
    near = points.select(key, nearest_place(F.col("features"), [c[1:] for c in sol.centers]).alias("near"))
    assigned = near.select(key, F.get(centers, F.col("near.rank")).alias("center_id"), "near.distance")
    return flag_outliers(assigned, z, key)


def _solved_points(spark, tables_dir, k, z, shards):
    """Solve on a persisted copy of the valid pickups; return a fresh scan and the solution."""
    pts = valid_pickups(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sol = coreset_kcenter(pts, k, z, shards)
    finally:
        pts.unpersist()
    return valid_pickups(spark, tables_dir), sol


def kcenter_assign_points(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Every valid pickup's nearest solved center and distance, with the z outliers flagged."""
    pts, sol = _solved_points(spark, tables_dir, k, z, shards)
    assigned = assign_to_solution(pts, sol)
    return flag_outliers(assigned, z).select("point_id", "center_rank", "distance", "is_outlier")


def kcenter_outlier_points(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """The z pickups farthest from the solved centers."""
    pts, sol = _solved_points(spark, tables_dir, k, z, shards)
    assigned = assign_to_solution(pts, sol)
    order = [F.col("distance").desc(), F.col("point_id").asc()]
    top = assigned.orderBy(*order).limit(z) if z > 0 else assigned.limit(0)
    return with_rank(top, order, "outlier_rank").select("outlier_rank", "point_id", "features", "distance")


def kcenter_cluster_sizes(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Members, outliers and radius of each solved cluster."""
    pts, sol = _solved_points(spark, tables_dir, k, z, shards)
    flagged = flag_outliers(assign_to_solution(pts, sol), z)
    sizes = flagged.groupBy("center_rank").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.when(F.col("is_outlier"), 1).otherwise(0)).cast("bigint").alias("outliers"),
        F.max(F.when(~F.col("is_outlier"), F.col("distance"))).alias("radius"),
    )
    centers = centers_frame(spark, sol)
    return (
        sizes.join(F.broadcast(centers), "center_rank", "right")
        .select(
            "center_rank", "point_id",
            F.coalesce(F.col("members"), F.lit(0)).cast("bigint").alias("members"),
            F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
            "radius",
        )
    )


SWEEP_SETTINGS = ((5, 10), (10, 20), (20, 40), (10, 200))


def kcenter_sweep(spark: SparkSession, tables_dir: str, settings=SWEEP_SETTINGS, shards: int = 8) -> DataFrame:
    """Two-round solutions over several (k, z) settings, for choosing parameters."""
    pts = valid_pickups(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        # Farthest-first picks don't depend on how many follow, so one traversal serves all settings.
        rounds = traversal.traverse_to(sharded(pts, shards), ["shard"], [k + z + 1 for k, z in settings])
        for (k, z), coreset in zip(settings, rounds):
            sol = cover.solve_coreset(coreset, k, z, alpha=2.0)
            _, obj = proximity.outlier_objective(assign_to_solution(pts, sol), z)
            rows.append((k, z, shards, sol.initial_guess, sol.final_guess, sol.guesses, obj))
    finally:
        pts.unpersist()
    return spark.createDataFrame(
        rows, "k int, z int, L int, initial_guess double, final_guess double, guesses int, objective double"
    )


def kcenter_outliers_centers(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, alpha: float = 0.0) -> DataFrame:
    """Direct solver on all valid pickups with unit weights."""
    sol = cover.solve_distributed(valid_pickups(spark, tables_dir), k, z, alpha, trace=False)
    return centers_frame(spark, sol)


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_sites(read_demand_sites(spark, tables_dir))


def weighted_kcenter_sites(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 500, alpha: float = 0.0) -> DataFrame:
    """Direct outlier k-center on weighted demand sites (weights sum in balls and stops)."""
    sol = cover.solve_distributed(_sites(spark, tables_dir), k, z, alpha, key="site_id", weight="weight", trace=False)
    rows = [(i, c[0], [c[1], c[2]], sol.final_guess, sol.guesses) for i, c in enumerate(sol.centers)]
    return spark.createDataFrame(
        rows, "center_rank int, site_id bigint, features array<double>, final_guess double, guesses int"
    )


def radius_guess_trace(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 500, alpha: float = 0.0) -> DataFrame:
    """Every radius guess of the weighted direct solver with its outcome."""
    sol = cover.solve_distributed(_sites(spark, tables_dir), k, z, alpha, key="site_id", weight="weight")
    rows = [
        (i + 1, t.radius, len(t.centers), t.uncovered_weight, t.accepted)
        for i, t in enumerate(sol.trials)
    ]
    return spark.createDataFrame(rows, "guess int, radius double, centers int, uncovered_weight bigint, accepted boolean")


def greedy_cover_trial(spark: SparkSession, tables_dir: str, k: int = 8, r: float = 0.01, alpha: float = 0.0) -> DataFrame:
    """One greedy heaviest-ball cover at a fixed radius on weighted demand sites."""
    sol = cover.solve_distributed(
        _sites(spark, tables_dir), k, 0, alpha, key="site_id", weight="weight", trials_only=[r]
    )
    t = sol.trials[0]
    rows = [(i, c[0], t.ball_weights[i], t.uncovered_after[i]) for i, c in enumerate(t.centers)]
    return spark.createDataFrame(rows, "center_rank int, site_id bigint, ball_weight bigint, uncovered_after bigint")


def weighted_coreset_kcenter_sites(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 500, shards: int = 8) -> DataFrame:
    """Two-round outlier k-center on weighted demand sites."""
    sites = _sites(spark, tables_dir)
    sol = coreset_kcenter(sites, k, z, shards, key="site_id", weight="weight")
    rows = [(i, c[0], [c[1], c[2]], sol.final_guess, sol.guesses) for i, c in enumerate(sol.centers)]
    return spark.createDataFrame(
        rows, "center_rank int, site_id bigint, features array<double>, final_guess double, guesses int"
    )


def initial_radius_guess(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20) -> DataFrame:
    """Half the smallest distance among the first m points, and among the first m distinct locations."""
    m = k + z + 1
    pts = valid_pickups(spark, tables_dir).select("point_id", "x", "y")
    first = pts.orderBy("point_id").limit(m).collect()
    xs = [r["x"] for r in first]
    ys = [r["y"] for r in first]
    repeats, _ = cover.guess_start(xs, ys, xs, ys)
    half = cover._half_min_distance(*_arrays(xs, ys))
    radius = None if len(first) < 2 else (0.0 if repeats else half)
    dx, dy = first_distinct_locations(pts, m)
    distinct = cover._half_min_distance(*_arrays(dx, dy))
    return spark.createDataFrame([(radius, distinct)], "radius double, distinct_radius double")


def _arrays(xs, ys):
    import numpy as np

    return np.asarray(xs, dtype=float), np.asarray(ys, dtype=float)


# Widest prefix read to find the first m distinct locations, in multiples of m.
PREFIX_LIMIT = 64


def first_distinct_locations(points: DataFrame, m: int) -> tuple[list[float], list[float]]:
    """The first m distinct locations in point_id order.

    Reads a bounded prefix first (a top-M by point_id, widened while repeats
    hide distinct locations, up to ``PREFIX_LIMIT * m`` rows). When even that
    prefix repeats too much, the distinct locations are found with a
    partial aggregate over the whole table and the m earliest are taken.
    """
    want = 2 * m
    while want <= PREFIX_LIMIT * m:
        rows = points.orderBy("point_id").limit(want).collect()
        seen: dict[tuple[float, float], tuple[float, float]] = {}
        for r in rows:
            seen.setdefault((r["x"] + 0.0, r["y"] + 0.0), (r["x"], r["y"]))
            if len(seen) >= m:
                break
        if len(seen) >= m or len(rows) < want:
            vals = list(seen.values())
            return [v[0] for v in vals], [v[1] for v in vals]
        want *= 4
    locs = cover.collapse_locations(points, "point_id", None).orderBy("key").limit(m).collect()
    return [r["x"] for r in locs], [r["y"] for r in locs]


def daily_kcenter(spark: SparkSession, tables_dir: str, k: int = 5, z: int = 5, shards: int = 4) -> DataFrame:
    """The coreset solver run separately on each UTC day of pickups.

    All days go through the same jobs at once: one traversal over
    (day, shard) groups, one grouped round 2 per day, and one pass that
    scores every point against its own day's centers.
    """
    pts = valid_pickups(spark, tables_dir, ("recorded_at",)).where(F.col("recorded_at").isNotNull())
    pts = pts.withColumn("day", utc_date("recorded_at")).withColumn("day_num", F.unix_date(F.col("day")).cast("bigint"))
    pts = sharded(pts, shards)
    cs = traversal.traverse_groups(pts, ["day_num", "shard"], k + z + 1)
    trials = cover.solve_groups_in_tasks(cs, "day_num", ["shard", "pick_rank"], k, z, 2.0)
    final = trials.groupBy("grp").agg(
        F.max("guess").alias("guesses"),
        F.max_by(F.struct("places", "radius"), "guess").alias("f"),
        F.min(F.when(F.col("radius") > 0, F.struct("guess", "radius"))).alias("first_pos"),
    )
    centers = final.select(
        F.col("grp").alias("day_num"),
        F.transform("f.places", lambda p: F.struct(p[0].alias("cx"), p[1].alias("cy"))).alias("cs"),
    )
    near = F.array_min(
        F.transform(F.col("cs"), lambda c: F.sqrt((F.col("x") - c["cx"]) * (F.col("x") - c["cx"]) + (F.col("y") - c["cy"]) * (F.col("y") - c["cy"])))
    )
    dist = pts.join(F.broadcast(centers), "day_num").select("day_num", near.alias("distance"))
    ranked = dist.withColumn(
        "_r", F.row_number().over(_window_desc("day_num", "distance"))
    ).where(F.col("_r") == z + 1)
    sizes = pts.groupBy("day_num").agg(F.count(F.lit(1)).alias("n"))
    out = (
        sizes.join(final, sizes.day_num == final.grp)
        .join(ranked.select("day_num", F.col("distance").alias("objective")), "day_num", "left")
        .select(
            F.date_from_unix_date(F.col("day_num").cast("int")).alias("day"),
            "n",
            F.col("first_pos.radius").alias("initial_guess"),
            F.col("f.radius").alias("final_guess"),
            F.col("guesses").cast("int").alias("guesses"),
            F.when(F.col("n") > z, F.col("objective")).alias("objective"),
        )
    )
    return out


PERIODS = ("day", "month", "year")


def coreset_calendar(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20) -> DataFrame:
    """A weighted summary of the pickups of every day, month and year, each made from the shorter periods' summaries.

    A summary keeps k + z + 1 farthest-first picks. A day's picks are as spread
    out as any choice could be, up to a factor of two. Each merge adds at most
    twice the best radius of the longer period, so summaries of summaries stay
    useful however long the table grows, and only new days read pickups. The
    error that a summary has in fact is measured over all pickups (``reach``).
    """
    points = valid_pickups(spark, tables_dir, ("recorded_at",)).where(F.col("recorded_at").isNotNull())
    points = points.select("point_id", "features", utc_date("recorded_at").alias("start"))
    shorter, weight, found = points, None, []
    for period in PERIODS:
        start = F.col("start") if period == "day" else F.trunc("start", period).alias("start")
        rows = shorter.select(start, *[c for c in shorter.columns if c != "start"])
        kept = traversal.traverse_groups(rows, ["start"], k + z + 1, weight=weight)
        kept = storage.stored(kept.select("start", "point_id", "features", "weight"), f"{period}-summaries")
        reach = traversal.group_reach(points.select(start, "features"), ["start"], kept)
        found.append(kept.join(reach, "start").select(F.lit(period).alias("period"), "start", "point_id", "weight", "reach"))
        shorter, weight = kept, "weight"
    return found[0].unionByName(found[1]).unionByName(found[2])


STABILITY_SHARDS = (4, 8, 16, 32)


def _shift(a: list[tuple], b: list[tuple]) -> float | None:
    """The largest distance from a center of either solution to the nearest one of the other."""
    if not a or not b:
        return None
    apart = distances(np.array([c[1:] for c in a]).T[:, :, None], np.array([c[1:] for c in b]).T[:, None, :])
    return float(max(apart.min(axis=0).max(), apart.min(axis=1).max()))


def kcenter_stability(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards=STABILITY_SHARDS) -> DataFrame:
    """How much the two-round centers move when the pickups are dealt into another number of shards."""
    points = valid_pickups(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = {n: coreset_kcenter(points, k, z, n).centers for n in shards}
    finally:
        points.unpersist()
    rows = []
    for a, b in combinations(shards, 2):
        places = {tuple(v + 0.0 for v in c[1:]) for c in found[b]}
        kept = sum(tuple(v + 0.0 for v in c[1:]) in places for c in found[a])
        rows.append((a, b, len(found[a]), len(found[b]), kept, _shift(found[a], found[b])))
    return spark.createDataFrame(rows, "L_a int, L_b int, centers_a int, centers_b int, kept int, shift double")


def coreset_vs_direct_gap(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 500, shards=(2, 4, 8, 16, 32)) -> DataFrame:
    """What the two-round solution costs against the direct one on the demand sites, for several numbers of shards."""
    sites = _sites(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)

    def objective(sol: cover.Solution) -> float:
        return proximity.weighted_outlier_radius(assign_to_solution(sites, sol), z)[1] if sol.centers else 0.0

    try:
        direct = objective(cover.solve_distributed(sites, k, z, key="site_id", weight="weight", trace=False))
        rows = []
        for n in shards:
            rounds = coresets(sites, k, z, n, "site_id", "weight")
            reached = objective(cover.solve_coreset(rounds, k, z, alpha=2.0))
            rows.append((n, rounds.count(), reached, direct, reached / direct if direct else None))
    finally:
        sites.unpersist()
    return spark.createDataFrame(rows, "L int, coreset_rows bigint, coreset_objective double, direct_objective double, ratio double")


def _window_desc(group: str, col: str):
    from pyspark.sql import Window

    return Window.partitionBy(group).orderBy(F.col(col).desc())


INITIAL_RADIUS_GUESS_SQL = """
WITH v AS (
  SELECT point_id, features[1] AS x, features[2] AS y FROM pickups
  WHERE features IS NOT NULL AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])
), firsts AS (SELECT * FROM v ORDER BY point_id LIMIT 31),
locs AS (
  SELECT MIN(point_id) AS point_id, arg_min(x, point_id) AS x, arg_min(y, point_id) AS y
  FROM v GROUP BY x + 0.0, y + 0.0 ORDER BY point_id LIMIT 31
)
SELECT (SELECT MIN(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) / 2
        FROM firsts a JOIN firsts b ON a.point_id < b.point_id) AS radius,
       (SELECT MIN(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y))) / 2
        FROM locs a JOIN locs b ON a.point_id < b.point_id) AS distinct_radius
"""
