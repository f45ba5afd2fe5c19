"""Service-area jobs: pickups and demand sites against the fixed depot table.

The depot table is small and fixed; it is read once, checked against the
inline limit and turned into literal distance expressions, so every job here
is a single scan of the point table with map-side aggregation at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery import storage
from orrery.functions.geometry import coordinate, is_finite, is_valid_point, nearest_center
from orrery.operators import proximity
from orrery.operators.hotspots import hotspots
from orrery.operators.neighbors import nearest_sites
from orrery.plans import kcenter_jobs
from orrery.sources.points import collect_centers, valid_points, valid_sites
from orrery.sources.tables import read_demand_sites, read_depots, read_pickup_devices, read_pickups, table_path
from orrery.storage import stored

DEPOT_ID = "depot_id"


def _depots(spark: SparkSession, tables_dir: str) -> list[tuple[int, float, float]]:
    return collect_centers(read_depots(spark, tables_dir), DEPOT_ID)


def _pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_points(read_pickups(spark, tables_dir).select("point_id", "features"))


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_sites(read_demand_sites(spark, tables_dir))


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def point_depot_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (valid pickup, depot) pair with its distance: n x depots rows."""
    return proximity.all_center_distances(_pickups(spark, tables_dir), _depots(spark, tables_dir), "point_id", DEPOT_ID)


# Shared SQL pieces: valid pickups, depots, and all their distances.
VALID_PICKUPS_SQL = """
SELECT point_id, features, features[1] AS x, features[2] AS y, recorded_at FROM pickups
WHERE features IS NOT NULL AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])
"""
DEPOT_DISTANCES_SQL = f"""
SELECT p.point_id, d.depot_id,
       sqrt((p.x - d.features[1]) * (p.x - d.features[1]) + (p.y - d.features[2]) * (p.y - d.features[2])) AS distance
FROM ({VALID_PICKUPS_SQL}) p CROSS JOIN depots d
"""
POINT_DEPOT_DISTANCES_SQL = DEPOT_DISTANCES_SQL
NEAREST_DEPOT_SQL = f"""
SELECT point_id, depot_id, distance FROM ({DEPOT_DISTANCES_SQL}) a
QUALIFY ROW_NUMBER() OVER (PARTITION BY point_id ORDER BY distance, depot_id) = 1
"""


def nearest_depot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid pickup's nearest depot (ties to the smaller id) and the distance."""
    assigned = proximity.assign_nearest(_pickups(spark, tables_dir), _depots(spark, tables_dir), DEPOT_ID)
    return assigned.select("point_id", DEPOT_ID, "distance")


def depot_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups nearest to each depot, all depots listed (0 when none)."""
    depots = _depots(spark, tables_dir)
    assigned = proximity.assign_nearest(_pickups(spark, tables_dir), depots, DEPOT_ID)
    return proximity.center_counts(assigned, depots, DEPOT_ID, "pickups")


DEPOT_WEIGHTS_SQL = f"""
SELECT d.depot_id, COUNT(n.point_id) AS pickups
FROM depots d LEFT JOIN ({NEAREST_DEPOT_SQL}) n ON n.depot_id = d.depot_id
GROUP BY d.depot_id
"""


def farthest_from_depots(spark: SparkSession, tables_dir: str, count: int = 25) -> DataFrame:
    """The pickups farthest from their nearest depot, ranked."""
    assigned = proximity.assign_nearest(_pickups(spark, tables_dir), _depots(spark, tables_dir), DEPOT_ID)
    ranked = proximity.farthest_ranked(assigned, count)
    return ranked.select("rank", "point_id", DEPOT_ID, "distance")


FARTHEST_FROM_DEPOTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY distance DESC, point_id) AS INTEGER) AS rank,
       point_id, depot_id, distance
FROM ({NEAREST_DEPOT_SQL}) n
QUALIFY rank <= 25
"""


def depot_objective(spark: SparkSession, tables_dir: str, z: int = 20) -> DataFrame:
    """The (z+1)-th largest nearest-depot distance over valid pickups."""
    assigned = proximity.assign_nearest(_pickups(spark, tables_dir), _depots(spark, tables_dir), DEPOT_ID)
    n, obj = proximity.outlier_objective(assigned, z)
    return _one_row(spark, "n bigint, objective double", (n, obj))


DEPOT_OBJECTIVE_SQL = f"""
SELECT (SELECT COUNT(*) FROM ({VALID_PICKUPS_SQL})) AS n,
       (SELECT distance FROM ({NEAREST_DEPOT_SQL}) ORDER BY distance DESC LIMIT 1 OFFSET 20) AS objective
"""


def approx_depot_objective(spark: SparkSession, tables_dir: str, z: int = 20) -> DataFrame:
    """The depot outlier objective from a quantile sketch (bounded rank error)."""
    assigned = proximity.assign_nearest(_pickups(spark, tables_dir), _depots(spark, tables_dir), DEPOT_ID)
    n, est = proximity.approx_outlier_objective(assigned, z)
    return _one_row(spark, "n bigint, estimate double", (n, est))


def depot_ball_weights(spark: SparkSession, tables_dir: str, radius: float = 0.01) -> DataFrame:
    """Demand weight and sites within a radius of every depot."""
    return proximity.ball_weights_around(_sites(spark, tables_dir), _depots(spark, tables_dir), radius, DEPOT_ID)


VALID_SITES_SQL = """
SELECT site_id, features, features[1] AS x, features[2] AS y, weight FROM demand_sites
WHERE weight IS NOT NULL AND features IS NOT NULL AND len(features) = 2
  AND isfinite(features[1]) AND isfinite(features[2])
"""
SITE_DEPOT_DISTANCES_SQL = f"""
SELECT s.site_id, s.weight, d.depot_id,
       sqrt((s.x - d.features[1]) * (s.x - d.features[1]) + (s.y - d.features[2]) * (s.y - d.features[2])) AS distance
FROM ({VALID_SITES_SQL}) s CROSS JOIN depots d
"""
NEAREST_SITE_DEPOT_SQL = f"""
SELECT site_id, weight, depot_id, distance FROM ({SITE_DEPOT_DISTANCES_SQL}) a
QUALIFY ROW_NUMBER() OVER (PARTITION BY site_id ORDER BY distance, depot_id) = 1
"""
DEPOT_BALL_WEIGHTS_SQL = f"""
SELECT d.depot_id, CAST(COALESCE(SUM(a.weight), 0) AS BIGINT) AS ball_weight, COUNT(a.site_id) AS sites
FROM depots d LEFT JOIN ({SITE_DEPOT_DISTANCES_SQL}) a ON a.depot_id = d.depot_id AND a.distance <= 0.01
GROUP BY d.depot_id
"""


def uncovered_by_depots(spark: SparkSession, tables_dir: str, radius: float = 0.02) -> DataFrame:
    """Demand sites with no depot within the radius, with weight and nearest distance."""
    assigned = proximity.assign_nearest(_sites(spark, tables_dir), _depots(spark, tables_dir), DEPOT_ID)
    return assigned.where(F.col("distance") > F.lit(radius)).select(
        "site_id", F.col("weight").cast("bigint").alias("weight"), "distance"
    )


UNCOVERED_BY_DEPOTS_SQL = f"""
SELECT site_id, weight, distance FROM ({NEAREST_SITE_DEPOT_SQL}) n WHERE distance > 0.02
"""

COVERAGE_RADII = (0.005, 0.01, 0.02, 0.05, 0.1)


def depot_coverage_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of demand weight within each radius of its nearest depot."""
    return proximity.coverage_curve(_sites(spark, tables_dir), _depots(spark, tables_dir), COVERAGE_RADII)


DEPOT_COVERAGE_CURVE_SQL = f"""
SELECT r.radius,
       COUNT(n.site_id) FILTER (WHERE n.distance <= r.radius) AS covered_sites,
       CAST(COALESCE(SUM(n.weight) FILTER (WHERE n.distance <= r.radius), 0) AS BIGINT) AS covered_weight,
       CASE WHEN COALESCE(SUM(n.weight), 0) = 0 THEN NULL
            ELSE COALESCE(SUM(n.weight) FILTER (WHERE n.distance <= r.radius), 0) / SUM(n.weight) END AS share
FROM (VALUES (0.005::DOUBLE), (0.01::DOUBLE), (0.02::DOUBLE), (0.05::DOUBLE), (0.1::DOUBLE)) r(radius)
CROSS JOIN ({NEAREST_SITE_DEPOT_SQL}) n
GROUP BY r.radius
"""


def weighted_depot_objective(spark: SparkSession, tables_dir: str, z: int = 500) -> DataFrame:
    """Smallest radius around the depots leaving at most z demand weight uncovered."""
    assigned = proximity.assign_nearest(_sites(spark, tables_dir), _depots(spark, tables_dir), DEPOT_ID)
    total, radius, left = proximity.weighted_outlier_radius(assigned, z)
    return _one_row(spark, "total_weight bigint, radius double, uncovered_weight bigint", (total, radius, left))


WEIGHTED_DEPOT_OBJECTIVE_SQL = f"""
WITH n AS ({NEAREST_SITE_DEPOT_SQL}),
cand AS (
  SELECT DISTINCT distance AS t FROM n
),
feasible AS (
  SELECT c.t, (SELECT COALESCE(SUM(weight), 0) FROM n WHERE n.distance > c.t) AS beyond FROM cand c
)
SELECT (SELECT CAST(COALESCE(SUM(weight), 0) AS BIGINT) FROM n) AS total_weight,
       CASE WHEN (SELECT COALESCE(SUM(weight), 0) FROM n) <= 500 THEN 0.0
            ELSE (SELECT MIN(t) FROM feasible WHERE beyond <= 500) END AS radius,
       CAST(CASE WHEN (SELECT COALESCE(SUM(weight), 0) FROM n) <= 500
                 THEN (SELECT COALESCE(SUM(weight), 0) FROM n WHERE distance > 0)
                 ELSE (SELECT beyond FROM feasible WHERE beyond <= 500 ORDER BY t LIMIT 1) END AS BIGINT)
         AS uncovered_weight
"""


def point_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting pickups the clustering jobs ignore, and repeated locations."""
    p = read_pickups(spark, tables_dir)
    f = F.col("features")
    x, y = coordinate("features", 0), coordinate("features", 1)
    length2 = f.isNotNull() & (F.size(f) == 2)
    finite = is_finite(x) & is_finite(y)
    valid = length2 & finite

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    loc = F.when(valid, F.struct((x + F.lit(0.0)).alias("x"), (y + F.lit(0.0)).alias("y")))
    return p.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(f.isNull()).alias("null_features"),
        count_if(f.isNotNull() & (F.size(f) != 2)).alias("wrong_length"),
        count_if(length2 & ~finite).alias("non_finite"),
        count_if(valid).alias("valid"),
        (count_if(valid) - F.count_distinct(loc)).alias("repeated_locations"),
        count_if(F.col("recorded_at").isNull()).alias("null_recorded_at"),
    )


POINT_QUALITY_REPORT_SQL = f"""
SELECT COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE features IS NULL) AS null_features,
       COUNT(*) FILTER (WHERE features IS NOT NULL AND len(features) <> 2) AS wrong_length,
       COUNT(*) FILTER (WHERE features IS NOT NULL AND len(features) = 2
                        AND NOT COALESCE(isfinite(features[1]) AND isfinite(features[2]), FALSE)) AS non_finite,
       (SELECT COUNT(*) FROM ({VALID_PICKUPS_SQL})) AS valid,
       (SELECT COUNT(*) FROM ({VALID_PICKUPS_SQL})) - (SELECT COUNT(*) FROM (SELECT DISTINCT x + 0.0, y + 0.0 FROM ({VALID_PICKUPS_SQL}))) AS repeated_locations,
       COUNT(*) FILTER (WHERE recorded_at IS NULL) AS null_recorded_at
FROM pickups
"""


FAULTS = ("invalid", "in_area", "zero", "swapped", "sign_lost", "elsewhere")


def device_fault_report(spark: SparkSession, tables_dir: str, reach: float = 1.0) -> DataFrame:
    """Per GPS device, how many of its fixes are usable and what is wrong with the others.

    A fix is in the area when a depot lies within ``reach``. Fixes outside it
    are tried with exchanged coordinates and with changed signs. Fixes without
    a known device form one row with a null device. A fix that the log names
    more than once belongs to the smallest device given.
    """
    depots = _depots(spark, tables_dir)

    def near(x, y):
        return nearest_center(x, y, depots)["distance"] <= reach

    x, y = coordinate("features", 0), coordinate("features", 1)
    fault = (
        F.when(~F.coalesce(is_valid_point("features"), F.lit(False)), "invalid")
        .when(near(x, y), "in_area")
        .when((x == 0) & (y == 0), "zero")
        .when(near(y, x), "swapped")
        .when(near(-x, y) | near(x, -y) | near(-x, -y), "sign_lost")
        .otherwise("elsewhere")
    )
    fixes = read_pickups(spark, tables_dir).select("point_id", fault.alias("fault"))
    log = read_pickup_devices(spark, tables_dir).groupBy("point_id").agg(F.min("device_id").alias("device_id"))
    return fixes.join(log, "point_id", "left").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("pickups"), *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS]
    )


DEVICE_FAULT_REPORT_SQL = """
WITH fixes AS (
  SELECT point_id, features[1] AS x, features[2] AS y,
         coalesce(len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2]), false) AS valid
  FROM pickups
), near AS (
  SELECT f.point_id,
         bool_or(sqrt((x - u) * (x - u) + (y - v) * (y - v)) <= 1) AS as_is,
         bool_or(sqrt((y - u) * (y - u) + (x - v) * (x - v)) <= 1) AS turned,
         bool_or(sqrt((abs(x) - abs(u)) * (abs(x) - abs(u)) + (abs(y) - abs(v)) * (abs(y) - abs(v))) <= 1) AS unsigned
  FROM fixes f CROSS JOIN (SELECT features[1] AS u, features[2] AS v FROM depots) d WHERE f.valid GROUP BY f.point_id
), judged AS (
  SELECT f.point_id, CASE WHEN NOT valid THEN 'invalid' WHEN as_is THEN 'in_area' WHEN x = 0 AND y = 0 THEN 'zero'
         WHEN turned THEN 'swapped' WHEN unsigned THEN 'sign_lost' ELSE 'elsewhere' END AS fault
  FROM fixes f LEFT JOIN near n ON n.point_id = f.point_id
), devices AS (SELECT point_id, MIN(device_id) AS device_id FROM pickup_devices GROUP BY point_id)
SELECT device_id, COUNT(*) AS pickups, COUNT(*) FILTER (WHERE fault = 'invalid') AS invalid,
       COUNT(*) FILTER (WHERE fault = 'in_area') AS in_area, COUNT(*) FILTER (WHERE fault = 'zero') AS zero,
       COUNT(*) FILTER (WHERE fault = 'swapped') AS swapped, COUNT(*) FILTER (WHERE fault = 'sign_lost') AS sign_lost,
       COUNT(*) FILTER (WHERE fault = 'elsewhere') AS elsewhere
FROM judged j LEFT JOIN devices d ON d.point_id = j.point_id GROUP BY device_id
"""


def distinct_point_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted row per distinct pickup location."""
    locs = proximity.distinct_locations(_pickups(spark, tables_dir))
    return locs.select("point_id", "features", "weight")


DISTINCT_POINT_WEIGHTS_SQL = f"""
SELECT MIN(point_id) AS point_id, arg_min(features, point_id) AS features, COUNT(*) AS weight
FROM ({VALID_PICKUPS_SQL}) p GROUP BY x + 0.0, y + 0.0
"""


def pickup_hotspots(
    spark: SparkSession, tables_dir: str, radius: float = 0.005, least: int = 5, share: float = 500.0
) -> DataFrame:
    """Find the places where pickups crowd together and report their size and extent.

    A pickup is crowded with ``least`` pickups, and one in ``share`` of all,
    within the radius. Every crowded pickup is written with its hotspot; the
    report sums up that table.
    """
    out_dir = storage.job_dir(spark, "pickup_hotspots", table_path(tables_dir, "pickups"))
    pickups = _pickups(spark, tables_dir)
    places = stored(proximity.distinct_locations(pickups), "pickup-places")
    total = places.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    found = hotspots(places, radius, max(float(least), total / share))
    # Adding 0.0 makes -0.0 and 0.0 one place.
    place = [(F.col("x") + 0.0).alias("at_x"), (F.col("y") + 0.0).alias("at_y")]
    crowded = pickups.select("point_id", "x", "y", *place).join(found.select(*place, "hotspot_id"), ["at_x", "at_y"])
    written = storage.write_table(crowded.select("point_id", "x", "y", "hotspot_id"), f"{out_dir}/crowded_pickups")
    return written.groupBy("hotspot_id").agg(
        F.count(F.lit(1)).alias("pickups"),
        F.min("x").alias("min_lat"), F.max("x").alias("max_lat"),
        F.min("y").alias("min_lon"), F.max("y").alias("max_lon"),
    )


def site_neighbor_pairs(spark: SparkSession, tables_dir: str, radius: float = 0.0003) -> DataFrame:
    """Pairs of demand sites within a small radius of each other (grid range join)."""
    sites = valid_points(read_demand_sites(spark, tables_dir))
    pairs = proximity.pairs_within(sites, radius, "site_id")
    return pairs.select(F.col("a").alias("site_a"), F.col("b").alias("site_b"), "distance")


SITE_NEIGHBOR_PAIRS_SQL = """
WITH s AS (SELECT site_id, features[1] AS x, features[2] AS y FROM demand_sites
           WHERE features IS NOT NULL AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2]))
SELECT a.site_id AS site_a, b.site_id AS site_b,
       sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM s a JOIN s b ON a.site_id < b.site_id
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.0003
"""


POINT_SHARDS_SQL = f"""
SELECT CAST(point_id % 8 AS INTEGER) AS shard, COUNT(*) AS points, MIN(point_id) AS first_point_id
FROM ({VALID_PICKUPS_SQL}) p GROUP BY 1
"""


def depot_load_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per depot: pickups and demand weight nearest to it, and its farthest member of each.

    Two scans (pickups, demand sites), each assigning rows to the inlined
    depots and aggregating map-side; the two small per-depot tables are then
    joined onto the full depot list, so depots serving nobody show zeros.
    """
    depots = _depots(spark, tables_dir)
    picks = proximity.assign_nearest(_pickups(spark, tables_dir), depots, DEPOT_ID).groupBy(DEPOT_ID).agg(
        F.count(F.lit(1)).alias("pickups"), F.max("distance").alias("farthest_pickup")
    )
    sites = proximity.assign_nearest(_sites(spark, tables_dir), depots, DEPOT_ID).groupBy(DEPOT_ID).agg(
        F.count(F.lit(1)).alias("sites"),
        F.sum("weight").cast("bigint").alias("demand_weight"),
        F.max("distance").alias("farthest_site"),
    )
    ids = proximity.center_table(spark, depots, DEPOT_ID)
    return (
        F.broadcast(ids).join(picks, DEPOT_ID, "left").join(sites, DEPOT_ID, "left")
        .select(
            DEPOT_ID,
            F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint").alias("pickups"),
            F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites"),
            F.coalesce(F.col("demand_weight"), F.lit(0)).cast("bigint").alias("demand_weight"),
            "farthest_pickup",
            "farthest_site",
        )
    )


DEPOT_LOAD_BALANCE_SQL = f"""
SELECT d.depot_id,
       COALESCE(p.pickups, 0) AS pickups,
       COALESCE(s.sites, 0) AS sites,
       CAST(COALESCE(s.demand_weight, 0) AS BIGINT) AS demand_weight,
       p.farthest_pickup,
       s.farthest_site
FROM depots d
LEFT JOIN (SELECT depot_id, COUNT(*) AS pickups, MAX(distance) AS farthest_pickup
           FROM ({NEAREST_DEPOT_SQL}) GROUP BY depot_id) p ON p.depot_id = d.depot_id
LEFT JOIN (SELECT depot_id, COUNT(*) AS sites, SUM(weight) AS demand_weight, MAX(distance) AS farthest_site
           FROM ({NEAREST_SITE_DEPOT_SQL}) GROUP BY depot_id) s ON s.depot_id = d.depot_id
"""


def demand_site_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recount every site's demand: the pickups nearest to it, and how far the farthest of them is.

    Both tables may have any size. Repeated pickup locations are counted first
    and looked up once.
    """
    sites = valid_points(read_demand_sites(spark, tables_dir))
    places = _pickups(spark, tables_dir).groupBy("x", "y").agg(F.count(F.lit(1)).alias("pickups"))
    nearest = nearest_sites(places, sites).join(places, ["x", "y"])
    demand = nearest.groupBy("site_id").agg(F.sum("pickups").alias("pickups"), F.max("distance").alias("reach"))
    return sites.join(demand, "site_id", "left").select(
        "site_id", "features", F.col("weight").alias("old_weight"), F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"), "reach"
    )


DEMAND_SITE_REFRESH_SQL = f"""
WITH s AS (
  SELECT *, features[1] AS x, features[2] AS y FROM demand_sites
  WHERE len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])
), n AS (
  SELECT site_id, sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS distance
  FROM ({VALID_PICKUPS_SQL}) p CROSS JOIN s
  QUALIFY ROW_NUMBER() OVER (PARTITION BY point_id ORDER BY distance, site_id) = 1
)
SELECT s.site_id, s.features, s.weight AS old_weight, COUNT(n.site_id) AS pickups, MAX(n.distance) AS reach
FROM s LEFT JOIN n ON n.site_id = s.site_id GROUP BY ALL
"""


def depot_site_plan(spark: SparkSession, tables_dir: str, k: int = 8, z: int = 500, shards: int = 8) -> DataFrame:
    """Choose depot sites for the recounted demand, and compare each with the nearest of today's depots.

    The recounted sites are written as a table, which the solver reads.
    """
    sites = stored(demand_site_refresh(spark, tables_dir), "recounted-sites")
    schema = "center_rank int, site_id bigint, pickups bigint, depot_id bigint, depot_distance double"
    if sites.isEmpty():
        return spark.createDataFrame([], schema)
    sol = kcenter_jobs.coreset_kcenter(sites, k, z, shards, key="site_id", weight="pickups")
    if not sol.centers:
        return spark.createDataFrame([], schema)
    served = kcenter_jobs.assign_to_solution(_pickups(spark, tables_dir), sol).groupBy("center_rank").agg(F.count(F.lit(1)).alias("pickups"))
    centers = valid_points(kcenter_jobs.centers_frame(spark, sol, "site_id"))
    compared = proximity.assign_nearest(centers, _depots(spark, tables_dir), DEPOT_ID)
    return compared.join(served, "center_rank", "left").select(
        "center_rank", "site_id", F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"), DEPOT_ID, F.col("distance").alias("depot_distance")
    )
