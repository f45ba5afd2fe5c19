"""Jobs that keep state between runs in tables under the shared folder.

* ``pickup_anomaly_detection`` fits the two-round clustering on earlier
  pickups, stores the centers and the coverage threshold as a model table,
  and scores later pickups from the stored model.
* ``coreset_append_merge`` keeps one coreset per day in a store that lasts
  between runs; only days that are new or got late points are computed, and
  the centers are re-solved on the stored union.
* ``popularity_upsert`` merges invoice lines by load date into a
  maintained popularity table through a table of the (product, customer)
  pairs seen so far, so replaying a batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery import storage
from orrery.functions.geometry import nearest_center, utc_date
from orrery.operators import cover, proximity, retail, traversal
from orrery.plans import kcenter_jobs
from orrery.sources.tables import read_invoice_lines, table_path

EPOCH = dt.date(2023, 1, 1)


# ---------------------------------------------------------------------------
# Anomaly scoring from a stored model.


def fit_model(points: DataFrame, k: int, z: int, shards: int) -> DataFrame:
    """Centers of the two-round solver plus the outlier objective as threshold."""
    spark = points.sparkSession
    sol = kcenter_jobs.coreset_kcenter(points, k, z, shards)
    _, threshold = proximity.outlier_objective(kcenter_jobs.assign_to_solution(points, sol), z)
    rows = [(i, c[0], c[1], c[2], threshold) for i, c in enumerate(sol.centers)]
    return spark.createDataFrame(rows, "center_rank int, point_id bigint, x double, y double, threshold double")


def score_with_model(points: DataFrame, model: DataFrame) -> DataFrame:
    """Nearest stored center, distance and ``is_anomaly`` (distance above the threshold)."""
    rows = model.orderBy("center_rank").collect()
    centers = [(int(r["center_rank"]), float(r["x"]), float(r["y"])) for r in rows]
    threshold = rows[0]["threshold"] if rows else None
    best = nearest_center(F.col("x"), F.col("y"), centers)
    scored = points.withColumn("_b", best)
    flag = F.lit(False) if threshold is None else F.col("_b.distance") > F.lit(float(threshold))
    return scored.select(
        "point_id",
        F.col("_b.id").cast("int").alias("center_rank"),
        F.col("_b.distance").alias("distance"),
        flag.alias("is_anomaly"),
    )


def pickup_anomaly_detection(
    spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01", k: int = 10, z: int = 20, shards: int = 8
) -> DataFrame:
    """Fit centers and threshold on earlier pickups, store them, and flag later pickups beyond it."""
    out_dir = storage.job_dir(spark, "pickup_anomaly_detection", table_path(tables_dir, "pickups"))
    pts = kcenter_jobs.valid_pickups(spark, tables_dir, ("recorded_at",)).where(F.col("recorded_at").isNotNull())
    boundary = F.to_timestamp(F.lit(f"{cutoff} 00:00:00 UTC"), "yyyy-MM-dd HH:mm:ss z")
    train = pts.where(F.col("recorded_at") < boundary)
    later = pts.where(F.col("recorded_at") >= boundary)
    model = storage.write_table(fit_model(train, k, z, shards), f"{out_dir}/model")
    return score_with_model(later, model)


# ---------------------------------------------------------------------------
# Per-day coreset store.


def day_shard(ts: str = "recorded_at"):
    """Days from the first day of the data calendar to the UTC date of a timestamp."""
    return (F.unix_date(utc_date(ts)) - F.lit((EPOCH - dt.date(1970, 1, 1)).days)).cast("int")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def day_contents(points: DataFrame, m: int) -> DataFrame:
    """One row per day with a hash of its points (in any order) and of the coreset size."""
    points_hash = F.bit_xor(F.xxhash64("point_id", "x", "y"))
    return points.groupBy("shard").agg(F.xxhash64(F.count(F.lit(1)), points_hash, F.lit(m)).alias("content"))


def refresh_day_coresets(store: str, points: DataFrame, m: int) -> DataFrame:
    """The coresets of all days of ``points``, computing only those that the store lacks.

    ``points`` has ``point_id``, ``x``, ``y`` and ``shard`` (the day index). A
    day is computed when it is new or when its points have changed since, as
    late fixes do. Each run writes to folders of its own and lists its days as
    finished last, so a run that dies leaves the store as it was.
    """
    spark = points.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    finished = f"{store}/finished"
    finished_schema = "shard int, content bigint, run string"
    days = storage.write_table(day_contents(points, m), f"{store}/days/{run}")
    missing = days.join(_read_or_empty(spark, finished, finished_schema), ["shard", "content"], "left_anti")
    if not missing.isEmpty():
        fresh = points.join(missing.select("shard"), "shard", "left_semi")
        new = traversal.traverse_groups(fresh, ["shard"], m).select("shard", "pick_rank", "point_id", "x", "y", "weight")
        new.write.parquet(f"{store}/coresets/run={run}")
        missing.withColumn("run", F.lit(run)).write.mode("append").parquet(finished)
    # Two runs at the same time may both have computed a day, with the same result.
    current = (
        days.join(_read_or_empty(spark, finished, finished_schema), ["shard", "content"])
        .groupBy("shard").agg(F.min("run").alias("run"))
    )
    schema = "shard int, pick_rank int, point_id bigint, x double, y double, weight bigint, run string"
    return _read_or_empty(spark, f"{store}/coresets", schema).join(current, ["shard", "run"]).drop("run")


def coreset_append_merge(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20) -> DataFrame:
    """Bring the lasting store of day coresets up to date, the last day on its own, and re-solve on their union."""
    store = storage.state_dir(spark, "coreset_append_merge", table_path(tables_dir, "pickups"))
    pts = kcenter_jobs.valid_pickups(spark, tables_dir, ("recorded_at",)).where(F.col("recorded_at").isNotNull())
    pts = pts.withColumn("shard", day_shard())
    last = pts.agg(F.max("shard")).collect()[0][0]
    if last is None:
        return kcenter_jobs.centers_frame(spark, cover.Solution([], [], None, 0.0))
    m = k + z + 1
    refresh_day_coresets(store, pts.where(F.col("shard") < last), m)
    merged = refresh_day_coresets(store, pts, m)
    sol = cover.solve_coreset(merged, k, z, alpha=2.0)
    return kcenter_jobs.centers_frame(spark, sol)


# ---------------------------------------------------------------------------
# Popularity upserts.


def _current_version(spark: SparkSession, state_dir: str) -> int | None:
    try:
        newest = spark.read.schema("version int").parquet(f"{state_dir}/versions").agg(F.max("version")).first()[0]
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return newest


def merge_batches(state_dir: str, lines: DataFrame) -> int:
    """Merge the invoice lines of one or more load dates into the maintained popularity table.

    State: an append-only table of the (product, customer) pairs seen so far
    with the load date that brought each, one folder per merge, and the
    popularity table (product, popularity, first_seen) written whole per merge
    since it has one row per product. Only pairs not already stored count as
    new buyers, and a pair belongs to the earliest date that has it, so many
    dates merged in one pass leave the same state as one merge per date.

    The version is added to the list of finished ones last and nothing finished
    is ever replaced, so a failed merge is invisible and its retry overwrites
    its own folders; replaying a date finds no new pairs and no earlier sale.
    """
    spark = lines.sparkSession
    current = _current_version(spark, state_dir)
    version = 0 if current is None else current + 1
    q = retail.qualifying_lines(lines)
    pairs = q.groupBy("product_id", "customer_id").agg(F.min(utc_date("loaded_at")).alias("batch"))
    first_sales = q.groupBy("product_id").agg(F.min("invoice_ts").alias("b_first"))
    if current is not None:
        stored = spark.read.parquet(f"{state_dir}/pairs").where(F.col("v") <= current)
        pairs = pairs.join(stored.select("product_id", "customer_id"), ["product_id", "customer_id"], "left_anti")
    added = storage.write_table(pairs, f"{state_dir}/pairs/v={version}")
    merged = (
        added.groupBy("product_id").agg(F.count(F.lit(1)).alias("popularity"))
        .join(first_sales, "product_id", "full")
        .select("product_id", F.coalesce("popularity", F.lit(0)).alias("popularity"), F.col("b_first").alias("first_seen"))
    )
    if current is not None:
        merged = (
            spark.read.parquet(f"{state_dir}/popularity/v={current}").unionByName(merged)
            .groupBy("product_id").agg(F.sum("popularity").alias("popularity"), F.min("first_seen").alias("first_seen"))
        )
    merged.write.mode("overwrite").parquet(f"{state_dir}/popularity/v={version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{state_dir}/versions")
    return version


def read_popularity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained popularity table at its current version."""
    current = _current_version(spark, state_dir)
    if current is None:
        return spark.createDataFrame([], "product_id string, popularity bigint, first_seen timestamp")
    return spark.read.parquet(f"{state_dir}/popularity/v={current}").where(F.col("popularity") > 0)


def popularity_upsert(spark: SparkSession, tables_dir: str, recent_days: int = 7) -> DataFrame:
    """Merge the invoice lines by load date, in date order, replaying one date.

    A date is the UTC date of ``loaded_at``. The history before the last
    ``recent_days`` dates is merged in one pass, each later date by itself and
    reading only its own lines. The first of these is then merged again, which
    leaves the table unchanged. Lines without a load time belong to the history.
    """
    out_dir = storage.job_dir(spark, "popularity_upsert", table_path(tables_dir, "invoice_lines"))
    state = f"{out_dir}/state"
    lines = read_invoice_lines(spark, tables_dir)
    loaded = F.col("loaded_at")
    dates = lines.where(loaded.isNotNull()).select(utc_date("loaded_at").alias("day")).distinct()
    recent = sorted(r["day"] for r in dates.orderBy(F.desc("day")).limit(recent_days).collect())
    starts = [dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in recent]
    merge_batches(state, lines.where(loaded.isNull() | (loaded < starts[0])) if starts else lines)
    for start in starts + starts[:1]:
        merge_batches(state, lines.where((loaded >= start) & (loaded < start + dt.timedelta(days=1))))
    return read_popularity(spark, state)


POPULARITY_UPSERT_SQL = """
SELECT product_id, COUNT(DISTINCT customer_id) AS popularity, MIN(invoice_ts) AS first_seen
FROM invoice_lines WHERE quantity > 0 AND customer_id IS NOT NULL
GROUP BY product_id
"""
