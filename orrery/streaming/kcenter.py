"""Outlier-tolerant k-center over a pickup stream in bounded memory.

Each micro-batch is reduced to a weighted coreset of k + z + 1
farthest-first picks (weights count the batch points nearest to each pick).
The stored summary is the union of the batch coresets; when it grows past
``cap`` rows it is reduced again by a weighted farthest-first traversal of
itself, summing the weights onto the picks. The summary therefore never
exceeds ``cap + k + z + 1`` rows however long the stream runs, and every
batch re-solves the centers on it with the coreset solver (alpha = 2).

State lives in one folder per batch id next to the stream checkpoint, so a
restarted stream continues from the last committed summary and a retried
batch overwrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import cover, traversal
from orrery.sources.points import valid_points
from orrery.streaming.jobs import PICKUP_SCHEMA, landing_stream, run_available

SUMMARY_COLUMNS = ["shard", "pick_rank", "point_id", "x", "y", "weight"]


def _last_summary(spark: SparkSession, state: str, before: int) -> DataFrame | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(state)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    ids = sorted(
        int(s.getPath().getName().split("=")[1])
        for s in fs.listStatus(jvm_path)
        if s.getPath().getName().startswith("batch=") and fs.exists(
            spark._jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")
        )
    )
    ids = [i for i in ids if i < before]
    if not ids:
        return None
    return spark.read.parquet(f"{state}/batch={ids[-1]:012d}")


def reduce_summary(summary: DataFrame, m: int) -> DataFrame:
    """A weighted coreset of ``m`` picks of a summary, weights summed onto the picks."""
    picks = traversal.traverse_groups(
        summary.withColumn("_one", F.lit(0)), ["_one"], m, key="point_id", weight="weight"
    )
    return picks.select(F.lit(0).alias("shard"), "pick_rank", "point_id", "x", "y", "weight")


def streaming_kcenter(
    spark: SparkSession, landing: str, out_dir: str, checkpoint: str, k: int, z: int, cap: int | None = None,
    files_per_batch: int = 1,
) -> None:
    m = k + z + 1
    cap = cap or 8 * m
    pts = valid_points(landing_stream(spark, landing, PICKUP_SCHEMA, files_per_batch).select("point_id", "features"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        fresh = traversal.traverse_groups(
            batch.select("point_id", "x", "y").withColumn("shard", F.lit(batch_id + 1)), ["shard"], m
        ).select(*SUMMARY_COLUMNS)
        prev = _last_summary(session, f"{out_dir}/summary", batch_id)
        union = fresh if prev is None else prev.select(*SUMMARY_COLUMNS).unionByName(fresh)
        if union.count() > cap:
            union = reduce_summary(union, m)
        path = f"{out_dir}/summary/batch={batch_id:012d}"
        union.write.mode("overwrite").parquet(path)
        summary = session.read.parquet(path)
        if summary.count() == 0:
            return
        sol = cover.solve_coreset(summary, k, z, alpha=2.0)
        rows = [(batch_id, i, c[0], [c[1], c[2]]) for i, c in enumerate(sol.centers)]
        session.createDataFrame(
            rows, "batch_id bigint, center_rank int, point_id bigint, features array<double>"
        ).write.mode("overwrite").parquet(f"{out_dir}/centers/batch={batch_id:012d}")

    run_available(pts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
