"""Where jobs keep the tables they write and the state they resume from.

Everything goes under the folder the cluster names in ``spark.checkpoint.dir``,
which must be visible to every executor. Each run of a job writes to a folder
of its own below the job's, so a result that was returned earlier stays
readable whatever runs later. A job that builds on its earlier runs keeps its
state in the job's folder and only ever adds to it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def state_dir(spark: SparkSession, job: str, input_key: str) -> str:
    """The folder that all runs of a job over one input share."""
    digest = hashlib.sha1(input_key.encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/orrery/{job}/{digest}"


def job_dir(spark: SparkSession, job: str, input_key: str) -> str:
    """A new folder for one run of a job over one input."""
    return f"{state_dir(spark, job, input_key)}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the table read back.

    Reading back cuts the lineage, so later steps start from the written
    files rather than recomputing the plan after an executor is lost.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` evaluated once, written to a folder of its own and read back."""
    path = f"{shared_root(df.sparkSession)}/orrery/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
