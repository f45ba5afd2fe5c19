"""Intermediate tables of the corpus operators, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orrery.storage import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for every call, so no run overwrites what another one still reads."""
    return f"{shared_root(spark)}/orrery/llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back.

    Later steps start from the files, so neither a lost executor nor a second
    reader computes the plan behind them again.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
