"""Readers for the Parquet tables the jobs run on.

Every reader takes the folder that holds the tables; nothing here names a
particular data set. Column selection and filters applied downstream are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_COLUMNS = [
    "invoice_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "loaded_at",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def read_invoice_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_text")


def read_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "product_catalog")


def read_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pickups")


def read_pickup_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pickup_text")


def read_demand_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "demand_sites")


def read_depots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "depots")


def read_pickup_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pickup_devices")
