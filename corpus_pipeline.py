"""Prepare a document corpus for training a language model, in five stages.

Each stage is a function of the session, the documents so far and the folder
with the other tables. Its result is written as Parquet and read again as the
next stage's documents. All stages but the last return the documents' columns,
others than the five usual ones included and unchanged.

Every stage takes an empty table and gives an empty one. A null text counts as
empty: the first stage leaves it out; the later ones, given one all the same,
keep it, but mixing repeats no document of a source without any text. Null
sources are a source of their own.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions import ship_by_value, shipped
from orrery.llm.bpe import ByteLevelCodec
from orrery.llm.jaccard_join import similar_groups
from orrery.llm.poisson_mixing import mix_sources, tempered_weights
from orrery.llm.quality import fit_quality, judge_quality
from orrery.llm.secret_scan import fit_network, redacted
from orrery.llm.tables import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject. The rules learn from the folder's ``labels``."""
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(judge_quality(F.col("text"), model)["kept"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word shingles.

    Documents are told apart by a number of their own, so rows that repeat an
    id are near copies like any others. The numbers depend on how the files are
    split among tasks, so they are written once and never made again.
    """
    # Longer than any column's name, so it is none of them.
    row = "_" * (1 + max(map(len, docs.columns)))
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_groups(numbered, id_column=row)
    copies = groups.where("id <> component").select(F.col("id").alias(row))
    return numbered.join(copies, row, "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a placeholder; every document stays."""
    text = redacted(F.col("text"), fit_network(docs))
    cleaned = docs.withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs as much as the square root of its size, in random order."""
    return mix_sources(docs, tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document, with its id and source."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = shipped(spark, ByteLevelCodec(file.read()))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([i.view("int32") for i in codec().encode(texts)], pa.list_(pa.int32()))

    return docs.select("doc_id", "source", ids("text").alias("ids"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs


ship_by_value(__name__)
