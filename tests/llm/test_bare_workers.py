"""Workers need not have this package: what runs on them is sent along."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[2])

@F.udf("boolean")
def has_package(_):
    import importlib.util
    return importlib.util.find_spec("orrery") is not None

assert not spark.range(1).select(has_package("id")).first()[0]
import corpus_pipeline
from orrery.llm import jobs
from orrery.plans import kcenter_jobs
tables = sys.argv[3]
assert jobs.encoded_documents(spark, tables).count() == jobs.token_files(spark, tables).count() == 200
documents = spark.read.parquet(f"{tables}/documents.parquet")
assert jobs.conversation_repairs(spark.read.parquet(f"{tables}/conversations.parquet")).agg(F.sum("cost")).first()[0] is not None
assert kcenter_jobs.kcenter_coreset_centers(spark, tables).count()
assert corpus_pipeline.run(spark, tables).count()
print("all passed")
"""


def test_jobs_on_workers_without_the_package(tmp_path):
    root = Path(__file__).parents[2]
    path = os.pathsep.join(p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and Path(p).resolve() != root)
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    command = [sys.executable, "-c", SCRIPT, str(root), str(tmp_path / "shared"), tables]
    done = subprocess.run(command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": path}, capture_output=True, text=True)
    assert "all passed" in done.stdout, done.stderr[-3000:]
