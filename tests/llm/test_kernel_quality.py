import numpy as np
import pytest
from pyspark.sql import functions as F

from orrery.llm.kernel_quality import fit_kernel, isotonic, kernel_score, statistics
from tests.llm.test_quality import made_up_documents


def test_isotonic_pools_what_falls():
    got = isotonic(np.array([0.0, 0.6, 0.2, 0.2, 0.9, 0.8]), np.array([1, 1, 1, 2, 1, 1]))
    assert np.allclose(got, [0, 0.3, 0.3, 0.3, 0.85, 0.85])


def test_scores_on_documents_without_labels(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame([(*r, "x") for r in rows] + [(None, None, "x"), (1, "", "x")], "doc_id long, text string, label string")
    labelled = spark.createDataFrame(labels + [(None, 1), (3, None), (5, 7)], "doc_id long, quality int")
    measured = docs.select("doc_id", statistics(docs.text).alias("x"))
    model = fit_kernel(measured, labelled)
    got = measured.select("doc_id", kernel_score(F.col("x"), model)).collect()
    assert all(0 <= score <= 1 for _, score in got)
    unseen = [(score >= 0.5) == (i % 3 > 0) for i, score in got[: len(rows)] if not i % 2]
    assert len(unseen) == 300 and np.mean(unseen) > 0.97
    assert (np.diff(model.levels) >= 0).all()


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)])
def test_without_both_labels_all_score_alike(spark, labels, score):
    docs = spark.createDataFrame([(1, "one text"), (2, None)], "doc_id long, text string")
    measured = docs.select("doc_id", statistics(docs.text).alias("x"))
    model = fit_kernel(measured, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r[0] for r in measured.select(kernel_score(F.col("x"), model)).collect()] == [score, score]
    assert measured.limit(0).select(kernel_score(F.col("x"), model)).collect() == []
