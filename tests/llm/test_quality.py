import random
import re

import numpy as np
import pyarrow as pa
import pytest

from orrery.llm.boosted_trees import fit_trees
from orrery.llm.quality import COUNTS, fit_quality, judge_quality, text_statistics


def counted(text):
    """The counts, one text at a time and by their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    duplicate = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicate, len(repeated)


def odd_texts():
    rng = random.Random(7)
    parts = ["a", "b", "A", "é", "\U0001f600", " ", "  ", "\n", "\r\n", "\t", "#", "a b c", "line one\n", "| x |\n", " ", "\x1c"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(60))) for _ in range(400)]
    return [None, "", " ", "\n\n", *texts, "same line\n" * 300, ""]


def test_counts_equal_their_definitions():
    texts = odd_texts()
    counts, features = text_statistics(pa.array(texts))
    assert [tuple(c) for c in counts.tolist()] == [counted(t or "") for t in texts]
    assert np.isfinite(features).all()


def test_trees_learn_and_keep_to_their_constraints():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 1] > 1) | (rng.random(4000) < 0.05)).astype(float)
    trees = fit_trees(x[:3000], y[:3000], [1, 0, -1])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.85
    for feature, sign in ((0, 1), (2, -1)):
        probe = np.repeat(rng.normal(size=(50, 3)), 40, axis=0)
        probe[:, feature] = np.tile(np.linspace(-3, 3, 40), 50)
        steps = np.diff(trees.score(probe).reshape(50, 40), axis=1)
        assert (sign * steps >= -1e-12).all()


def made_up_documents():
    """Good texts of many words and bad ones full of symbols."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200))]
        good = i % 3 > 0
        rows.append((i, " ".join(w if good or rng.random() < 0.4 else w + "%%%" for w in words)))
        if i % 2:
            labels.append((i, int(good)))
    return rows, labels


def test_verdicts_on_documents_without_labels(spark):
    rows, labels = made_up_documents()
    docs = spark.createDataFrame(rows + [(None, None), (1, ""), (2, "w " * 100)], "doc_id long, text string")
    labelled = spark.createDataFrame(labels + [(None, 1), (3, None), (5, 7)], "doc_id long, quality int")
    model = fit_quality(docs, labelled)
    got = docs.select("doc_id", judge_quality(docs.text, model).alias("q")).select("doc_id", "q.*").collect()
    for r in got[: len(rows)]:
        if not r["doc_id"] % 2:
            assert r["kept"] == (r["doc_id"] % 3 > 0)
    assert all(r["base_failed"] and not r["kept"] for r in got[len(rows) :])
    assert got[-1][1 : 1 + len(COUNTS)] == (100, 100, 0, 0, 100)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_without_both_labels_the_limits_decide(spark, labels):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "short")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r[0] for r in docs.select(judge_quality(docs.text, model).kept).collect()] == [True, False]
    assert docs.limit(0).select(judge_quality(docs.text, model).kept).collect() == []
