import math
from collections import Counter

import pytest

from orrery.llm import poisson_mixing
from orrery.llm.poisson_mixing import mix_sources, tempered_weights


def inverse_poisson(rate, u):
    k, p = 0, math.exp(-rate)
    total = p
    while total <= u:
        k += 1
        p *= rate / k
        total += p
    return k


@pytest.fixture
def docs(spark):
    rows = [(i, "x" * (1 + i % 7), "big" if i % 3 else ("small" if i % 2 else None)) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.mark.parametrize("limit", [100_000, 0])
def test_counts_equal_inversion_of_the_distribution(spark, docs, monkeypatch, limit):
    monkeypatch.setattr(poisson_mixing, "BROADCAST_SOURCES", limit)
    share = {"big": 1.0, "small": 2.0, None: 5.0}
    weights = spark.createDataFrame(list(share.items()), "source string, weight double")
    got = Counter(r["doc_id"] for r in mix_sources(docs, weights, epochs=2.0).collect())
    rows = docs.selectExpr("*", "shiftrightunsigned(xxhash64(xxhash64(doc_id, text), 0), 11) * pow(2D, -53) AS u").collect()
    size = Counter()
    for r in rows:
        size[r["source"]] += len(r["text"])
    for r in rows:
        rate = 2.0 * sum(size.values()) * share[r["source"]] / sum(share.values()) / size[r["source"]]
        assert got[r["doc_id"]] == inverse_poisson(rate, r["u"])


def test_shares_meet_their_targets(spark, docs):
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights).collect()
    chars = Counter()
    for r in mixed:
        chars[r["source"]] += len(r["text"])
    assert set(chars) == {"big", "small"}
    assert abs(chars["big"] / sum(chars.values()) - 0.5) < 0.05


def test_high_rates_and_odd_rows(spark):
    rows = [(1, "a" * 10, "s"), (1, "a" * 10, "s"), (None, None, "s"), (2, "", "none"), (3, "b" * 9000, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 AS key", "2 AS copy", "3 AS weight", "4 AS cdf"
    )
    weights = spark.createDataFrame([("s", 1.0), ("none", 1.0), ("t", 0.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert mixed.columns == docs.columns
    counts = Counter(r["doc_id"] for r in mixed.collect())
    # About 9020 / 2 / 20 copies of each of the three rows of "s".
    assert set(counts) == {1, None} and counts[1] % 2 == 0
    assert all(150 < n < 310 for n in (counts[1] / 2, counts[None]))


def test_a_tiny_source_with_a_huge_rate(spark):
    docs = spark.createDataFrame([(1, "ab", "tiny"), (2, "x" * 1_999_998, "large")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("tiny", 1.0)], "source string, weight double")
    mixed = mix_sources(docs, weights)
    assert abs(mixed.count() - 1_000_000) < 12_000


def test_empty_table(spark, docs):
    empty = docs.limit(0)
    assert mix_sources(empty, tempered_weights(empty)).collect() == []
