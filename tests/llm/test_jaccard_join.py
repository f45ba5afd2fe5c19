import itertools
import random
import re

import numpy as np
import pytest

from orrery.llm import jaccard_join
from orrery.llm.components import components
from orrery.llm.jaccard_join import LEVEL_SLOTS, Threshold, _levels_of, similar_groups, similar_links


def shingles(rows, size):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else set()
        sets.append(grams or ({tuple(words)} if words else set()))
    return sets


def brute_force(rows, size, numerator, denominator):
    """Union-find over every pair of texts."""
    sets = shingles(rows, size)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and denominator * len(sets[i] & sets[j]) >= numerator * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            groups.setdefault(find(i), []).append(doc)
    return sorted(
        ((doc, len(sets[i]), min(groups[find(i)]) if find(i) in groups else None) for i, (doc, _) in enumerate(rows)), key=repr
    )


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        at = rng.randrange(len(words))
        kind = rng.random()
        if kind < 0.6:
            words[at] = f"new{rng.randrange(10**6)}"
        elif kind < 0.8:
            words.insert(at, f"more{rng.randrange(10**6)}")
        elif len(words) > 1:
            del words[at]
    return words


def made_up_texts(seed):
    """Texts with near copies around the threshold, copies of copies, shared passages and odd rows."""
    rng = random.Random(seed)
    common = [f"w{rng.randrange(40)}" for _ in range(60)]
    rows = []
    for _ in range(8):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([5, 20, 60, 150, 400]))]
        for _ in range(rng.choice([1, 3, 30])):
            text = edited(rng, base, rng.randrange(0, 1 + len(base) // 20))
            rows.append(" ".join(text))
            if rng.random() < 0.3:
                rows.append("  ".join(edited(rng, text, 1)).upper())
    for _ in range(40):
        own = [f"o{rng.randrange(10**6)}" for _ in range(rng.randrange(0, 25))]
        rows.append(" ".join(own[:5] + common + own[5:]))
    rows += [None, "", " \t\n", "one", "ONE", "one two", "two one", "one two three", "x " * 500, "x " * 90]
    rng.shuffle(rows)
    return [(i * 3 + 1, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize("seed, size, numerator, denominator", [(1, 3, 90, 100), (2, 3, 90, 100), (3, 5, 8, 10)])
def test_groups_equal_brute_force(spark, seed, size, numerator, denominator):
    rows = made_up_texts(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_groups(docs, size=size, threshold=Threshold(numerator, denominator)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, size, numerator, denominator)


def test_links_equal_brute_force(spark):
    rows = made_up_texts(2)
    names = {}
    for (doc, _), own in zip(rows, shingles(rows, 3)):
        if own:
            names[frozenset(own)] = min(doc, names.get(frozenset(own), doc))
    want = {
        (min(names[x], names[y]), max(names[x], names[y]))
        for x, y in itertools.combinations(names, 2)
        if 10 * len(x & y) >= 9 * len(x | y)
    }
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in similar_links(docs, size=3, threshold=Threshold(9, 10)).collect()]
    assert len(want) > 100 and sorted(got) == sorted(want)


def test_low_threshold_with_a_size_class_between(spark):
    common = [f"w{i}" for i in range(130)]
    rows = [(1, " ".join(common)), (2, " ".join(common[:77]))]
    # Texts that link with nothing make all the words above frequent.
    for i in range(520):
        own = [f"o{i}x{j}" for j in range(20)]
        rows.append((10 + i, " ".join(own + [common[(5 * i + j) % 130] for j in range(5)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r["component"] for r in similar_groups(docs, size=1, threshold=Threshold(4, 10)).collect()}
    assert got == {i: 1 if i == 2 else i for i, _ in rows}


def test_groups_stay_exact_when_the_frequency_table_is_full(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "LEVEL_SLOTS", 1 << 8)
    rows = made_up_texts(4)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_groups(docs, size=3, threshold=Threshold(9, 10)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, 3, 9, 10)


def test_repeated_and_null_ids_and_clashing_columns(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text), (5, text), (5, "another text altogether here"), (None, text), (None, "alone"), (9, text + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "1 as n", "2 as id", "3 as component", "4 as row"
    )
    got = similar_groups(docs, size=3, threshold=Threshold(9, 10)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, 3, 9, 10)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    rows = chain + star + [(3, 3), (None, 4), (260, 7), (50, 40), (40, 50)]
    rng.shuffle(rows)
    got = dict(map(tuple, components(spark.createDataFrame(rows, "a long, b long")).collect()))
    want = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 261)]} | {40: 40, 50: 40}
    assert got == want


def test_two_levels_share_a_byte():
    table = np.array([0x21, 0xF0], dtype=np.uint8)
    assert _levels_of(np.array([0, 1, 2, 3, LEVEL_SLOTS + 1], dtype=np.uint64), table).tolist() == [1, 2, 0, 15, 2]
