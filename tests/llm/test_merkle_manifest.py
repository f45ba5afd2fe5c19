import hashlib
import random

import pytest

from orrery.llm.merkle_manifest import build_manifest, verify

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, node int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def climb(nodes, at):
    """The root over ``nodes``, and what stands before and after the node on each level."""
    sides = []
    while len(nodes) > 1:
        first = at // 16 * 16
        run = nodes[first : first + 16]
        sides.append(("".join(run[: at - first]), "".join(run[at - first + 1 :])))
        nodes, at = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], sides


def expected(rows, now):
    """Every leaf's (id, leaf, group's digest, proof, folded root), by the definition."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, digest(r)))
    tops = [climb([digest(r) for r in groups[name]], 0)[0] for name in names]
    out = []
    for k, name in enumerate(names):
        leaves = [digest(r) for r in groups[name]]
        for i, row in enumerate(groups[name]):
            sides = climb(leaves, i)[1] + climb(tops, k)[1]
            folded = digest(now(row))
            for before, after in sides:
                folded = sha(before + folded + after)
            out.append((row[0], leaves[i], tops[k], sha("".join(a + b for a, b in sides)), folded))
    return climb(tops, 0)[0], out


def made_up_rows():
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "a", "a", "é", "", None]), rng.choice(["Text", "", None, "Ünï"]) , "x", 1) for i in range(700)]
    rows += [(1000 + i, f"only-{i:02d}", f"T{i}", None, None) for i in range(40)]
    return rows


def test_proofs_equal_the_definition(spark):
    rows = made_up_rows()
    changed = lambda row: (*row[:2], "changed") if row[0] % 7 == 0 else row
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), COLUMNS)
    root, want = expected(rows, changed)
    assert manifest.root == root
    now = spark.createDataFrame([(*changed(r)[:3], "y", 2) for r in rows], SCHEMA)
    got = [tuple(r) for r in verify(now, manifest, COLUMNS).collect()]
    assert sorted(got) == sorted((*w, w[-1] == root) for w in want)
    assert sum(not g[-1] for g in got) == sum(r[0] % 7 == 0 for r in rows)


def test_missing_unknown_and_repeated_rows(spark):
    rows = [(1, "a", "one"), (2, "a", "two"), (2, "b", "two"), (None, "b", None), (5, "c", "same"), (5, "c", "same")]
    schema = "doc_id long, source string, text string"
    manifest = build_manifest(spark.createDataFrame(rows, schema), COLUMNS)
    found = verify(spark.createDataFrame(rows[1:], schema), manifest, COLUMNS).collect()
    assert len(found) == 6 and [r["id"] for r in found if not r["verified"]] == [1]
    more = verify(spark.createDataFrame([*rows, (9, "z", "new")], schema), manifest, COLUMNS).where("not verified").collect()
    assert [(r["id"], r["leaf"], r["folded_root"]) for r in more] == [(9, None, None)]


@pytest.mark.parametrize("count", [0, 1])
def test_tables_without_a_tree(spark, count):
    docs = spark.createDataFrame([(1, "a", "one")], "doc_id long, source string, text string").limit(count)
    manifest = build_manifest(docs, COLUMNS)
    assert manifest.root == (digest((1, "a", "one")) if count else None)
    assert [r["verified"] for r in verify(docs, manifest, COLUMNS).collect()] == [True] * count
