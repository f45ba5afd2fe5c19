import numpy as np
import pytest

from orrery.llm import embedding_links
from orrery.llm.embedding_links import linked_embeddings, similar_pairs


def brute_force(rows, threshold):
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    d = max(len(v) for _, v in rows if v)
    x = np.zeros((len(rows), d))
    for i in usable:
        x[i, : len(rows[i][1])] = rows[i][1]
        x[i] /= np.abs(x[i]).max()
        x[i] /= np.linalg.norm(x[i])
    link = np.zeros((len(rows), len(rows)), dtype=bool)
    link[np.ix_(usable, usable)] = (x[usable] @ x[usable].T) >= threshold
    np.fill_diagonal(link, False)
    reach = link | np.eye(len(rows), dtype=bool)
    while True:
        more = (reach.astype(np.float32) @ reach.astype(np.float32)) > 0
        if (more == reach).all():
            break
        reach = more
    out = []
    for i, (own, _) in enumerate(rows):
        ids = [rows[j][0] for j in np.flatnonzero(reach[i]) if rows[j][0] is not None]
        out.append((own, int(link[i].sum()), min(ids) if ids else None))
    return sorted(out, key=repr)


def made_up_vectors(seed, n, d):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, d))
    x = centres[rng.integers(0, 6, n)] + rng.normal(size=(n, d)) * rng.choice([0.05, 0.3, 0.6, 2.0], (n, 1))
    x[n // 2 : n // 2 + n // 10] = x[0]
    return [(int(i), v) for i, v in zip(rng.permutation(n), x.tolist())]


@pytest.mark.parametrize("tile, d, threshold", [(4096, 24, 0.9), (50, 24, 0.9), (60, 2, 0.95)])
def test_links_equal_brute_force(spark, monkeypatch, tile, d, threshold):
    monkeypatch.setattr(embedding_links, "TILE", tile)
    monkeypatch.setattr(embedding_links, "BLOCK", 32)
    rows = made_up_vectors(1, 600, d)
    rows += [(700, None), (701, []), (702, [0.0] * d), (703, [float("nan")] + [1.0] * (d - 1)), (704, [None] * d)]
    rows += [(705, [float("inf")] * d), (5, rows[0][1]), (None, rows[1][1]), (706, rows[2][1][:-1]), (707, [1e-200] * d), (708, [3.0] * d)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS row", "2 AS key", "3 AS id")
    got = linked_embeddings(vectors, threshold).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, threshold)


def test_bounds_drop_no_pair():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 50)) * np.linspace(2, 0.1, 50)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for threshold in (0.3, 0.6, 0.99):
        i, j = similar_pairs(x[:200], x[100:], threshold)
        assert set(zip(i.tolist(), j.tolist())) == set(zip(*map(list, np.nonzero(x[:200] @ x[100:].T >= threshold))))


def test_empty_table(spark):
    assert linked_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
