"""The corpus jobs on whole tables, every column against a plain version of its definition."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orrery.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def tokenizer(name):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    own.no_truncation()
    own.no_padding()
    return own


def components(nodes, links):
    """The smallest node that each one reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            root[n] = root[root[n]]
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_similar_documents(spark, tables, texts):
    sets, holders = {}, {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
        for shingle in sets[i]:
            holders.setdefault(shingle, []).append(i)
    shared = {}
    for own in holders.values():
        for k, a in enumerate(own):
            for b in own[k + 1 :]:
                shared[a, b] = shared.get((a, b), 0) + 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 90 * (len(sets[a]) + len(sets[b]) - n)]
    found = components(texts, links)
    got = jobs.similar_documents(spark, tables).select("doc_id", "n_shingles", "component_id")
    assert rows(got) == sorted((i, len(sets[i]), found[i]) for i in texts)


def test_token_files(spark, tables, texts):
    want, start, encoder = [], 0, tokenizer("word_bpe_49k.json")
    for i in sorted(texts):
        ids = [*encoder.encode(texts[i], add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert rows(jobs.token_files(spark, tables)) == want


def test_encoded_documents(spark, tables, texts):
    encoder, want = tokenizer("byte_bpe_50k.json"), []
    for i, text in texts.items():
        ids = encoder.encode(text, add_special_tokens=False).ids
        want.append((i, len(ids), sha(",".join(map(str, ids))), sha(encoder.decode(ids, skip_special_tokens=False))))
    assert rows(jobs.encoded_documents(spark, tables)) == sorted(want)


def test_secrets_that_patterns_find(spark, tables, texts):
    keyword = "|".join("".join(f"[{c}{c.upper()}]" for c in k) for k in ("password", "passwd", "secret", "token"))
    assign = re.compile(rf"""(?:{keyword}|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = {}
    for i, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        listed = [f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans)]
        want[i] = (*(sum(k == kind for _, k, _ in spans) for kind in range(3)), sha(",".join(listed)), listed)
    for r in jobs.secrets_in_documents(spark, tables).collect():
        counts = (r["n_assign"], r["n_access"], r["n_hex"], r["base_sha256"])
        assert counts == want[r["doc_id"]][:4]
        assert [s for s in r["spans"].split(",") if s and not s.startswith("network")] == want[r["doc_id"]][4]


def test_embedding_groups(spark, tables):
    vectors = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    usable = [i for i, v in vectors.items() if v and None not in v and np.isfinite(v).all() and any(v)]
    by_length = {}
    for i in usable:
        by_length.setdefault(len(vectors[i]), []).append(i)
    links = []
    for own in by_length.values():
        x = np.array([vectors[i] for i in own], dtype=float)
        x /= np.sqrt((x * x).sum(axis=1))[:, None]
        links += [(own[a], own[b]) for a, b in np.argwhere(np.triu(x @ x.T >= 0.9, 1))]
    found, degree = components(vectors, links), dict.fromkeys(vectors, 0)
    for pair in links:
        for i in pair:
            degree[i] += 1
    assert rows(jobs.embedding_groups(spark, tables)) == sorted((i, degree[i], found[i], found[i] == i) for i in vectors)


def test_quality_counts(spark, tables, texts):
    for r in jobs.document_quality(spark, tables).collect():
        text = texts[r["doc_id"]]
        words, lines = WORD.findall(text), text.split("\n")
        places = {}
        for k in range(len(words) - 2):
            places.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + j for own in places.values() if len(own) > 1 for k in own for j in range(3)}
        seen, duplicate = set(), 0
        for line in lines:
            duplicate += bool(WORD.search(line)) and line in seen
            seen.add(line)
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicate, len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == counts
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


@pytest.mark.parametrize("job, label, limit", [(jobs.document_toxicity, "toxic", 0.5), (jobs.quality_scores, "quality", 0.3)])
def test_learned_scores_on_held_out_labels(spark, tables, texts, job, label, limit):
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    found = job(spark, tables).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in found)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= limit) for r in found)
    held = [r["predicted"] == labels[r["doc_id"]] for r in found if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert np.mean(held) > 0.9
