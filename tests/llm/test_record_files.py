import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orrery.llm.record_files import frame, read_token_files, unframe, with_starts, write_token_files


@pytest.fixture(scope="module")
def description():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_records_read_back_in_order_and_shuffled(spark, description):
    texts = ["Some words, and more.", None, "", "  ", "naïve ΑΣ <|endoftext|> x", "word " * 30000, "again"]
    rows = [((i * 7) % 40, texts[i % len(texts)]) for i in range(60)] + [(None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "'x' AS file", "2 AS start")
    index = write_token_files(docs.repartition(5), description, end_id=2)
    placed = with_starts(index)
    back = read_token_files(placed).orderBy("start").collect()
    shuffled = read_token_files(placed.orderBy(F.xxhash64("start"))).collect()
    assert sorted(shuffled, key=lambda r: r["start"]) == back
    assert [r["doc_id"] for r in back] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    whole = Tokenizer.from_str(description)
    start, got, want = 0, [], []
    for r in back:
        assert r["start"] == start
        start += r["n_tokens"]
        assert len(r["ids"]) == 4 * r["n_tokens"]
        got.append((r["doc_id"] or -1, r["ids"]))
    for doc, text in rows:
        want.append((doc or -1, np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
    assert sorted(got) == sorted(want)


def test_damage_is_noticed():
    record = frame(b"\x01\x00\x02\x00")
    assert unframe(record) == b"\x01\x00\x02\x00"
    # Corrupted on purpose, one byte at a time.
    for at in range(len(record)):
        with pytest.raises(ValueError):
            unframe(record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :])
    with pytest.raises(ValueError):
        unframe(record[:-1])
    assert zlib.crc32(b"\x01\x00\x02\x00").to_bytes(4, "little") not in record


def test_empty_table(spark, description):
    index = write_token_files(spark.createDataFrame([], "doc_id long, text string"), description, end_id=2)
    assert read_token_files(with_starts(index)).collect() == []
