import gzip
import time

import pytest

from orrery.llm.record_files import open_store
from orrery.llm.warc import derive, digest, parse_record, plain_text, write_derivatives

PAGE = """<!DOCTYPE html><html lang="de"><head><title>Ein &amp; Zwei</title><style>p{color:red}</style>
<script>var t="</p>";</script></head><body><!-- note --><p>Grüße   an<b>alle</b></p><a href="x">mehr</a>
1 &lt; 2<br>Ende</body></html>"""


def test_plain_text():
    assert plain_text(PAGE) == "Ein & Zwei\nGrüße analle\nmehr\n1 < 2\nEnde"
    assert plain_text("a < b and <p unclosed") == "a < b and <p unclosed"
    assert plain_text("<script>never closed") == plain_text("") == ""


@pytest.mark.parametrize("part", ["<title>", "<a ", "<html ", "<p ", "<a href ", "<script>", "<a <p>", "<!--", "</title"])
def test_long_pages_of_broken_markup(part):
    start = time.process_time()
    derive("", "", "", "", part * (1_000_000 // len(part)))
    derive("", "", "", "", part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - start < 5


def test_records_link_to_their_source(spark):
    rows = [
        ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "Server: x\r\nETag: \"1\"", PAGE),
        ("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "Server: x\r\nETag: \"1\"", PAGE),
        ("<urn:uuid:2>", "http://b.example/\r\nX-Split: 1", None, None, None),
        (None, None, None, None, "<p>" + "long " * 50000),
    ]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, html string")
    index = write_derivatives(responses.selectExpr("*", "1 AS file", "2 AS offset").repartition(3)).collect()
    assert len(index) == 2 * len(rows)
    texts = {}
    for r in index:
        store, path = open_store(r["file"])
        with store.open_input_file(path) as f:
            headers, block = parse_record(gzip.decompress(f.read_at(r["length"], r["offset"])))
        assert headers["WARC-Type"] == r["record_type"] and headers["WARC-Record-ID"] == r["record_id"]
        assert headers.get("WARC-Refers-To") == r["refers_to"] == (r["source_id"] or None)
        assert headers["WARC-Block-Digest"] == r["block_digest"] == digest(block)
        assert "X-Split" not in headers
        texts.setdefault((r["source_id"], r["record_type"]), set()).add((r["record_id"], block.decode()))
    (own, text), = texts["<urn:uuid:1>", "conversion"]
    (_, facts), = texts["<urn:uuid:1>", "metadata"]
    assert text == plain_text(PAGE)
    assert f"conversion-record: {own}" in facts and "source-header: Server: x" in facts
    assert f"source-payload-digest: {digest(PAGE.encode())}" in facts and "title: Ein & Zwei" in facts
    assert {t for _, t in texts["<urn:uuid:2>", "conversion"]} == {""}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "record_id string, target_uri string, date string, http_headers string, html string")
    assert write_derivatives(empty).collect() == []
