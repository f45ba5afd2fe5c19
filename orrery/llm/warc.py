"""Derive plain-text and metadata records from archived web responses (WARC 1.1).

Each response gets two new records. The conversion record holds the page's
plain text, the metadata record its facts as ``name: value`` lines. Both name
the response they refer to and keep its address and date; the metadata also
lists the source's own headers and digests and names the conversion, so every
derivative can be traced back. Record ids are derived from the response's id,
which makes a repeated run write the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.record_files import open_store
from orrery.llm.tables import new_folder

NAMES = uuid.UUID("6f2b5c1e-0d4a-5f5e-9a51-3c7d7c1b2a90")
HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)", re.S | re.I)
BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|head|body|nav|header|footer|section|article|pre|blockquote)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title", re.I)
HTML, LANGUAGE = re.compile(r"<html\b[^>]*", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK, ADDRESS = re.compile(r"<a\b[^>]*", re.I), re.compile(r"\bhref\s*=", re.I)
GAPS = re.compile(r"[^\S\n]+")
LINES = re.compile(r" ?\n[ \n]*")

INDEX_SCHEMA = (
    "source_id string, target_uri string, record_type string, record_id string, refers_to string, concurrent_to string, "
    "block_digest string, content_length long, n_chars long, file string, offset long, length long"
)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_uri(source_id: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMES, f'{kind}\n{source_id}')}>"


def _without(tags: re.Pattern, by: str, page: str) -> str:
    """Replace tags. Those behind the last ``>`` don't end, and looking for their ends would take long on many of them."""
    end = page.rfind(">") + 1
    return tags.sub(by, page[:end]) + page[end:]


def _title(page: str) -> str:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and TITLE_END.search(page, start.end())
    return html.unescape(page[start.end() : end.start()]) if end else ""


def plain_text(page: str) -> str:
    """What a reader sees of a page, one line per block. Broken markup is read as far as it goes."""
    text = _without(BREAKS, "\n", HIDDEN.sub(" ", page))
    text = html.unescape(_without(TAG, "", text))
    return LINES.sub("\n", GAPS.sub(" ", text)).strip()


def _one_line(value: str) -> str:
    return re.sub(r"\s+", " ", value).strip()


def record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A whole record: version, headers, block, and the two line ends behind it."""
    lines = "".join(f"{name}: {_one_line(value)}\r\n" for name, value in headers if value)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def derive(source_id: str, uri: str, date: str, headers: str, page: str) -> list[tuple[str, str, str, bytes, int]]:
    """``(type, record id, concurrent record, record, characters of text)`` of a response's two derivatives."""
    payload = page.encode()
    text = plain_text(page)
    conversion, metadata = record_uri(source_id, "conversion"), record_uri(source_id, "metadata")
    root = HTML.search(page)
    language = root and LANGUAGE.search(root[0])
    facts = [
        ("source-payload-digest", digest(payload)),
        ("source-length", str(len(payload))),
        ("title", _title(page)),
        ("language", language[1] if language else ""),
        ("outlinks", str(sum(bool(ADDRESS.search(link[0])) for link in LINK.finditer(page)))),
        ("conversion-record", conversion),
        *(("source-header", line) for line in headers.splitlines()),
    ]
    blocks = {
        "conversion": (conversion, "", "text/plain; charset=utf-8", text.encode()),
        "metadata": (
            metadata, conversion, "application/warc-fields",
            "".join(f"{name}: {_one_line(value)}\r\n" for name, value in facts if value.strip()).encode(),
        ),
    }
    out = []
    for kind, (own, beside, content, block) in blocks.items():
        fields = [
            ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source_id), ("WARC-Concurrent-To", beside),
            ("WARC-Target-URI", uri), ("WARC-Date", date), ("WARC-Block-Digest", digest(block)), ("Content-Type", content),
        ]
        out.append((kind, own, beside, record(fields, block), len(text) if kind == "conversion" else 0))
    return out


def write_derivatives(responses: DataFrame, folder: str | None = None) -> DataFrame:
    """Write both derivatives of every response to ``.warc.gz`` files, and return an index row for each record.

    ``responses`` has the columns ``record_id``, ``target_uri``, ``date``,
    ``http_headers`` and ``html``; others are ignored. Nulls count as empty: a
    page without markup gives an empty conversion, and a response without an id
    gets records that refer to nothing. Repeated rows give repeated records with
    equal ids. An empty table gives an empty index.

    Every record is a gzip member of its own, so ``offset`` and ``length`` are
    all that a reader needs. The index lists only files of finished tasks; one
    left by a lost task is never read.
    """
    spark = responses.sparkSession
    folder = folder or new_folder(spark, "warc")
    wanted = ("record_id", "target_uri", "date", "http_headers", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, offset = None, 0
        names = [part.split()[0] for part in INDEX_SCHEMA.split(", ")]
        try:
            for batch in batches:
                if out is None and batch.num_rows:
                    store, root = open_store(folder)
                    store.create_dir(root, recursive=True)
                    name = f"derived-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(posixpath.join(root, name), compression=None)
                rows = []
                for response in zip(*(column.to_pylist() for column in batch.columns)):
                    source_id, uri, *rest = (value or "" for value in response)
                    for kind, own, beside, data, chars in derive(source_id, uri, *rest):
                        packed = gzip.compress(data, 1, mtime=0)
                        out.write(packed)
                        headers, block = parse_record(data)
                        rows.append((
                            source_id, uri, kind, own, headers.get("WARC-Refers-To"), beside or None,
                            headers["WARC-Block-Digest"], len(block), chars, f"{folder}/{name}", offset, len(packed),
                        ))
                        offset += len(packed)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) if any(v is not None for v in c) else pa.nulls(len(c), pa.string()) for c in zip(*rows)], names)
        finally:
            if out is not None:
                out.close()

    texts = responses.select(*[F.col(c).cast("string").alias(c) for c in wanted])
    index = texts.mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


ship_by_value(__name__)
