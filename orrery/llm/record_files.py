"""Token ids in binary record files, with an index apart for reading in any order.

A file starts with an 8-byte header: ``TOKS``, the bytes per id (2 or 4) as an
unsigned 16-bit number, and two zero bytes. Then come the records, one per
document, all numbers little-endian:

    length of the ids in bytes     unsigned 64-bit
    masked CRC-32 of that length   unsigned 32-bit
    the ids                        unsigned, as wide as the header says
    masked CRC-32 of the ids       unsigned 32-bit

A checksum is masked by turning it right by 15 bits and adding a constant, so
that records which hold checksums themselves don't confuse it. The index is a
Parquet table with file, offset and length of every record. It lists only what
finished tasks wrote: a file left by a lost task is never read.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions import ship_by_value, shipped
from orrery.llm.bpe import FragmentEncoder
from orrery.llm.tables import new_folder

MAGIC = b"TOKS"
HEADER = "<4sHH"
HEADER_BYTES, LENGTH_BYTES, CHECKSUM_BYTES = 8, 8, 4
MASK_DELTA = 0xA282EAD8
#: Records framed together before they are written.
ROWS_AT_ONCE = 500

INDEX_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, file string, offset long, length long, width int"
)


def masked_crc(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(CHECKSUM_BYTES, "little")


def frame(payload: bytes) -> bytes:
    """One record."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return length + masked_crc(length) + payload + masked_crc(payload)


def unframe(record: bytes) -> bytes:
    """A record's payload; an error if any of its bytes changed."""
    payload = record[LENGTH_BYTES + CHECKSUM_BYTES : -CHECKSUM_BYTES]
    if record != frame(payload):
        raise ValueError("a token record is damaged")
    return payload


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The store that a URI or an absolute path names, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def write_token_files(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    folder: str | None = None,
) -> DataFrame:
    """Encode every text, write the ids in ascending id order, and return the index table read back.

    ``tokenizer`` is the JSON description of a tokenizer that drops white space.
    Each document ends with ``end_id``. Parts are numbered in the order of ids;
    rows with equal ids keep the table's order, those without one come first.
    A null or empty text is a record with the end id alone. Other columns are
    ignored; an empty table gives an empty index and no files.

    Documents are dealt by ranges of id and position, so not even a single id
    on very many rows makes a large part.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "token-files")
    codec = shipped(spark, FragmentEncoder(tokenizer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        part = TaskContext.get().partitionId()
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        path = posixpath.join(root, f"part-{part:06d}-{uuid.uuid4().hex}.tokens")
        encoder = codec()
        start = 0
        with store.open_output_stream(path) as out:
            width = 2 if encoder.largest_id() < 1 << 16 and end_id < 1 << 16 else 4
            out.write(struct.pack(HEADER, MAGIC, width, 0))
            offset = HEADER_BYTES

            def batch_index(batch: pa.RecordBatch) -> pa.RecordBatch:
                nonlocal start, offset
                rows, records = [], []
                for ids in encoder.encode(batch.column("text")):
                    payload = np.append(ids, np.uint32(end_id)).astype(f"<u{width}").tobytes()
                    records.append(frame(payload))
                    rows.append((start, len(ids) + 1, offset, len(records[-1])))
                    start += len(ids) + 1
                    offset += len(records[-1])
                out.write(b"".join(records))
                starts, counts, offsets, lengths = (pa.array(x, pa.int64()) for x in zip(*rows))
                n = len(rows)
                return pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.repeat(pa.scalar(part, pa.int32()), n), starts, counts,
                     pa.repeat(posixpath.basename(path), n), offsets, lengths, pa.repeat(pa.scalar(width, pa.int32()), n)],
                    ["doc_id", "part", "start_in_part", "n_tokens", "file", "offset", "length", "width"],
                )

            for batch in chain([first], batches):
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    yield batch_index(batch.slice(at, ROWS_AT_ONCE))

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
        .withColumn("position", F.monotonically_increasing_id())
        .repartitionByRange("doc_id", "position")
        .sortWithinPartitions("doc_id", "position")
    )
    index = ordered.select("doc_id", "text").mapInArrow(write, INDEX_SCHEMA)
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index").withColumn(
        "file", F.concat(F.lit(f"{folder}/"), "file")
    )


def with_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``, the number of ids in all records before each. One row per part is summed on the way."""
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return index.join(bases, "part").select("*", (F.col("base") + F.col("start_in_part")).alias("start"))


def read_token_files(index: DataFrame) -> DataFrame:
    """The index rows with their ``ids`` as little-endian unsigned 32-bit numbers, read and checked in the rows' order.

    Rows may come in any order. Records that follow each other in a file are read together.
    """
    names = index.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, pa.NativeFile] = {}
        for batch in batches:
            files, offsets, lengths, widths = (batch.column(c).to_pylist() for c in ("file", "offset", "length", "width"))
            at = 0
            while at < len(files):
                end = at + 1
                while (
                    end < len(files)
                    and files[end] == files[at]
                    and offsets[end] == offsets[end - 1] + lengths[end - 1]
                    and offsets[end] - offsets[at] < 1 << 22
                ):
                    end += 1
                if files[at] not in opened:
                    for other in opened.values():
                        other.close()
                    store, path = open_store(files[at])
                    opened = {files[at]: store.open_input_file(path)}
                data = opened[files[at]].read_at(offsets[end - 1] + lengths[end - 1] - offsets[at], offsets[at])
                ids = []
                for k in range(at, end):
                    record = data[offsets[k] - offsets[at] : offsets[k] - offsets[at] + lengths[k]]
                    ids.append(np.frombuffer(unframe(record), f"<u{widths[k]}").astype("<u4").tobytes())
                own = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(ids, pa.binary())], [*names, "ids"])
                at = end
        for other in opened.values():
            other.close()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema.fields)
    return index.mapInArrow(read, f"{columns}, ids binary")


ship_by_value(__name__)
