"""Similarity join of texts on their word n-grams, exact at a Jaccard threshold.

Each text is a set of word shingles (see ``shingles``). Two texts link when
their sets' Jaccard similarity reaches the threshold. The join never compares
all pairs:

1. Shingles are counted over the whole corpus and get a frequency level.
   Every set is ordered from its rarest shingle to its most frequent one.
2. Two similar sets must agree early in that order. A text therefore indexes
   only a prefix: single shingles while they are rare and, once they are
   frequent, combinations of two, which are far rarer than their parts. The
   prefix is extended to make up for what combinations lose.
3. Texts with an equal index entry are candidates. All members of an entry are
   first compared with its most central text; only members that this leaves in
   different components are compared with each other. A group of near copies
   thus costs a comparison per copy, not per pair.
4. Candidates are verified on their whole sets.

Equal sets are joined by a hash of the set and enter the steps above once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.llm.components import components
from orrery.llm.shingles import mix64, shingle_sets
from orrery.llm.tables import written

#: Slots of the frequency table that every task gets (half a byte each).
LEVEL_SLOTS = 1 << 26
#: At most this share of the slots is filled; beyond it, only the more frequent shingles keep a level.
FILL = 0.25
#: From this level on (at least 2**4 texts), shingles are indexed in combinations.
FREQUENT_LEVEL = 4
#: The highest level; all shingles in 2**15 texts or more share it.
TOP_LEVEL = 15
#: Shingles counted by one Python worker before it hands them on.
COUNT_BATCH = 1 << 20
#: The lower half of a 64-bit number.
LOW = np.uint64(0xFFFFFFFF)
#: Up to this many, the candidates' row numbers are sent to all tasks to pick out their sets.
BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class Threshold:
    """Jaccard similarity of at least ``numerator / denominator``, in whole numbers."""

    numerator: int
    denominator: int

    def least_size(self, n: int) -> int:
        """The smallest set that can reach the threshold with one of ``n`` elements."""
        return -(-self.numerator * n // self.denominator)

    def spare(self, own: Column, other: Column) -> Column:
        """How many elements of a set of size ``own`` may be missing from a similar one of size ``other``."""
        shared = F.ceil(F.lit(self.numerator) * (own + other) / (self.numerator + self.denominator) - F.lit(1e-9))
        return own - shared

    def reached(self, shared: Column, a: Column, b: Column) -> Column:
        return shared * (self.numerator + self.denominator) >= F.lit(self.numerator) * (a + b)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts), TOP_LEVEL).astype(np.uint8)


def _levels_of(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The level of each hash; a byte of the table holds an even slot in its lower half and the next in its upper."""
    slots = hashes % np.uint64(LEVEL_SLOTS)
    return table[slots >> np.uint64(1)] >> (slots % np.uint64(2) * np.uint64(4)).astype(np.uint8) & np.uint8(TOP_LEVEL)


def _frequency_levels(texts: DataFrame, size: int) -> tuple[np.ndarray, bool]:
    """A level per slot of shingle hashes (see ``_levels_of``), and whether level 0 means "in one text only"."""
    spark = texts.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(sets: list[np.ndarray]) -> pa.RecordBatch:
            """Counted here already, so that a phrase of very many texts is no more than a number per flush."""
            hashes = np.concatenate(sets)
            bucket = (hashes >> np.uint64(32)) % np.uint64(buckets)
            found, counts = np.unique(bucket << np.uint64(32) | hashes & LOW, return_counts=True)
            edges = np.searchsorted(found, np.arange(buckets + 1).astype(np.uint64) << np.uint64(32))
            once, several = [], []
            for own, times in ((found[a:b], counts[a:b]) for a, b in zip(edges, edges[1:])):
                once.append(own[times == 1].astype(np.uint32).tobytes())
                several.append((own[times > 1] << np.uint64(32) | times[times > 1].astype(np.uint64)).tobytes())
            return pa.RecordBatch.from_arrays(
                [pa.array(range(buckets), pa.int32()), pa.array(once, pa.binary()), pa.array(several, pa.binary())],
                ["bucket", "once", "several"],
            )

        held, n = [], 0
        for batch in batches:
            for own in shingle_sets(batch.column(0), size):
                held.append(own)
                n += len(own)
                if n >= COUNT_BATCH:
                    yield flush(held)
                    held, n = [], 0
        if n:
            yield flush(held)

    def count(rows: pa.Table) -> pa.Table:
        once, several = (b"".join(rows.column(c).to_pylist()) for c in ("once", "several"))
        # Hash above, count below.
        ones = np.frombuffer(once, np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(1)
        packed = np.concatenate([ones, np.frombuffer(several, np.uint64)])
        packed.sort()
        hashes = (packed >> np.uint64(32)).astype(np.uint32)
        first = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint32(1)))
        counts = np.add.reduceat(packed & LOW, first) if len(first) else first
        seen = counts > 1
        levels, slots = _level(counts[seen]), hashes[first[seen]] % np.uint32(LEVEL_SLOTS)
        found = np.unique(levels)
        return pa.table({
            "level": pa.array(found, pa.int32()),
            "n": pa.array([int((levels == k).sum()) for k in found], pa.int64()),
            "slots": pa.array([slots[levels == k].astype(np.uint32).tobytes() for k in found], pa.binary()),
        })

    counted = written(
        texts.mapInArrow(deal, "bucket int, once binary, several binary").groupBy("bucket").applyInArrow(
            count, "level int, n long, slots binary"
        ),
        "shingle-levels",
    )
    room, kept = int(LEVEL_SLOTS * FILL), 64
    sizes = {r["level"]: r["n"] for r in counted.groupBy("level").agg(F.sum("n").alias("n")).collect()}
    for level in sorted(sizes, reverse=True):
        if sizes[level] > room:
            break
        room -= sizes[level]
        kept = level
    complete = kept <= min(sizes, default=0) or not sizes
    table = np.zeros(LEVEL_SLOTS, dtype=np.uint8)
    for row in counted.where(F.col("level") >= kept).select("level", "slots").toLocalIterator():
        at = np.frombuffer(row["slots"], np.uint32)
        table[at] = np.maximum(table[at], row["level"])
    return table[0::2] | table[1::2] << 4, complete


def _combinations(
    hashes: np.ndarray, cost: int, until: int, size_class: int, classes: int
) -> tuple[list[int], list[int]]:
    """Entries of two frequent shingles each, and the errors that the prefix before each entry stands.

    Shingles fall into ``classes`` by hash; only shingles of one class combine.
    A class of c shingles stands c - 1 errors before its last combination is gone.
    """
    members: dict[int, list[int]] = {}
    entries, costs = [], []
    salt = (size_class * 0x9E3779B97F4A7C15) % 2**64
    of = (mix64(hashes) % np.uint64(classes)).tolist()
    for value, k in zip(hashes.tolist(), of):
        own = members.setdefault(k, [])
        entries += [(x * 3 + value + salt) % 2**64 for x in own]
        costs += [cost] * len(own)
        cost += bool(own)
        own.append(value)
        if cost > until:
            break
    return entries, costs


def _index_entries(
    own: np.ndarray, levels: np.ndarray, threshold: Threshold, skip_unique: bool
) -> tuple[np.ndarray, np.ndarray]:
    """A set's index entries and the cost of each (see ``_combinations``)."""
    n = len(own)
    least = threshold.least_size(n)
    spare = n - least
    level = _levels_of(own, levels)
    order = np.argsort(level, kind="stable")
    own, level = own[order], level[order]
    rare = int(np.searchsorted(level, FREQUENT_LEVEL))
    single = own[: min(rare, spare + 1)]
    costs = np.arange(len(single))
    if skip_unique:
        single, costs = single[level[: len(single)] > 0], costs[level[: len(single)] > 0]
    if rare > spare:
        return single, costs
    entries, more = [], []
    size_class = n.bit_length() - 1
    # Sets of about this size combine alike. One can also match smaller ones, down to its smallest partner.
    for k in range(max(least, 1).bit_length() - 1, size_class + 1):
        classes = max(1, (1 << k) * (threshold.denominator - threshold.numerator) // threshold.denominator)
        a, b = _combinations(mix64(own[rare:]), rare, spare, k, classes)
        entries += a
        more += b
    return np.concatenate([single, np.array(entries, np.uint64)]), np.concatenate([costs, np.array(more, np.int64)])


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(kind.to_pandas_dtype())))


def _index(docs: DataFrame, size: int, threshold: Threshold) -> DataFrame:
    """Per row: its set's size, fingerprint, elements and index entries."""
    levels, complete = _frequency_levels(docs.select("text"), size)
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    del levels

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sets = list(shingle_sets(part.column(1), size))
                found = [
                    _index_entries(s, shared.value, threshold, complete) if len(s) else (s, s) for s in sets
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                        _lists([(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in sets], pa.int32()),
                        _lists([e.astype(np.uint64).view(np.int64) for e, _ in found], pa.int64()),
                        _lists([c for _, c in found], pa.int32()),
                    ],
                    ["id", "n", "same", "elements", "entries", "costs"],
                )

    return docs.select("id", "text").mapInArrow(
        index, "id long, n long, same binary, elements array<int>, entries array<long>, costs array<int>"
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Those of the pairs ``(a, b)`` of row numbers whose sets reach the threshold."""
    rows = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    few = pairs.count() <= BROADCAST_ROWS // 2
    needed = sets.join(F.broadcast(rows) if few else rows, "row", "left_semi")
    a = needed.select(F.col("row").alias("a"), F.col("n").alias("na"), F.col("elements").alias("ea"))
    b = needed.select(F.col("row").alias("b"), F.col("n").alias("nb"), F.col("elements").alias("eb"))
    shared = F.size(F.array_intersect("ea", "eb"))
    found = pairs.join(a, "a").join(b, "b").where(threshold.reached(shared, F.col("na"), F.col("nb")))
    return written(found.select("a", "b"), "links")


def _fits(threshold: Threshold, x: str, y: str) -> Column:
    """Whether both texts reach their shared entry within the errors that their sizes allow."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    return (F.col(f"{x}.cost") <= threshold.spare(n, m)) & (F.col(f"{y}.cost") <= threshold.spare(m, n))


def _pair(x: str, y: str) -> list[Column]:
    a, b = F.col(f"{x}.row"), F.col(f"{y}.row")
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _entries(index: DataFrame, first: DataFrame) -> DataFrame:
    """``(entry, x)`` for every index entry of the distinct sets."""
    return written(
        index.where(F.size("entries") > 0)
        .join(first.select("row"), "row", "left_semi")
        .select("row", "n", F.explode(F.arrays_zip("entries", "costs")).alias("e"))
        .select(F.col("e.entries").alias("entry"), F.struct(F.col("e.costs").alias("cost"), "row", "n").alias("x")),
        "entries",
    )


def _linked_sets(index: DataFrame, first: DataFrame, threshold: Threshold) -> DataFrame:
    """``(node, component)`` of the distinct sets' rows that have links."""
    entries = _entries(index, first)
    sets = index.select("row", "n", "elements")
    # The text with the fewest rarer shingles before the entry is the most central of its members.
    central = entries.groupBy("entry").agg(F.min("x").alias("y"), F.count("*").alias("members")).where("members > 1")
    crowded = written(entries.join(central, "entry"), "crowded-entries")
    to_central = written(
        crowded.where(F.col("x.row") != F.col("y.row")).where(_fits(threshold, "x", "y")).select(*_pair("x", "y")).distinct(),
        "candidates",
    )
    links = _verified(to_central, sets, threshold)

    labels = components(links)
    rest = written(
        crowded.where("members > 2")
        .select("entry", "x", F.col("x.row").alias("node"))
        .join(labels, "node", "left")
        .select("entry", "x", F.coalesce("component", "node").alias("component")),
        "open-entries",
    )
    split = (
        rest.groupBy("entry")
        .agg(F.min(F.struct("x", "component")).alias("hub"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo < hi")
        .select("entry", F.col("hub.component").alias("main"))
    )
    outside = rest.join(split, "entry").where("component <> main")
    outside = outside.select("entry", F.col("x").alias("y"), F.col("component").alias("other"))
    across = (
        outside.join(rest, "entry")
        .where(F.col("component") != F.col("other"))
        .where(_fits(threshold, "x", "y"))
        .select(*_pair("x", "y"))
        .distinct()
        .join(to_central, ["a", "b"], "left_anti")
    )
    return components(links.union(_verified(written(across, "candidates"), sets, threshold)))


def _distinct_sets(
    docs: DataFrame, id_column: str, text_column: str, size: int, threshold: Threshold
) -> tuple[DataFrame, DataFrame]:
    """The index of all rows, and one row of each distinct set, which stands for all of them."""
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    index = written(
        _index(docs, size, threshold).withColumn("row", F.monotonically_increasing_id()), "shingle-index"
    )
    first = written(
        index.where("same is not null").groupBy("same").agg(F.min("id").alias("first"), F.min("row").alias("row")),
        "distinct-sets",
    )
    return index, first


def similar_links(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    threshold: Threshold = Threshold(8, 10),
) -> DataFrame:
    """``(a, b)`` for every two different sets of shingles that reach the threshold, once each.

    The smallest id among the texts with a set names it, and ``a`` is the
    smaller name. A group of n near copies can have n * (n - 1) / 2 links;
    ``similar_groups`` finds the groups alone with far fewer comparisons.
    """
    index, first = _distinct_sets(docs, id_column, text_column, size, threshold)
    entries = _entries(index, first)
    candidates = (
        entries.join(entries.select("entry", F.col("x").alias("y")), "entry")
        .where(F.col("x.row") < F.col("y.row"))
        .where(_fits(threshold, "x", "y"))
        .select(*_pair("x", "y"))
        .distinct()
    )
    links = _verified(written(candidates, "candidates"), index.select("row", "n", "elements"), threshold)
    a = first.select(F.col("row").alias("a"), F.col("first").alias("x"))
    b = first.select(F.col("row").alias("b"), F.col("first").alias("y"))
    return links.join(a, "a").join(b, "b").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def similar_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 5,
    threshold: Threshold = Threshold(8, 10),
) -> DataFrame:
    """``(id, n_shingles, component)`` for every row of ``docs``.

    ``component`` is the smallest id that links reach, a text's own id when it
    has none. Null and wordless texts have no shingles and link with nothing.
    Every row counts as a text of its own, also when ids repeat or are null;
    nulls never name a component that holds another id. Other columns are
    ignored; an empty table gives an empty result.

    Hashes stand for shingles. Elements are compared by 32 bits, so a pair that
    lies exactly at the threshold is misjudged with a chance of about the
    number of differing pairs of elements over 2**32.
    """
    index, first = _distinct_sets(docs, id_column, text_column, size, threshold)
    labelled = written(
        first.join(_linked_sets(index, first, threshold), F.col("row") == F.col("node"), "left").select(
            "same", "first", F.coalesce("component", "row").alias("root")
        ),
        "labelled-sets",
    )
    names = labelled.groupBy("root").agg(F.min("first").alias("component"))
    named = labelled.join(names, "root").select("same", "component")
    return (
        index.select("id", "n", "same")
        .join(named, "same", "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
    )


ship_by_value(__name__)
