"""Products that occur together in many lists, and offers made from them.

A list is what one customer bought, or one invoice holds. Products are numbered
in binary string order, and the numbers are cut into blocks. Lists are dealt
into groups by two blocks and a hash of their key, and a group counts its pairs
in one small table of block by block. So neither a pair of one list nor a
candidate for an offer is ever shuffled, however long the lists are: what
crosses the network grows with the lists and the distinct pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions import ship_by_value
from orrery.operators.ordering import with_position
from orrery.storage import stored

# Products of one block; a group counts in a table with this many rows and columns.
BLOCK = 1024
# Entries of all lists that share one hash value, roughly.
GROUP_ENTRIES = 4_000_000


def numbered_lists(sold: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(key, products)`` with each key's sorted product numbers, and ``(number, product_id)``.

    ``sold`` has distinct pairs of ``key`` and ``product_id``.
    """
    names = with_position(sold.select("product_id").where("product_id IS NOT NULL").distinct(), ["product_id"], "number")
    names = stored(names.select((F.col("number") - 1).cast("int").alias("number"), "product_id"), "product-numbers")
    lists = sold.join(names, "product_id").groupBy(key).agg(F.sort_array(F.collect_list("number")).alias("products"))
    return stored(lists, "product-lists"), names


def _shares(lists: DataFrame) -> int:
    entries = lists.agg(F.sum(F.size("products"))).collect()[0][0] or 0
    return 1 + entries // GROUP_ENTRIES


def _spread(rows: DataFrame, *group: str) -> DataFrame:
    """Small groups that take long to work through, dealt over many tasks; a given number keeps Spark from merging them."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *group)


def _share(key: str, shares: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shares)).cast("int").alias("share")


def _block(number: Column) -> Column:
    return F.shiftright(number, BLOCK.bit_length() - 1)


def _rows(lists: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for chunk in lists.chunks:
        numbers, ends = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        yield from (numbers[a:b] for a, b in zip(ends[:-1], ends[1:]))


def times_together(lists: DataFrame, key: str) -> DataFrame:
    """``(a, b, times)``: in how many lists two product numbers occur together, with ``a < b``."""
    blocks = F.array_distinct(F.transform("products", _block))
    parts = F.transform(blocks, lambda i: F.struct(i.alias("block"), F.filter("products", lambda p: _block(p) == i).alias("own")))
    split = lists.where(F.size("products") > 1).select(_share(key, _shares(lists)), parts.alias("parts"))
    pairs = (
        split.select("share", "parts", F.posexplode("parts").alias("at", "a"))
        .select("share", "a", F.explode(F.expr("slice(parts, at + 1, size(parts))")).alias("b"))
        .select("share", F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"), F.col("a.own").alias("a"), F.col("b.own").alias("b"))
    )

    def count(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        first, second = group[0].as_py() * BLOCK, group[1].as_py() * BLOCK
        times = np.zeros((BLOCK, BLOCK), np.int64)
        for own, others in zip(_rows(rows["a"]), _rows(rows["b"])):
            times[(own - first)[:, None], others - second] += 1
        if first == second:
            times = np.triu(times, 1)
        a, b = np.nonzero(times)
        return pa.table({"a": (a + first).astype(np.int32), "b": (b + second).astype(np.int32), "times": times[a, b]})

    group = ["block_a", "block_b", "share"]
    counted = _spread(pairs, *group).groupBy(*group).applyInArrow(count, "a int, b int, times long")
    return counted.groupBy("a", "b").agg(F.sum("times").alias("times"))


def best_offers(lists: DataFrame, key: str, like: DataFrame, h: int) -> DataFrame:
    """``(key, product, minus, why)``: for each list, ``h`` products not in it that are likest to one in it, or a few more.

    ``like`` has a row per ``product`` with its ``others``, the likest first, and
    their negative likeness ``minus``. Of a listed product, only the first ``h``
    others that aren't in the list can be among the best ``h`` offers, as each
    of them beats all later ones. They stand among its first ``h - 1`` others
    and as many as the list is long. A list is looked at once for each block of
    its products; each time gives ``h`` offers at most.
    """
    shares = _shares(lists)
    asked = lists.select(
        _share(key, shares), F.col(key).cast("long").alias("key"), "products",
        F.explode(F.array_distinct(F.transform("products", _block))).alias("block"),
    )
    known = like.select(
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), _block(F.col("product")).alias("block"), "product", "others", "minus"
    )

    def offer(group: tuple[pa.Scalar, ...], asked: pa.Table, known: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        first = group[0].as_py() * BLOCK
        sizes = [len(o) for o in _rows(known["others"])]
        # Shorter rows are filled up with -1, which counts as listed.
        others = np.full((BLOCK, max(sizes, default=0)), -1, np.int32)
        minus = np.zeros(others.shape)
        for product, own, values in zip(known["product"].to_numpy(), _rows(known["others"]), _rows(known["minus"])):
            others[product - first, : len(own)], minus[product - first, : len(own)] = own, values
        most = max([others.max(initial=0), *(p[-1] for p in _rows(asked["products"]))])
        listed = np.zeros(most + 2, bool)
        listed[-1] = True
        for owner, products in zip(asked["key"].to_numpy(), _rows(asked["products"])):
            listed[products] = True
            mine = products[(products >= first) & (products < first + BLOCK)]
            near = others[mine - first, : len(products) + h - 1]
            new = ~listed[near]
            new &= new.cumsum(axis=1, dtype=np.int32) <= h
            row, place = np.nonzero(new)
            listed[products] = False
            product, value, why = near[row, place], minus[mine[row] - first, place], mine[row]
            order = np.lexsort((why, product, value))
            best = order[np.sort(np.unique(product[order], return_index=True)[1])[:h]]
            found.append((np.full(len(best), owner), product[best], value[best], why[best]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pa.table(dict(zip(("key", "product", "minus", "why"), columns)))

    group = ["block", "share"]
    offers = _spread(asked, *group).groupBy(*group).cogroup(_spread(known, *group).groupBy(*group))
    # A block whose products are like no others comes without rows on one side.
    offers = offers.applyInArrow(
        lambda group, asked, known: offer(group, asked, known) if asked.num_rows and known.num_rows else NO_OFFERS,
        "key long, product int, minus double, why int",
    )
    return offers.withColumnRenamed("key", key)


NO_OFFERS = pa.table({
    "key": pa.array([], pa.int64()), "product": pa.array([], pa.int32()), "minus": pa.array([], pa.float64()), "why": pa.array([], pa.int32()),
})

ship_by_value(__name__)
