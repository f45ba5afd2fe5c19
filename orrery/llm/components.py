"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.tables import written


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Link the larger of each node's neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _gather_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; ``a > b`` in every link."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Two steps alternate until nothing moves: every node passes the smallest
    node it knows to its larger neighbours, then gathers its smaller ones
    under the smallest. Each step joins links with one minimum per node, so a
    node with very many links is summed before the shuffle and its rows can be
    split over tasks. Links with a null end or of a node to itself say nothing
    and are left out; an empty table has no components.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    links = written(
        links.where("a is not null and b is not null and a <> b").select(a.alias("a"), b.alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        links = written(_gather_smaller(_hang_on_smallest(links)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
