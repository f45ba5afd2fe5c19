"""A manifest of hash trees that proves, row by row, what a data set held.

Every row is a leaf: the SHA-256 of its columns. The leaves of a group, in
order of their ids, are hashed ``FAN`` at a time until one digest is left, and
the groups' digests are hashed together in the same way up to one root. Whoever
keeps the root can later prove for any single row that it is unchanged, from a
few dozen digests.

The manifest is a table of nodes, each with its children's digests and the node
above it. ``verify`` lets a recursive query climb from the leaves to the root.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.tables import new_folder, written
from orrery.operators.ordering import with_position

#: Digests that are hashed together.
FAN = 16
#: A node is stored once per this many leaves below it, so that climbing rows don't all meet at one row of the root.
BLOCK_LEAVES = 4096
#: The tree over the groups' digests; a group's tree has the position of its first leaf.
GROUPS = -1


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 over the columns: each is ``-`` if null, else its UTF-8 length, ``:`` and its text."""

    def part(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def _node(tree: str | Column, level: int, index: Column) -> Column:
    return F.concat_ws(".", tree, F.lit(level), index.cast("string"))


@dataclass(frozen=True)
class Manifest:
    """A stored manifest.

    ``leaves`` has ``id``, ``leaf``, its ``position`` among all leaves, the
    ``node`` above it and its ``slot`` there. ``nodes`` has for each node the
    ``children`` in order, the node ``up`` above and its own ``slot`` there (both
    null at the root), and ``top``, the digest of a whole group at its last node.
    """

    spark: SparkSession
    path: str

    @property
    def leaves(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/leaves")

    @property
    def nodes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/nodes")

    @property
    def root(self) -> str | None:
        """The digest of the whole data set; None if it had no rows."""
        found = self.spark.read.parquet(f"{self.path}/root").first()
        return found and found["digest"]


def _climbed(nodes: DataFrame, most: int) -> list[DataFrame]:
    """All levels above ``nodes``, trees side by side.

    ``nodes`` has ``tree``, ``size`` (nodes of the tree on this level), ``index``,
    ``digest``, ``first`` and ``last`` (positions of the leaves below). The
    largest tree has ``most`` nodes. At most ``FAN`` rows share a key.
    """
    levels = []
    while most > 1:
        level, run = len(levels) + 1, F.expr(f"index div {FAN}")
        child = F.struct("index", "digest")
        made = (
            nodes.where("size > 1")
            .groupBy("tree", "size", run.alias("run"))
            .agg(F.sort_array(F.collect_list(child))["digest"].alias("children"), F.min("first").alias("first"), F.max("last").alias("last"))
            .select(
                "tree", F.ceil(F.col("size") / FAN).alias("size"), F.col("run").alias("index"), "children", "first", "last",
                F.sha2(F.array_join("children", ""), 256).alias("digest"), _node("tree", level, F.col("run")).alias("node"),
                _node("tree", level + 1, F.expr(f"run div {FAN}")).alias("up"), F.expr(f"cast(run % {FAN} as int)").alias("slot"),
            )
        )
        levels.append(written(made, "manifest-level"))
        nodes, most = levels[-1], math.ceil(most / FAN)
    return levels


def build_manifest(
    rows: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "source", path: str | None = None
) -> Manifest:
    """Hash every row over ``columns`` and store the trees above under ``path``.

    Groups are ordered by name, null first, and leaves in a group by id, then
    digest, so repeated rows are leaves of their own and row order does not
    matter. Null and empty values differ. Columns that aren't named are not
    covered. An empty table has no leaves and no root.
    """
    path = path or new_folder(rows.sparkSession, "manifest")
    leaves = rows.select(
        F.col(group_column).cast("string").alias("grp"), F.col(id_column).alias("id"), row_digest(columns).alias("leaf")
    )
    placed = with_position(leaves, ["grp", "id", "leaf"]).withColumn("position", F.col("position") - 1)
    # A group's first leaf and size, found and joined in blocks, as one group may hold most rows.
    placed = placed.withColumn("block", F.expr(f"position div {BLOCK_LEAVES}"))
    blocks = placed.groupBy("grp", "block").agg(F.min("position").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("grp")
    blocks = blocks.select(
        F.col("grp").alias("_grp"), F.col("block").alias("_block"), F.min("first").over(whole).alias("tree"), F.sum("n").over(whole).alias("size")
    )
    own = placed.join(blocks, F.col("grp").eqNullSafe(F.col("_grp")) & (F.col("block") == F.col("_block")))
    index, alone = F.col("position") - F.col("tree"), F.col("size") == 1
    own.select(
        "id", "leaf", "position", "tree", "size",
        F.when(alone, _node("tree", 0, F.lit(0))).otherwise(_node("tree", 1, F.floor(index / FAN))).alias("node"),
        (index % FAN).cast("int").alias("slot"),
    ).write.parquet(f"{path}/leaves")
    manifest = Manifest(rows.sparkSession, path)

    nodes = manifest.leaves.select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("index"), F.col("leaf").alias("digest"),
        F.col("position").alias("first"), F.col("position").alias("last"),
    )
    levels = _climbed(nodes, nodes.agg(F.max("size")).first()[0] or 0)
    # A group's only leaf is the digest of the group; as a node it has itself as child and level 0.
    single = nodes.where("size = 1").select(
        "tree", "size", "index", F.array("digest").alias("children"), "first", "last", "digest",
        _node("tree", 0, F.lit(0)).alias("node"), F.lit(None).cast("string").alias("up"), F.lit(None).cast("int").alias("slot"),
    )
    inner = reduce(DataFrame.unionByName, levels, single)
    tops = with_position(inner.where("size = 1").select("tree", "digest", "first", "last"), ["tree"], "index")
    count = tops.count()
    tops = tops.select("tree", F.lit(count).alias("size"), (F.col("index") - 1).alias("index"), "digest", "first", "last")
    outer = _climbed(tops.withColumn("tree", F.lit(GROUPS).cast("long")), count)
    links = tops.select(
        F.col("tree").alias("_tree"), F.lit(1).alias("_size"), _node(F.lit(str(GROUPS)), 1, F.floor(F.col("index") / FAN)).alias("_up"),
        (F.col("index") % FAN).cast("int").alias("_slot"),
    )
    ends = F.col("size") == 1
    linked = inner.join(links, (F.col("tree") == F.col("_tree")) & (F.col("size") == F.col("_size")), "left").select(
        "node", "children", "first", "last",
        F.when(ends, F.col("digest")).alias("top"),
        F.when(~ends, F.col("up")).when(F.lit(count > 1), F.col("_up")).alias("up"),
        F.when(~ends, F.col("slot")).when(F.lit(count > 1), F.col("_slot")).alias("slot"),
    )
    above = [
        level.select(
            "node", "children", "first", "last", F.lit(None).cast("string").alias("top"),
            F.when(~ends, F.col("up")).alias("up"), F.when(~ends, F.col("slot")).alias("slot"),
        )
        for level in outer
    ]
    reduce(DataFrame.unionByName, above, linked).write.parquet(f"{path}/nodes")
    (outer[-1] if outer else tops).select("digest").write.parquet(f"{path}/root")
    return manifest


CLIMB = f"""
WITH RECURSIVE climb(run, block, up, slot, top, siblings, folded) AS (
  SELECT run, block, up, slot, top, siblings, folded FROM {{starts}}
  UNION ALL
  SELECT run, block, up, slot, top, unhex(concat(hex(siblings), before, after)),
         transform(folded, f -> unhex(sha2(concat(before, lower(hex(f)), after), 256)))
  FROM (
    SELECT c.run, c.block, n.up, n.slot, coalesce(c.top, n.top) AS top, c.siblings, c.folded,
           array_join(slice(n.children, 1, c.slot), '') AS before,
           array_join(slice(n.children, c.slot + 2, {FAN}), '') AS after
    FROM climb c JOIN {{nodes}} n ON n.node = c.up AND n.block = c.block
  )
)
SELECT run, top, siblings, folded FROM climb WHERE up IS NULL
"""


def _found(leaves: DataFrame, rows: DataFrame) -> DataFrame:
    """The leaves with ``found``, the digest of the row as it is now, and unknown rows with a null ``leaf``.

    A leaf whose id still has a row with its digest has that row. The others of
    the id get the least digest that is new, or null if there is none.
    """
    now = rows.distinct()
    same = leaves.join(now.select(F.col("id").alias("_id"), "digest"), F.col("id").eqNullSafe(F.col("_id")) & (F.col("leaf") == F.col("digest")), "left")
    same = written(same.select(*leaves.columns, F.col("digest").alias("found")), "manifest-rows")
    known = same.select(F.col("id").alias("_id"), "leaf")
    new = now.join(known, F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("leaf")), "left_anti")
    new = new.groupBy(F.col("id").alias("_id")).agg(F.min("digest").alias("new"))
    changed = same.where("found is null").join(new, F.col("id").eqNullSafe(F.col("_id")), "left").select(*leaves.columns, F.col("new").alias("found"))
    ids = same.select("id").distinct()
    added = new.join(ids, F.col("id").eqNullSafe(F.col("_id")), "left_anti").select(F.col("_id").alias("id"), F.col("new").alias("found"))
    return same.where("found is not null").unionByName(changed).unionByName(added, allowMissingColumns=True)


def verify(rows: DataFrame, manifest: Manifest, columns: Sequence[str], id_column: str = "doc_id") -> DataFrame:
    """Fold every row's digest up to the root and compare.

    Returns a row per leaf of the manifest: ``id``, ``leaf``, ``top`` (the digest
    of its group), ``proof_sha256`` (over the siblings that the proof needs, from
    the leaf up), ``folded_root`` and ``verified``. A row that is gone has a null
    ``folded_root``; an id that the manifest doesn't know has a null ``leaf``.
    Neither is verified. Repeated rows verify each.

    The leaves of one node share their way up, so they climb together.
    """
    spark = rows.sparkSession
    found = written(_found(manifest.leaves, rows.select(F.col(id_column).alias("id"), row_digest(columns).alias("digest"))), "manifest-found")
    member = F.struct("slot", "id", "leaf", "found")
    runs = written(
        found.where("leaf is not null")
        .groupBy(F.col("node").alias("run"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"), F.min("position").alias("first")),
        "manifest-runs",
    ).withColumn("block", F.expr(f"first div {BLOCK_LEAVES}"))
    nodes = manifest.nodes.withColumn("block", F.explode(F.expr(f"sequence(first div {BLOCK_LEAVES}, last div {BLOCK_LEAVES})")))

    def others(at: Column) -> Column:
        """The digests of the run's other leaves, in order."""
        return F.array_join(F.transform(F.filter("members", lambda m: m["slot"] != at), lambda m: m["leaf"]), "")

    def folded(m: Column) -> Column:
        digests = F.transform("members", lambda o: F.when(o["slot"] == m["slot"], m["found"]).otherwise(o["leaf"]))
        alone = F.col("node").endswith(".0.0")
        # Joining digests skips a null one, so a missing row is kept null by hand.
        return F.unhex(F.when(alone | m["found"].isNull(), m["found"]).otherwise(F.sha2(F.array_join(digests, ""), 256)))

    starts = runs.join(nodes.drop("first", "last"), (F.col("run") == F.col("node")) & (runs["block"] == nodes["block"])).select(
        "run", runs["block"], "up", "slot", "top", F.lit(b"").alias("siblings"), F.transform("members", folded).alias("folded")
    )
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        climbed = written(spark.sql(CLIMB, starts=starts, nodes=nodes), "manifest-climb")
    finally:
        spark.conf.set(limit, before)

    proved = runs.join(climbed, "run").select("top", "siblings", "members", F.posexplode("members").alias("at", "m"), "folded")
    proof = F.concat(others(F.col("m.slot")), F.lower(F.hex("siblings")))
    proved = proved.select(
        "m.id", "m.leaf", "top", F.sha2(proof, 256).alias("proof_sha256"), F.lower(F.hex(F.get("folded", F.col("at")))).alias("folded_root")
    )
    unknown = found.where("leaf is null").select("id", "leaf")
    return proved.unionByName(unknown, allowMissingColumns=True).withColumn("verified", F.col("folded_root").eqNullSafe(F.lit(manifest.root)) & F.col("leaf").isNotNull())
