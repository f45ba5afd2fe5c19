"""Places where points crowd together, of any shape and number.

A location is *crowded* when the points within a radius of it, its own
included, reach a weight. Crowded locations within the radius of each other
share a hotspot, and so do those that a chain of such steps connects.

Neither question is answered by measuring all pairs. The locations lie in a
pyramid of grids, each with half the cell width of the one above, and every
cell keeps its weight and the box around its locations. The nearest and the
farthest point of a box show whether the cell lies wholly inside the radius or
outside; only cells on the edge are opened, and only while the answer is open.
Rounding keeps the order of these distances, so boxes never contradict what
measuring the points would give.

A cell of the top grid is so small that its crowded locations share a hotspot.
Each of them has the required weight in the 25 cells around it, so there are at
most 25 * (total weight / required weight) such cells, however many points
there are. Only these cells are joined into hotspots on the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.storage import stored

GRIDS = 4
# Cells that the radius can span in the top grid, whose cells have it as their diagonal.
SPAN = 2
# Beyond this many cells from the origin, neighbouring numbers are farther apart than any cell is wide.
FARTHEST_CELL = 1e15


def _shifted(i: str, j: str, steps: list[tuple[int, int]], scale: int = 1) -> Column:
    return F.array(*[F.struct((F.col(i) * scale + di).alias("i"), (F.col(j) * scale + dj).alias("j")) for di, dj in steps])


AROUND = [(di, dj) for di in range(-SPAN, SPAN + 1) for dj in range(-SPAN, SPAN + 1)]
CHILDREN = [(0, 0), (0, 1), (1, 0), (1, 1)]


def _box(x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    return F.struct(x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1"))


def _nearest(a: Column, b: Column) -> Column:
    """The least distance that a point of one box can have from a point of the other."""
    dx = F.greatest(a["x0"] - b["x1"], b["x0"] - a["x1"], F.lit(0.0))
    dy = F.greatest(a["y0"] - b["y1"], b["y0"] - a["y1"], F.lit(0.0))
    return F.sqrt(dx * dx + dy * dy)


def _farthest(a: Column, b: Column) -> Column:
    """The greatest distance that a point of one box can have from a point of the other."""
    dx = F.greatest(a["x1"] - b["x0"], b["x1"] - a["x0"])
    dy = F.greatest(a["y1"] - b["y0"], b["y1"] - a["y0"])
    return F.sqrt(dx * dx + dy * dy)


def in_finest_grid(locations: DataFrame, radius: float) -> DataFrame:
    """Add ``i`` and ``j``, the cell of each location in the finest grid, and its ``box``."""
    width = radius / math.sqrt(2) / 2 ** (GRIDS - 1)

    def index(name: str) -> Column:
        return F.floor(F.greatest(F.least(F.col(name) / width, F.lit(FARTHEST_CELL)), F.lit(-FARTHEST_CELL)))

    x, y = F.col("x"), F.col("y")
    return locations.select("point_id", "x", "y", "weight", index("x").alias("i"), index("y").alias("j"), _box(x, x, y, y).alias("box"))


def pyramid(placed: DataFrame) -> list[DataFrame]:
    """``(i, j, box, weight)`` of every grid from the top one down, and last of the locations themselves."""
    grids = []
    for level in range(GRIDS):
        up = GRIDS - 1 - level
        box = _box(F.min("box.x0"), F.max("box.x1"), F.min("box.y0"), F.max("box.y1"))
        cells = placed.groupBy(F.shiftright("i", up).alias("i"), F.shiftright("j", up).alias("j"))
        grids.append(cells.agg(box.alias("box"), F.sum("weight").alias("weight")))
    return [*grids, placed.select("i", "j", "box", "weight")]


def _from_above(placed: DataFrame, cells: DataFrame, radius: float, least: float) -> DataFrame:
    """What the top grid says of each location: the weight surely inside, and the cells on the edge.

    Most locations lie where even the 25 cells around them hold too little, and
    are left out. The cells that remain are few, so each takes its neighbours
    along in one row that is broadcast, and the locations aren't shuffled.
    """
    busy = (
        cells.select(F.explode(_shifted("i", "j", AROUND)).alias("cell"), F.struct("i", "j", "box", "weight").alias("other"))
        .groupBy("cell").agg(F.sum("other.weight").alias("around"), F.collect_list("other").alias("others"))
        .where(F.col("around") >= least).select("cell", "others")
    )
    at = F.col("box")
    cell = F.struct(F.shiftright("i", GRIDS - 1).alias("i"), F.shiftright("j", GRIDS - 1).alias("j"))
    met = placed.select("point_id", at.alias("at"), cell.alias("cell")).join(F.broadcast(busy), "cell")

    def weight(others: Column) -> Column:
        return F.aggregate(others, F.lit(0).cast("bigint"), lambda total, c: total + c["weight"])

    whole = F.filter("others", lambda c: _farthest(F.col("at"), c["box"]) <= radius)
    edge = F.filter("others", lambda c: (_farthest(F.col("at"), c["box"]) > radius) & (_nearest(F.col("at"), c["box"]) <= radius))
    return met.select("point_id", "at", weight(whole).alias("inside"), edge.alias("edge")).select(
        "point_id", "at", "inside", weight(F.col("edge")).alias("edge_weight"),
        F.transform("edge", lambda c: F.struct(c["i"].alias("i"), c["j"].alias("j"))).alias("edge"),
    )


def _opened(asked: DataFrame, cells: DataFrame, radius: float) -> DataFrame:
    """The same of one grid below, for the cells that each location asks about."""
    met = asked.select("point_id", "at", "inside", "cell.*").join(cells, ["i", "j"])
    met = met.where(_nearest(F.col("at"), F.col("box")) <= radius)
    met = met.withColumn("whole", _farthest(F.col("at"), F.col("box")) <= radius)
    return met.groupBy("point_id", "at", "inside").agg(
        F.sum(F.when(F.col("whole"), F.col("weight")).otherwise(0)).alias("more"),
        F.sum(F.when(F.col("whole"), 0).otherwise(F.col("weight"))).alias("edge_weight"),
        # No more than the cells that a circle of this radius crosses.
        F.collect_list(F.when(~F.col("whole"), F.struct("i", "j"))).alias("edge"),
    ).select("point_id", "at", (F.col("inside") + F.col("more")).alias("inside"), "edge_weight", "edge")


def crowded_locations(placed: DataFrame, radius: float, least: float) -> DataFrame:
    """The rows of ``placed`` with a weight of at least ``least`` within ``radius``."""
    top, *below = pyramid(placed)
    known = stored(_from_above(placed, top, radius, least), "crowded")
    found = known.where(F.col("inside") >= least).select("point_id")
    for level, cells in enumerate(below, 1):
        unsure = known.where((F.col("inside") < least) & (F.col("inside") + F.col("edge_weight") >= least))
        asked = unsure.select("point_id", "at", "inside", F.explode("edge").alias("cell"))
        if level < GRIDS:
            asked = asked.select("point_id", "at", "inside", F.explode(_shifted("cell.i", "cell.j", CHILDREN, 2)).alias("cell"))
        known = stored(_opened(asked, cells, radius), "crowded")
        found = found.unionByName(known.where(F.col("inside") >= least).select("point_id"))
    return placed.join(found, "point_id", "left_semi")


def linked_cells(crowded: DataFrame, radius: float) -> DataFrame:
    """Pairs ``(a, b)`` of top cells that hold two locations within ``radius`` of each other."""
    levels = pyramid(crowded)
    ahead = [step for step in AROUND if step > (0, 0)]
    cells = levels[0].select("i", "j")
    asked = cells.select(F.struct("i", "j").alias("a"), F.explode(_shifted("i", "j", ahead)).alias("b"))
    asked = asked.select("a", "b", F.col("a").alias("left"), F.col("b").alias("right"))
    links = None
    for level, boxes in enumerate(levels):
        box = boxes.select(F.struct("i", "j").alias("cell"), "box")
        met = (
            asked.join(box.select(F.col("cell").alias("left"), F.col("box").alias("left_box")), "left")
            .join(box.select(F.col("cell").alias("right"), F.col("box").alias("right_box")), "right")
            .where(_nearest(F.col("left_box"), F.col("right_box")) <= radius)
            .withColumn("whole", _farthest(F.col("left_box"), F.col("right_box")) <= radius)
        )
        edge = F.collect_set(F.when(~F.col("whole"), F.struct("left", "right")))
        sums = stored(met.groupBy("a", "b").agg(F.bool_or("whole").alias("linked"), edge.alias("edge")), "linked-cells")
        reached = sums.where("linked").select("a", "b")
        links = reached if links is None else links.unionByName(reached)
        unsure = sums.where("not linked")
        if level == GRIDS or unsure.isEmpty():
            break
        asked = unsure.select("a", "b", F.explode("edge").alias("edge")).select("a", "b", "edge.*")
        if level < GRIDS - 1:
            asked = asked.select("a", "b", F.explode(_shifted("left.i", "left.j", CHILDREN, 2)).alias("left"), "right")
            asked = asked.select("a", "b", "left", F.explode(_shifted("right.i", "right.j", CHILDREN, 2)).alias("right"))
    return links


def _joined(links: list[tuple]) -> dict:
    """For every cell of the links, the cell that stands for all those connected with it."""
    above: dict = {}

    def root(cell):
        while above.setdefault(cell, cell) != cell:
            above[cell] = above[above[cell]]
            cell = above[cell]
        return cell

    for a, b in links:
        above[root(a)] = root(b)
    return {cell: root(cell) for cell in list(above)}


def hotspots(locations: DataFrame, radius: float, least: float) -> DataFrame:
    """``(point_id, x, y, weight, hotspot_id)`` for every crowded location.

    ``locations`` has one row per distinct place with a ``weight`` above 0 and
    the smallest ``point_id`` there. A hotspot is named by its smallest
    ``point_id``. An empty table has no hotspots.
    """
    if radius <= 0 or least <= 0:
        raise ValueError("radius and least must be positive")
    # Comparing a location takes far longer than reading it, so small tables are spread over all tasks too.
    tasks = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(in_finest_grid(locations, radius).repartition(tasks), "placed")
    crowded = stored(crowded_locations(placed, radius, least), "crowded")
    links = [(tuple(r["a"]), tuple(r["b"])) for r in linked_cells(crowded, radius).collect()]
    rows = [(*cell, *root) for cell, root in _joined(links).items()]
    roots = locations.sparkSession.createDataFrame(rows, "ci bigint, cj bigint, ri bigint, rj bigint")
    cells = crowded.withColumn("ci", F.shiftright("i", GRIDS - 1)).withColumn("cj", F.shiftright("j", GRIDS - 1))
    grouped = cells.join(F.broadcast(roots), ["ci", "cj"], "left").select(
        "point_id", "x", "y", "weight", F.coalesce("ri", "ci").alias("ri"), F.coalesce("rj", "cj").alias("rj")
    )
    names = grouped.groupBy("ri", "rj").agg(F.min("point_id").alias("hotspot_id"))
    return grouped.join(F.broadcast(names), ["ri", "rj"]).select("point_id", "x", "y", "weight", "hotspot_id")
