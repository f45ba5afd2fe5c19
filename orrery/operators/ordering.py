"""Global ordering helpers that keep the work spread over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.storage import stored

# ``monotonically_increasing_id`` holds the partition above this many bits of row number.
ROW_BITS = 33


def with_position(
    df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    ranges: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based place of each row in ascending ``order``, nulls first.

    ``order`` names columns whose combined value is unique, or nearly so: rows
    with equal values lie in one range and get their places in any order.

    ``df`` is evaluated once and written. The written rows are dealt into key
    ranges, sorted and numbered inside each range, and written again; a range's
    numbers are then shifted by the rows of all earlier ranges. So no task
    holds the whole table, and a lost executor can't change a number that was
    already given.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(df, "unnumbered").repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = stored(dealt.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("_range", F.shiftright("_row", ROW_BITS))
    # One row per range, however large the table is.
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    earlier = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    inside = F.col("_row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_range").select(*df.columns, (F.col("_offset") + inside + 1).alias(name))


def with_rank(df: DataFrame, order: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank to an already small result (after a limit)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    h: int,
    name: str = "rank",
) -> DataFrame:
    """The first ``h`` rows of each group in ``order``, cut inside ties.

    A ``row_number() <= h`` filter lets Spark insert a per-task group limit
    before the shuffle, so no task ever receives more than ``h`` rows per
    group from each upstream task, however large a group is.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= h)
