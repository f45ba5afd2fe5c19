"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should make up the share w of the mix and now has size s is
repeated T * w / s times on average, T being the size of the whole mix. Every
document draws its own number of copies from the Poisson distribution with
that mean, by inverting its cumulative probabilities at a hash of the
document. Draws need no shared state: they are equal in every run, and a lost
task repeats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to this many sources, their rates are sent to every task. Beyond it they are joined in salted copies.
BROADCAST_SOURCES = 100_000
SALTS = 64


def tempered_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source's size in characters to a power below 1, which lifts small sources."""
    size = F.sum(F.coalesce(F.length(text), F.lit(0))).cast("double")
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(size, F.lit(power)).alias("weight"))


def _inverse_poisson(rate: Column, u: Column) -> Column:
    """The first k with P(copies <= k) > u.

    Probabilities are added up from k = 0 to where the rest is beyond double
    precision, in about as many steps as there will be copies.
    """
    last = (rate + 12 * F.sqrt(rate) + 26).cast("int")
    start = F.struct(F.lit(0).alias("k"), (-rate).alias("log_p"), F.exp(-rate).alias("total"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate / k)
        following = F.struct(k.alias("k"), log_p.alias("log_p"), (state["total"] + F.exp(log_p)).alias("total"))
        return F.when(state["total"] <= u, following).otherwise(state)

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["k"])).otherwise(0)


def _unit(*parts: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str, text: str, epochs: float) -> DataFrame:
    """``(source, rate)``: mean copies per document that bring each source to its share of the mix."""
    sizes = docs.groupBy(F.col(source).alias("s")).agg(F.sum(F.coalesce(F.length(text), F.lit(0))).alias("size"))
    totals = sizes.agg(F.sum("size").alias("total"))
    shares = weights.agg(F.sum("weight").alias("all"))
    rate = F.col("total") * F.lit(float(epochs)) * F.col("weight") / F.col("all") / F.col("size")
    return (
        sizes.join(weights, sizes["s"].eqNullSafe(weights["source"]))
        .join(F.broadcast(totals))
        .join(F.broadcast(shares))
        .select(F.col("s").alias("source"), F.when((F.col("size") > 0) & (F.col("all") > 0), rate).otherwise(0.0).alias("rate"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """The documents, each repeated as often as its source's weight asks, in random order.

    ``weights`` holds one ``(source, weight)`` row per source; the mix has
    ``epochs`` times the characters of ``docs`` on average. All columns stay as
    they are. Documents of a source without a weight, of weight 0 or without
    any text get no copies. A null source is a source like any other. Equal
    rows draw equally. An empty table gives an empty mix.

    Rows are dealt to partitions by a hash of document and copy, and sorted by
    it there, so reading the partitions in turn is one global shuffle and a
    large source spreads evenly.
    """
    rates = repetition_rates(docs, weights, source, text, epochs)
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source).alias("s"),
        F.xxhash64(F.col(id_column), F.col(text)).alias("key"),
    )
    if weights.count() <= BROADCAST_SOURCES:
        dealt = rows.join(F.broadcast(rates), F.col("s").eqNullSafe(F.col("source")))
    else:
        salts = rates.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("own", F.pmod("key", F.lit(SALTS)).cast("int"))
        dealt = rows.join(salts, F.col("s").eqNullSafe(F.col("source")) & (F.col("own") == F.col("salt")))
    u = _unit(F.col("key"), F.lit(seed))
    copies = _inverse_poisson(F.col("rate"), u)
    order = F.xxhash64("key", "copy", F.lit(seed + 1))
    return (
        dealt.select("row", "key", copies.alias("copies"))
        .where("copies > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select("row", order.alias("order"))
        .repartition("order")
        .sortWithinPartitions("order")
        .select("row.*")
    )
