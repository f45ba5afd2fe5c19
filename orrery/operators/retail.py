"""Product popularity: distinct buyers per product from invoice lines.

A line *qualifies* when its quantity is positive, it names a customer and,
unless the country is ``'all'``, its country equals the parameter exactly
(case and trailing spaces matter). Negative lines are dropped, never netted:
a customer who bought and returned a product still counts as a buyer.

Popularity is computed as a distinct of (product, customer) pairs followed by
a count per product. Spark plans both steps with partial aggregation on the
map side, so a product bought by a third of all customers is pre-aggregated
before it is shuffled; the pair shuffle itself is keyed on both columns and
therefore spreads a hot product over every reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orrery.functions.geometry import utc_date
from orrery.operators.companions import best_offers, numbered_lists, times_together
from orrery.operators.ordering import top_per_group, with_position, with_rank

ALL_COUNTRIES = "all"


def positive_quantity(lines: DataFrame) -> DataFrame:
    """Lines with ``quantity > 0``; zero and negative lines are dropped."""
    return lines.where(F.col("quantity") > 0)


def in_country(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Lines of one country by exact name; ``'all'`` keeps every line.

    The ``'all'`` case adds no filter at all, so nothing is evaluated per row.
    """
    if country == ALL_COUNTRIES:
        return lines
    return lines.where(F.col("country") == F.lit(country))


def qualifying_condition(country: str = ALL_COUNTRIES) -> Column:
    cond = (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
    if country != ALL_COUNTRIES:
        cond = cond & (F.col("country") == F.lit(country))
    return cond


def qualifying_lines(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    return lines.where(qualifying_condition(country))


def product_customer_pairs(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row per distinct (product_id, customer_id) among qualifying lines."""
    return qualifying_lines(lines, country).select("product_id", "customer_id").distinct()


def product_popularity(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """``(product_id, popularity)``: distinct qualifying buyers per product."""
    return (
        product_customer_pairs(lines, country)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products(lines: DataFrame, h: int, country: str = ALL_COUNTRIES) -> DataFrame:
    """The ``h`` most popular products, ties by ascending product_id, cut at ``h``.

    ``orderBy(...).limit(h)`` becomes a per-task top-h followed by a merge of
    at most ``h`` rows per task; no full sort takes place.
    """
    if h < 1:
        raise ValueError("h must be at least 1")
    order = [F.col("popularity").desc(), F.col("product_id").asc()]
    top = product_popularity(lines, country).orderBy(*order).limit(h)
    return with_rank(top, order).select("rank", "product_id", "popularity")


def popularity_listing(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Every product's popularity with its place in binary product_id order."""
    pop = product_popularity(lines, country)
    listed = with_position(pop, ["product_id"], "position")
    return listed.select(
        F.col("position").cast("int").alias("position"), "product_id", "popularity"
    )


def run_counts(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """One row: all input rows, and the distinct qualifying pairs, in one job."""
    pair = F.when(qualifying_condition(country), F.struct("product_id", "customer_id"))
    return lines.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_distinct(pair).alias("pairs"),
    )


def popularity_by_country(lines: DataFrame) -> DataFrame:
    """Distinct buyers per (country, product) over all lines, country as stored."""
    return (
        qualifying_lines(lines)
        .select("country", "product_id", "customer_id")
        .distinct()
        .groupBy("country", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products_per_country(lines: DataFrame, h: int) -> DataFrame:
    pop = popularity_by_country(lines)
    ranked = top_per_group(
        pop, ["country"], [F.col("popularity").desc(), F.col("product_id").asc()], h
    )
    return ranked.select("country", "rank", "product_id", "popularity")


def sale_month(ts: str = "invoice_ts") -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def monthly_popularity(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Distinct buyers per (month of sale, product)."""
    return (
        qualifying_lines(lines, country)
        .select(sale_month().alias("month"), "product_id", "customer_id")
        .distinct()
        .groupBy("month", "product_id")
        .agg(F.count(F.lit(1)).alias("popularity"))
    )


def top_products_by_month(lines: DataFrame, h: int, country: str = ALL_COUNTRIES) -> DataFrame:
    pop = monthly_popularity(lines, country)
    ranked = top_per_group(
        pop, ["month"], [F.col("popularity").desc(), F.col("product_id").asc()], h
    )
    return ranked.select("month", "rank", "product_id", "popularity")


def top_products_described(
    lines: DataFrame, catalog: DataFrame, h: int, country: str = ALL_COUNTRIES
) -> DataFrame:
    """Top products with catalogue description and list price (null when unknown).

    The ranked side holds at most ``h`` rows, so it is the broadcast side of
    the join and the catalogue is scanned once without a shuffle.
    """
    top = top_products(lines, h, country)
    cat = catalog.select(
        "product_id",
        F.col("description").alias("description"),
        F.col("unit_price").alias("unit_price"),
    )
    return (
        cat.join(F.broadcast(top), "product_id", "right")
        .select("rank", "product_id", "popularity", "description", "unit_price")
    )


def customer_breadth(lines: DataFrame, country: str = ALL_COUNTRIES) -> DataFrame:
    """Per customer: distinct products bought and qualifying lines, repeats counted."""
    q = qualifying_lines(lines, country).select("customer_id", "product_id")
    per_pair = q.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("products"), F.sum("n").cast("bigint").alias("lines")
    )


def _dealt(lines: DataFrame, *by: str) -> DataFrame:
    """Whole lines dealt into small partitions by ``by``, to look for copies in each.

    Dealt out first, distinct lines aren't gathered by the tasks that read them,
    whose share of a well compressed table takes much memory.
    """
    return lines.repartition(4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def quality_report(lines: DataFrame) -> DataFrame:
    """Counts of rows the popularity jobs drop or that look suspect, in one pass."""
    late = F.col("loaded_at") > F.col("invoice_ts") + F.expr("INTERVAL 24 HOURS")
    distinct = _dealt(lines, "invoice_id", "product_id", "customer_id", "invoice_ts").groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_copies")).otherwise(0))

    return distinct.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeat_rows"),
        count_if(F.col("quantity") <= 0).alias("nonpositive_quantity"),
        count_if(F.col("customer_id").isNull()).alias("null_customer"),
        count_if(F.col("description").isNull()).alias("null_description"),
        count_if(F.col("invoice_id").startswith("C")).alias("cancellation_rows"),
        count_if(late).alias("late_rows"),
        count_if(qualifying_condition()).alias("qualifying"),
    )


def approx_popularity(
    lines: DataFrame, country: str = ALL_COUNTRIES, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per product.

    No distinct shuffle of pairs: each task keeps one sketch per product,
    and only sketches cross the network.
    """
    return (
        qualifying_lines(lines, country)
        .groupBy("product_id")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("estimate"))
    )


def approx_top_products(
    lines: DataFrame, h: int, country: str = ALL_COUNTRIES, rsd: float = 0.01
) -> DataFrame:
    if h < 1:
        raise ValueError("h must be at least 1")
    order = [F.col("estimate").desc(), F.col("product_id").asc()]
    top = approx_popularity(lines, country, rsd).orderBy(*order).limit(h)
    return with_rank(top, order).select("rank", "product_id", "estimate")


def approx_pair_count(
    lines: DataFrame, country: str = ALL_COUNTRIES, rsd: float = 0.01
) -> DataFrame:
    """One row: estimated distinct qualifying pairs and the exact input row count."""
    pair = F.when(qualifying_condition(country), F.struct("product_id", "customer_id"))
    return lines.agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("estimate"),
        F.count(F.lit(1)).alias("input_rows"),
    )


def both_ways(pairs: DataFrame, value: str) -> DataFrame:
    """``(product_id, other_id, value)`` for both orders of every pair ``(a, b)``."""
    turns = F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")),
    )
    return pairs.select(F.explode(turns).alias("turn"), value).select("turn.*", value)


def basket_companions(lines: DataFrame, h: int) -> DataFrame:
    """For each product, the ``h`` products sold with it on the most invoices, ties by product_id.

    A pair is counted once, in one order, and turned round only after counting.
    """
    sold = positive_quantity(lines).select("invoice_id", "product_id").distinct()
    invoices, names = numbered_lists(sold, "invoice_id")
    pairs = both_ways(times_together(invoices, "invoice_id"), "times")
    ranked = top_per_group(pairs, ["product_id"], [F.col("times").desc(), F.col("other_id").asc()], h)
    return (
        ranked.withColumnRenamed("product_id", "number").join(names, "number")
        .join(names.select(F.col("number").alias("other_id"), F.col("product_id").alias("companion_id")), "other_id")
        .select("product_id", "rank", "companion_id", F.col("times").alias("invoices"))
    )


def recommendations(lines: DataFrame, h: int, least_shared: int = 3) -> DataFrame:
    """For each customer, ``h`` products they haven't bought, by likeness to one they have.

    The likeness of two products is the cosine of their sets of buyers, and
    pairs with fewer than ``least_shared`` common buyers have none.
    """
    customers, names = numbered_lists(product_customer_pairs(lines), "customer_id")
    buyers = customers.select(F.explode("products").alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = times_together(customers, "customer_id").where(F.col("times") >= least_shared)
    sizes = F.col("buyers_a").cast("double") * F.col("buyers_b")
    likeness = (
        pairs.join(buyers.select(F.col("number").alias("a"), F.col("buyers").alias("buyers_a")), "a")
        .join(buyers.select(F.col("number").alias("b"), F.col("buyers").alias("buyers_b")), "b")
        .select("a", "b", (-F.col("times") / F.sqrt(sizes)).alias("minus"))
    )
    # The likest product comes first, as its negative likeness is the least.
    like = both_ways(likeness, "minus").groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("minus", "other_id"))).alias("like")
    ).select(F.col("product_id").alias("product"), F.col("like.other_id").alias("others"), F.col("like.minus").alias("minus"))
    best = best_offers(customers, "customer_id", like, h).groupBy("customer_id", "product").agg(F.min(F.struct("minus", "why")).alias("best"))
    ranked = top_per_group(best, ["customer_id"], [F.col("best.minus").asc(), F.col("product").asc()], h)
    return (
        ranked.join(names.withColumnRenamed("number", "product"), "product")
        .join(names.select(F.col("number").alias("why"), F.col("product_id").alias("because_of")), F.col("best.why") == F.col("why"))
        .select("customer_id", "rank", "product_id", (-F.col("best.minus")).alias("score"), "because_of")
    )


def net_popularity(lines: DataFrame) -> DataFrame:
    """Per product, its buyers, those who kept something, and the units that came back.

    A return takes back units that the customer holds at the time; what exceeds
    them is unmatched and doesn't count against later purchases. With a running
    total of bought less returned units, the unmatched ones are therefore the
    depth of its lowest point below zero, and the units held in the end are the
    final total plus that depth.

    Totals and lowest points are taken per day first and then over the days, so
    a customer and product with very many lines are spread over many tasks.
    """
    pair = ["customer_id", "product_id"]
    known = lines.where(F.col("customer_id").isNotNull()).withColumn("day", utc_date("invoice_ts"))
    moves = _dealt(known, *pair, "day").distinct().select(*pair, "day", "invoice_ts", F.col("quantity").cast("bigint").alias("units"))
    # At one moment purchases come first, so the total is lowest before or after the moment.
    moments = (
        moves.groupBy(*pair, "day", "invoice_ts")
        .agg(F.sum("units").alias("units"), F.sum(F.greatest("units", F.lit(0))).alias("bought"))
    )
    so_far = F.sum("units").over(Window.partitionBy(*pair, "day").orderBy("invoice_ts").rowsBetween(Window.unboundedPreceding, 0))
    days = (
        moments.withColumn("total", so_far).groupBy(*pair, "day")
        .agg(F.sum("units").alias("units"), F.sum("bought").alias("bought"), F.min("total").alias("lowest"))
    )
    before = F.sum("units").over(Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    holdings = (
        days.withColumn("lowest", F.coalesce(before, F.lit(0)) + F.col("lowest")).groupBy(*pair)
        .agg(F.sum("units").alias("units"), F.sum("bought").alias("bought"), F.greatest(-F.min("lowest"), F.lit(0)).alias("unmatched"))
    )
    return holdings.groupBy("product_id").agg(
        F.count_if(F.col("bought") > 0).alias("buyers"),
        F.count_if(F.col("units") + F.col("unmatched") > 0).alias("keepers"),
        F.sum(F.col("bought") - F.col("units") - F.col("unmatched")).alias("returned"),
        F.sum("unmatched").alias("unmatched"),
    ).where("buyers > 0")


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase, the distinct customers who bought in it and in each later month.

    A customer's lines become one small set of months before they are
    shuffled, so repeated lines and busy customers cost nothing.
    """
    months = qualifying_lines(lines).groupBy("customer_id").agg(F.collect_set(sale_month()).alias("months"))
    visits = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return visits.groupBy("cohort", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("customers"))


def season_profiles(lines: DataFrame) -> DataFrame:
    """Per customer, how the distinct products they bought spread over the months of the year, as 12 shares."""
    bought = qualifying_lines(lines).select("customer_id", F.month(utc_date("invoice_ts")).alias("month"), "product_id").distinct()
    counts = bought.groupBy("customer_id").agg(*[F.count_if(F.col("month") == m).alias(f"m{m}") for m in range(1, 13)])
    total = sum((F.col(f"m{m}") for m in range(2, 13)), F.col("m1"))
    return counts.select("customer_id", F.array(*[F.col(f"m{m}") / total for m in range(1, 13)]).alias("profile"))
