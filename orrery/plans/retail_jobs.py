"""Retail popularity jobs over the ``invoice_lines`` table.

Each job takes the folder holding the tables and returns a DataFrame; the
parameters default to the values the reports are run with. The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their own names; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.functions.vectors import nearest_place
from orrery.operators import retail
from orrery.operators.traversal import farthest_first
from orrery.sources.tables import INVOICE_COLUMNS, read_invoice_lines, read_product_catalog
from orrery.storage import stored

# A line qualifies for popularity when it is a purchase by a known customer.
QUALIFYING = "quantity > 0 AND customer_id IS NOT NULL"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_invoice_lines(spark, tables_dir)


def positive_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with a positive quantity; returns and zero lines are dropped."""
    return retail.positive_quantity(_lines(spark, tables_dir)).select(*INVOICE_COLUMNS)


POSITIVE_QUANTITY_LINES_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def country_lines(spark: SparkSession, tables_dir: str, country: str = "Corvalia") -> DataFrame:
    """Invoice lines of one country by exact name (``'all'`` keeps every line)."""
    return retail.in_country(_lines(spark, tables_dir), country).select(*INVOICE_COLUMNS)


COUNTRY_LINES_SQL = "SELECT * FROM invoice_lines WHERE country = 'Corvalia'"


def product_customer_pairs(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct (product, customer) pairs among qualifying purchases."""
    return retail.product_customer_pairs(_lines(spark, tables_dir), country)


PRODUCT_CUSTOMER_PAIRS_SQL = f"""
SELECT DISTINCT product_id, customer_id FROM invoice_lines WHERE {QUALIFYING}
"""


def product_popularity(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct qualifying buyers per product, overall or in one country."""
    return retail.product_popularity(_lines(spark, tables_dir), country)


PRODUCT_POPULARITY_SQL = f"""
SELECT product_id, COUNT(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {QUALIFYING}
GROUP BY product_id
"""


def top_products(spark: SparkSession, tables_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    """The h products with most distinct buyers, ties by product code, ranked 1..h."""
    return retail.top_products(_lines(spark, tables_dir), h, country)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({PRODUCT_POPULARITY_SQL}) p
QUALIFY rank <= 10
"""


def popularity_listing(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Every product's distinct-buyer count, numbered in binary product-code order."""
    return retail.popularity_listing(_lines(spark, tables_dir), country)


POPULARITY_LISTING_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS INTEGER) AS position, product_id, popularity
FROM ({PRODUCT_POPULARITY_SQL}) p
"""


def retail_run_counts(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """All input rows and the distinct qualifying product-customer pairs, in one row."""
    return retail.run_counts(_lines(spark, tables_dir), country)


RETAIL_RUN_COUNTS_SQL = f"""
SELECT (SELECT COUNT(*) FROM invoice_lines) AS input_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT product_id, customer_id
                              FROM invoice_lines WHERE {QUALIFYING})) AS pairs
"""


def popularity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per (country as stored, product) over all lines."""
    return retail.popularity_by_country(_lines(spark, tables_dir))


POPULARITY_BY_COUNTRY_SQL = f"""
SELECT country, product_id, COUNT(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {QUALIFYING}
GROUP BY country, product_id
"""


def top_products_per_country(spark: SparkSession, tables_dir: str, h: int = 3) -> DataFrame:
    """Each country's h products with most distinct buyers."""
    return retail.top_products_per_country(_lines(spark, tables_dir), h)


TOP_PRODUCTS_PER_COUNTRY_SQL = f"""
SELECT country,
       CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({POPULARITY_BY_COUNTRY_SQL}) p
QUALIFY rank <= 3
"""


def monthly_product_popularity(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Distinct buyers per product per UTC calendar month of sale."""
    return retail.monthly_popularity(_lines(spark, tables_dir), country)


MONTHLY_PRODUCT_POPULARITY_SQL = f"""
SELECT CAST(date_trunc('month', timezone('UTC', invoice_ts)) AS DATE) AS month,
       product_id, COUNT(DISTINCT customer_id) AS popularity
FROM invoice_lines WHERE {QUALIFYING}
GROUP BY 1, 2
"""


def top_products_by_month(spark: SparkSession, tables_dir: str, h: int = 5, country: str = "all") -> DataFrame:
    """Each sale month's h products with most distinct buyers."""
    return retail.top_products_by_month(_lines(spark, tables_dir), h, country)


TOP_PRODUCTS_BY_MONTH_SQL = f"""
SELECT month,
       CAST(ROW_NUMBER() OVER (PARTITION BY month ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity
FROM ({MONTHLY_PRODUCT_POPULARITY_SQL}) p
QUALIFY rank <= 5
"""


def top_products_described(spark: SparkSession, tables_dir: str, h: int = 20, country: str = "all") -> DataFrame:
    """Top products with their catalogue description and list price."""
    return retail.top_products_described(
        _lines(spark, tables_dir), read_product_catalog(spark, tables_dir), h, country
    )


TOP_PRODUCTS_DESCRIBED_SQL = f"""
SELECT t.rank, t.product_id, t.popularity, c.description, c.unit_price
FROM (SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
             product_id, popularity
      FROM ({PRODUCT_POPULARITY_SQL}) p QUALIFY rank <= 20) t
LEFT JOIN product_catalog c ON c.product_id = t.product_id
"""


def customer_breadth(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Per customer: distinct products bought and qualifying lines."""
    return retail.customer_breadth(_lines(spark, tables_dir), country)


CUSTOMER_BREADTH_SQL = f"""
SELECT customer_id, COUNT(DISTINCT product_id) AS products, COUNT(*) AS lines
FROM invoice_lines WHERE {QUALIFYING}
GROUP BY customer_id
"""


def invoice_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row counting repeats, returns, guest lines, cancellations and late arrivals."""
    return retail.quality_report(_lines(spark, tables_dir))


INVOICE_QUALITY_REPORT_SQL = f"""
SELECT COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS repeat_rows,
       COUNT(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
       COUNT(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       COUNT(*) FILTER (WHERE description IS NULL) AS null_description,
       COUNT(*) FILTER (WHERE starts_with(invoice_id, 'C')) AS cancellation_rows,
       COUNT(*) FILTER (WHERE loaded_at > invoice_ts + INTERVAL 24 HOURS) AS late_rows,
       COUNT(*) FILTER (WHERE {QUALIFYING}) AS qualifying
FROM invoice_lines
"""


def approx_product_popularity(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Sketched distinct-buyer count per product (HyperLogLog++)."""
    return retail.approx_popularity(_lines(spark, tables_dir), country)


def approx_top_products(spark: SparkSession, tables_dir: str, h: int = 10, country: str = "all") -> DataFrame:
    """Top products ranked by their sketched distinct-buyer counts."""
    return retail.approx_top_products(_lines(spark, tables_dir), h, country)


def approx_pair_count(spark: SparkSession, tables_dir: str, country: str = "all") -> DataFrame:
    """Sketched number of distinct qualifying pairs, with the exact input row count."""
    return retail.approx_pair_count(_lines(spark, tables_dir), country)


def basket_companions(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """For each product, the products most often sold on the same invoice."""
    return retail.basket_companions(_lines(spark, tables_dir), h)


BASKET_COMPANIONS_SQL = """
WITH sold AS (SELECT DISTINCT invoice_id, product_id FROM invoice_lines WHERE quantity > 0),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS invoices
  FROM sold a JOIN sold b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
  GROUP BY ALL
)
SELECT product_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY invoices DESC, companion_id) AS INTEGER) AS rank,
       companion_id, invoices
FROM pairs QUALIFY rank <= 5
"""


def customer_recommendations(spark: SparkSession, tables_dir: str, h: int = 5) -> DataFrame:
    """Offer each customer products that buyers of their products also bought."""
    return retail.recommendations(_lines(spark, tables_dir), h)


CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM invoice_lines WHERE {QUALIFYING}),
buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id),
shared AS (
  SELECT a.product_id AS p, b.product_id AS q, COUNT(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING COUNT(*) >= 3
), likeness AS (
  SELECT p, q, s.n / sqrt(CAST(x.n AS DOUBLE) * y.n) AS score
  FROM shared s JOIN buyers x ON x.product_id = p JOIN buyers y ON y.product_id = q
), offers AS (
  SELECT b.customer_id, l.q AS product_id, l.score, l.p AS because_of
  FROM bought b JOIN likeness l ON l.p = b.product_id
  ANTI JOIN bought k ON k.customer_id = b.customer_id AND k.product_id = l.q
  QUALIFY ROW_NUMBER() OVER (PARTITION BY b.customer_id, l.q ORDER BY l.score DESC, l.p) = 1
)
SELECT customer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score, because_of
FROM offers QUALIFY rank <= 5
"""


def net_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set returns against earlier purchases and count the buyers who kept something, per product."""
    return retail.net_popularity(_lines(spark, tables_dir))


NET_POPULARITY_SQL = """
WITH moves AS (SELECT DISTINCT * FROM invoice_lines WHERE customer_id IS NOT NULL),
totals AS (
  SELECT *, SUM(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY invoice_ts, quantity <= 0) AS total
  FROM moves
), holdings AS (
  SELECT customer_id, product_id, SUM(quantity) AS units, SUM(greatest(quantity, 0)) AS bought,
         greatest(-MIN(total), 0) AS unmatched
  FROM totals GROUP BY ALL
)
SELECT product_id, COUNT(*) FILTER (WHERE bought > 0) AS buyers,
       COUNT(*) FILTER (WHERE units + unmatched > 0) AS keepers,
       CAST(SUM(bought - units - unmatched) AS BIGINT) AS returned, CAST(SUM(unmatched) AS BIGINT) AS unmatched
FROM holdings GROUP BY product_id HAVING COUNT(*) FILTER (WHERE bought > 0) > 0
"""


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each month of first purchase buy again in later months."""
    return retail.customer_retention(_lines(spark, tables_dir))


CUSTOMER_RETENTION_SQL = f"""
WITH visits AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', invoice_ts)) AS DATE) AS month
  FROM invoice_lines WHERE {QUALIFYING}
), cohorts AS (SELECT customer_id, MIN(month) AS cohort FROM visits GROUP BY customer_id)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, COUNT(*) AS customers
FROM visits JOIN cohorts USING (customer_id) GROUP BY ALL
"""


def customer_season_groups(spark: SparkSession, tables_dir: str, k: int = 13) -> DataFrame:
    """Group customers by the months in which they buy, around k customers who differ most.

    The profiles are written once, as the search for the k customers and the
    assignment both read them.
    """
    profiles = stored(retail.season_profiles(_lines(spark, tables_dir)), "season-profiles")
    picks = farthest_first(profiles.select("customer_id", F.col("profile").alias("features")), k, key="customer_id")
    if not picks:
        return profiles.select("*", F.col("customer_id").alias("center_id"), F.lit(0.0).alias("distance"))
    near = profiles.select("*", nearest_place(F.col("profile"), [p.place for p in picks]).alias("near"))
    centers = F.array(*[F.lit(p.key).cast("bigint") for p in picks])
    return near.select("customer_id", "profile", F.get(centers, F.col("near.rank")).alias("center_id"), "near.distance")
