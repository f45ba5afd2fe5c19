"""Jobs that start from raw export lines.

Loaders write a typed table and a quarantine table (every rejected line with
its reason) under the job's folder in the shared checkpoint location, and
return the typed table read back from disk. Writes overwrite, so rerunning a
loader on the same input adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery import storage
from orrery.operators import cover, proximity, retail
from orrery.plans import kcenter_jobs
from orrery.sources import text
from orrery.sources.tables import read_invoice_text, read_pickup_text, table_path


def load_invoice_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse, validate and write the typed invoice table and its quarantine."""
    out_dir = out_dir or storage.job_dir(spark, "invoice_text_load", table_path(tables_dir, "invoice_text"))
    valid, quarantine = text.invoice_text_load(read_invoice_text(spark, tables_dir))
    lines = storage.write_table(valid, f"{out_dir}/lines")
    rejected = storage.write_table(quarantine, f"{out_dir}/quarantine")
    return lines, rejected


def invoice_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines from raw export lines (invalid lines go to the quarantine table)."""
    lines, _ = load_invoice_text(spark, tables_dir)
    return lines


def invoice_text_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw export lines per first failing check."""
    return text.invoice_reject_counts(read_invoice_text(spark, tables_dir))


def _retail_report(spark: SparkSession, tables_dir: str, country: str) -> tuple[DataFrame, int, int, str]:
    out_dir = storage.job_dir(spark, f"retail_report_{country}", table_path(tables_dir, "invoice_text"))
    lines, _ = load_invoice_text(spark, tables_dir, out_dir)
    input_lines = read_invoice_text(spark, tables_dir).count()
    pairs = retail.product_customer_pairs(lines, country).count()
    return lines, input_lines, pairs, out_dir


def retail_report_top(spark: SparkSession, tables_dir: str, h: int = 5, country: str = "all") -> DataFrame:
    """Whole retail job from raw lines: counts, pairs, and the top-h products."""
    lines, input_lines, pairs, out_dir = _retail_report(spark, tables_dir, country)
    top = retail.top_products(lines, h, country).select(
        "rank", "product_id", "popularity",
        F.lit(input_lines).cast("bigint").alias("input_lines"), F.lit(pairs).cast("bigint").alias("pairs"),
    )
    return storage.write_table(top, f"{out_dir}/top")


def retail_report_listing(spark: SparkSession, tables_dir: str, country: str = "Brevania") -> DataFrame:
    """Whole retail job with h = 0: every product in binary product-code order."""
    lines, input_lines, pairs, out_dir = _retail_report(spark, tables_dir, country)
    listing = retail.popularity_listing(lines, country).select(
        "position", "product_id", "popularity",
        F.lit(input_lines).cast("bigint").alias("input_lines"), F.lit(pairs).cast("bigint").alias("pairs"),
    )
    return storage.write_table(listing.orderBy("position"), f"{out_dir}/listing")


def load_point_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse GPS lines, number the valid ones, write points and quarantine."""
    out_dir = out_dir or storage.job_dir(spark, "point_text_load", table_path(tables_dir, "pickup_text"))
    points, quarantine = text.point_text_load(read_pickup_text(spark, tables_dir))
    pts = storage.write_table(points, f"{out_dir}/points")
    rejected = storage.write_table(quarantine, f"{out_dir}/quarantine")
    return pts, rejected


def point_text_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered 2-D points from raw GPS lines (invalid lines go to the quarantine table)."""
    pts, _ = load_point_text(spark, tables_dir)
    return pts


def point_text_reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw GPS lines per first failing check."""
    return text.point_reject_counts(read_pickup_text(spark, tables_dir))


def _report_points(spark: SparkSession, tables_dir: str, job: str):
    out_dir = storage.job_dir(spark, job, table_path(tables_dir, "pickup_text"))
    pts, _ = load_point_text(spark, tables_dir, out_dir)
    return pts.withColumn("x", F.col("features")[0]).withColumn("y", F.col("features")[1]), out_dir


def kcenter_direct_report(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, alpha: float = 0.0) -> DataFrame:
    """Raw GPS lines to the direct solver's run figures and exact objective."""
    pts, out_dir = _report_points(spark, tables_dir, "kcenter_direct_report")
    sol = cover.solve_distributed(pts, k, z, alpha, trace=False)
    storage.write_table(kcenter_jobs.centers_frame(spark, sol), f"{out_dir}/centers")
    n, obj = proximity.outlier_objective(kcenter_jobs.assign_to_solution(pts, sol), z)
    return spark.createDataFrame(
        [(n, k, z, sol.initial_guess, sol.final_guess, sol.guesses, obj)],
        "n bigint, k int, z int, initial_guess double, final_guess double, guesses int, objective double",
    )


def kcenter_coreset_report(spark: SparkSession, tables_dir: str, k: int = 10, z: int = 20, shards: int = 8) -> DataFrame:
    """Raw GPS lines to the two-round solver's run figures and exact objective."""
    pts, out_dir = _report_points(spark, tables_dir, "kcenter_coreset_report")
    cs = storage.write_table(kcenter_jobs.coresets(pts, k, z, shards), f"{out_dir}/coresets")
    sol = cover.solve_coreset(cs, k, z, alpha=2.0)
    storage.write_table(kcenter_jobs.centers_frame(spark, sol), f"{out_dir}/centers")
    n, obj = proximity.outlier_objective(kcenter_jobs.assign_to_solution(pts, sol), z)
    return spark.createDataFrame(
        [(n, k, z, shards, sol.initial_guess, sol.final_guess, sol.guesses, obj)],
        "n bigint, k int, z int, L int, initial_guess double, final_guess double, guesses int, objective double",
    )


# The parsing rules restated in SQL over the raw-line tables.
INVOICE_PARSED_SQL = r"""
WITH c AS (
  SELECT source, line_no, value,
         regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line
  FROM invoice_text
), f AS (
  SELECT *, string_split(line, ',') AS fields FROM c
)
SELECT source, line_no, value,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN NOT regexp_full_match(fields[4], '[+-]?[0-9]+') OR TRY_CAST(fields[4] AS INTEGER) IS NULL THEN 'quantity'
            WHEN NOT regexp_full_match(fields[7], '[0-9]*') THEN 'customer'
       END AS reason,
       fields[1] AS invoice_id, fields[2] AS product_id, fields[3] AS description,
       TRY_CAST(fields[4] AS INTEGER) AS quantity,
       TRY_STRPTIME(fields[5], '%Y-%m-%d %H:%M:%S') AS invoice_ts,
       CASE WHEN isfinite(TRY_CAST(fields[6] AS DOUBLE)) THEN TRY_CAST(fields[6] AS DOUBLE) END AS unit_price,
       CASE WHEN fields[7] = '' THEN NULL ELSE TRY_CAST(fields[7] AS BIGINT) END AS customer_id,
       fields[8] AS country
FROM f
"""

INVOICE_TEXT_LOAD_SQL = f"""
SELECT source, line_no, invoice_id, product_id, description, quantity, invoice_ts, unit_price, customer_id, country
FROM ({INVOICE_PARSED_SQL}) p WHERE reason IS NULL
"""

INVOICE_TEXT_REJECT_COUNTS_SQL = f"""
SELECT reason, COUNT(*) AS lines, arg_min(source, (source, line_no)) AS first_source,
       arg_min(line_no, (source, line_no)) AS first_line_no
FROM ({INVOICE_PARSED_SQL}) p WHERE reason IS NOT NULL GROUP BY reason
"""

_REPORT_PAIRS = f"""
SELECT DISTINCT product_id, customer_id FROM ({INVOICE_TEXT_LOAD_SQL}) l
WHERE quantity > 0 AND customer_id IS NOT NULL {{country}}
"""

RETAIL_REPORT_TOP_SQL = f"""
WITH pairs AS ({_REPORT_PAIRS.format(country="")}),
pop AS (SELECT product_id, COUNT(*) AS popularity FROM pairs GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY popularity DESC, product_id) AS INTEGER) AS rank,
       product_id, popularity,
       (SELECT COUNT(*) FROM invoice_text) AS input_lines,
       (SELECT COUNT(*) FROM pairs) AS pairs
FROM pop QUALIFY rank <= 5
"""

RETAIL_REPORT_LISTING_SQL = f"""
WITH pairs AS ({_REPORT_PAIRS.format(country="AND country = 'Brevania'")}),
pop AS (SELECT product_id, COUNT(*) AS popularity FROM pairs GROUP BY product_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS INTEGER) AS position,
       product_id, popularity,
       (SELECT COUNT(*) FROM invoice_text) AS input_lines,
       (SELECT COUNT(*) FROM pairs) AS pairs
FROM pop
"""

POINT_PARSED_SQL = r"""
WITH c AS (
  SELECT source, line_no, value,
         regexp_replace(regexp_replace(value, '\r$', ''), ',+$', '') AS line
  FROM pickup_text
), f AS (
  SELECT *, string_split(line, ',') AS fields FROM c
), t AS (
  SELECT *, trim(fields[1]) AS a, trim(fields[2]) AS b FROM f
)
SELECT source, line_no, value,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN len(fields) <> 2 THEN 'field_count'
            WHEN NOT (regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      OR regexp_full_match(lower(a), '[+-]?(nan|inf|infinity)'))
              OR NOT (regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      OR regexp_full_match(lower(b), '[+-]?(nan|inf|infinity)')) THEN 'not_number'
            WHEN regexp_full_match(lower(a), '[+-]?(nan|inf|infinity)') OR NOT COALESCE(isfinite(TRY_CAST(a AS DOUBLE)), FALSE)
              OR regexp_full_match(lower(b), '[+-]?(nan|inf|infinity)') OR NOT COALESCE(isfinite(TRY_CAST(b AS DOUBLE)), FALSE)
              THEN 'non_finite'
       END AS reason,
       TRY_CAST(a AS DOUBLE) AS x, TRY_CAST(b AS DOUBLE) AS y
FROM t
"""

POINT_TEXT_LOAD_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY source, line_no) - 1 AS point_id, [x, y] AS features, source, line_no
FROM ({POINT_PARSED_SQL}) p WHERE reason IS NULL
"""

POINT_TEXT_REJECT_COUNTS_SQL = f"""
SELECT reason, COUNT(*) AS lines FROM ({POINT_PARSED_SQL}) p WHERE reason IS NOT NULL GROUP BY reason
"""
