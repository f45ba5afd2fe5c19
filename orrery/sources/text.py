"""Parsers for raw export lines: invoice CSV and GPS fixes.

Both exports are headerless, comma-separated and unquoted. A line first
loses one trailing carriage return and then any trailing commas; it is then
split on every comma. Lines that fail a check are not dropped silently: they
keep their ``source``, ``line_no`` and raw ``value`` and carry the name of the
first check they fail, so they can be written to a quarantine table.

All checks are regular expressions and casts evaluated by Spark itself, so
parsing runs in whole-stage codegen on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orrery.functions.geometry import is_finite
from orrery.operators.ordering import with_position

# Reason names, in the order the checks are applied.
INVOICE_CHECKS = ["blank", "field_count", "quantity", "customer"]
POINT_CHECKS = ["blank", "field_count", "not_number", "non_finite"]

INVOICE_FIELDS = 8

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NON_FINITE_WORD = r"^(?i)[+-]?(nan|inf|infinity)$"


def clean_line(value: str | Column = "value") -> Column:
    """Drop one trailing carriage return, then every trailing comma."""
    col = F.col(value) if isinstance(value, str) else value
    no_cr = F.regexp_replace(col, r"\r\z", "")
    return F.regexp_replace(no_cr, r",+\z", "")


def _is_blank(line: Column) -> Column:
    return line.rlike(r"^ *$")


def parse_invoice_text(text: DataFrame) -> DataFrame:
    """Typed invoice fields plus ``reason`` (null for a valid line) for every raw line."""
    fields = F.col("_fields")
    qty_text = F.get(fields, 3)
    cust_text = F.get(fields, 6)
    qty = qty_text.try_cast("int")
    reason = (
        F.when(_is_blank(F.col("_line")), F.lit("blank"))
        .when(F.size(fields) != INVOICE_FIELDS, F.lit("field_count"))
        .when(~qty_text.rlike(r"^[+-]?[0-9]+$") | qty.isNull(), F.lit("quantity"))
        .when(~cust_text.rlike(r"^[0-9]*$"), F.lit("customer"))
    )
    price = F.get(fields, 5).try_cast("double")
    ts = F.try_to_timestamp(
        F.concat(F.get(fields, 4), F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z")
    )
    staged = text.withColumn("_line", clean_line("value")).withColumn(
        "_fields", F.split(F.col("_line"), ",", -1)
    )
    return staged.select(
        "source",
        "line_no",
        "value",
        reason.alias("reason"),
        F.get(fields, 0).alias("invoice_id"),
        F.get(fields, 1).alias("product_id"),
        F.get(fields, 2).alias("description"),
        qty.alias("quantity"),
        ts.alias("invoice_ts"),
        F.when(is_finite(price), price).alias("unit_price"),
        F.when(cust_text == "", F.lit(None).cast("bigint"))
        .otherwise(cust_text.try_cast("bigint"))
        .alias("customer_id"),
        F.get(fields, 7).alias("country"),
    )


INVOICE_TEXT_COLUMNS = [
    "source",
    "line_no",
    "invoice_id",
    "product_id",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
]


def invoice_text_load(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw export lines into typed invoice lines and a quarantine.

    The quarantine keeps ``source``, ``line_no``, ``value`` and ``reason``;
    the two outputs together hold every input line exactly once.
    """
    parsed = parse_invoice_text(text)
    valid = parsed.where(F.col("reason").isNull()).select(*INVOICE_TEXT_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "source", "line_no", "value", "reason"
    )
    return valid, quarantine


def invoice_reject_counts(text: DataFrame) -> DataFrame:
    """Rejected lines per first failing check, with the first offending line."""
    rejected = parse_invoice_text(text).where(F.col("reason").isNotNull())
    first = F.min(F.struct("source", "line_no"))
    return rejected.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        first.getField("source").alias("first_source"),
        first.getField("line_no").alias("first_line_no"),
    )


def parse_point_text(text: DataFrame) -> DataFrame:
    """``x``, ``y`` and ``reason`` (null when valid) for every raw GPS line."""
    fields = F.col("_fields")
    a = F.trim(F.get(fields, 0))
    b = F.trim(F.get(fields, 1))

    def not_number(t: Column) -> Column:
        return ~(t.rlike(_DECIMAL) | t.rlike(_NON_FINITE_WORD))

    def non_finite(t: Column) -> Column:
        return t.rlike(_NON_FINITE_WORD) | ~is_finite(t.try_cast("double"))

    reason = (
        F.when(_is_blank(F.col("_line")), F.lit("blank"))
        .when(F.size(fields) != 2, F.lit("field_count"))
        .when(not_number(a) | not_number(b), F.lit("not_number"))
        .when(non_finite(a) | non_finite(b), F.lit("non_finite"))
    )
    staged = text.withColumn("_line", clean_line("value")).withColumn(
        "_fields", F.split(F.col("_line"), ",", -1)
    )
    return staged.select(
        "source",
        "line_no",
        "value",
        reason.alias("reason"),
        a.try_cast("double").alias("x"),
        b.try_cast("double").alias("y"),
    )


def point_text_load(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered 2-D points from raw GPS lines, and the quarantined lines.

    Valid lines are numbered 0, 1, 2, ... in ascending (source, line_no);
    the numbering is a pure function of the input, so reruns reproduce it.
    """
    parsed = parse_point_text(text)
    valid = parsed.where(F.col("reason").isNull())
    numbered = with_position(valid, ["source", "line_no"], "_pos").select(
        (F.col("_pos") - 1).alias("point_id"),
        F.array("x", "y").alias("features"),
        "source",
        "line_no",
    )
    quarantine = parsed.where(F.col("reason").isNotNull()).select(
        "source", "line_no", "value", "reason"
    )
    return numbered, quarantine


def point_reject_counts(text: DataFrame) -> DataFrame:
    rejected = parse_point_text(text).where(F.col("reason").isNotNull())
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def read_text_lines(spark, path: str) -> DataFrame:
    """Raw lines of text files as ``(source, line_no, value)``, line_no from 1.

    Each line belongs to exactly one input split, and the rows of a split are
    contiguous inside its task, so a line's number is its place inside its
    split (from ``monotonically_increasing_id``) plus the lines of the earlier
    splits of the same file. Only the small table of splits (one row each) is
    aggregated across tasks; no file is ever read by a single task.
    """
    from pyspark.sql import Window

    raw = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )
    blocks = raw.groupBy("source", "_block").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    before = F.coalesce(
        F.sum("_lines").over(
            Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    offsets = blocks.select("source", "_block", "_first", before.alias("_before"))
    return raw.join(F.broadcast(offsets), ["source", "_block"]).select(
        "source",
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
        "value",
    )


def read_transactions(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Headerless 8-field export files to typed invoice lines and a quarantine."""
    return invoice_text_load(read_text_lines(spark, path))


def read_points(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Files of ``x,y`` lines to numbered points (file, then line order) and a quarantine."""
    return point_text_load(read_text_lines(spark, path))
