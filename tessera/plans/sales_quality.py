"""Checks on the raw order lines: quality counts, exact re-deliveries, dates, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import (month_start, parse_order_date, text_to_decimal, text_to_int,
                                       text_to_number, utc_date)

RAW_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date", "source_file",
               "landed_at"]


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per field: lines, values missing (NULL or blank) and values the typing rules cannot read.

    One pass: all counts are conditional sums in a single aggregation, then
    the one-row result is unpivoted to one row per field.
    """
    rules = {
        "customer_id": text_to_int("customer_id"),
        "product_id": text_to_int("product_id"),
        "quantity": text_to_number("quantity"),
        "price": text_to_decimal("price", 13, 4),
        "order_date": parse_order_date("order_date"),
    }
    aggs = [F.count(F.lit(1)).alias("lines")]
    for field, typed in rules.items():
        missing = F.col(field).isNull() | (F.trim(F.col(field)) == "")
        aggs.append(F.sum(F.when(missing, 1).otherwise(0)).alias(f"{field}_missing"))
        aggs.append(F.sum(F.when(~missing & typed.isNull(), 1).otherwise(0)).alias(f"{field}_unreadable"))
    one = raw.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}_missing`, `{f}_unreadable`" for f in rules)
    return one.selectExpr(f"stack({len(rules)}, {stack}) AS (field, missing, unreadable)", "lines").select(
        "field", "lines", F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce("unreadable", F.lit(0)).cast("bigint").alias("unreadable"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Groups of lines equal in all eight columns (NULLs equal) that occur twice or more."""
    return (raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def order_calendar_parts(raw: DataFrame) -> DataFrame:
    """Each distinct order-date text with its parsed date, month, quarter, year and line count."""
    g = raw.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"))
    d = parse_order_date("order_date")
    return g.select("order_date", d.alias("parsed_date"), F.month(d).alias("Month"),
                    F.quarter(d).alias("Quarter"), F.year(d).alias("Year"), "lines")


def late_lines(raw: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per UTC landing month: lines with a readable order date, late ones, largest delay."""
    d = parse_order_date("order_date")
    land = utc_date("landed_at")
    s = raw.select(month_start(land).alias("land_month"), F.datediff(land, d).alias("delay_days")).where(
        F.col("delay_days").isNotNull())
    return s.groupBy("land_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("delay_days") > late_after_days, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.max("delay_days").cast("int").alias("max_delay_days"))
