"""Exploratory sales analysis: sketches, sampling, trends and forecasts.

All of it reads the stored fact table or the monthly report built from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sketches import bernoulli_sample, distinct_counts, frequent_items, quantiles
from tessera.operators.trend import fit_lines, fit_recent, project
from tessera.plans.sales import exact_quantity
from tessera.plans.sales_reports import with_calendar

TREND_ORIGIN_YEAR = 2022


def approx_distinct_customers_by_month(ds: DataFrame) -> DataFrame:
    """Distinct buying customers and lines per (Year, Month)."""
    c = with_calendar(ds).where(F.col("_date").isNotNull())
    counts = distinct_counts(c, ["Year", "Month"], "customer_id")
    return counts.select("Year", "Month", F.col("distinct").alias("customers"), "lines")


def approx_quantity_quantiles_by_product(ds: DataFrame) -> DataFrame:
    """Count, median and 90th percentile of quantity per product."""
    q = ds.withColumn("_q", exact_quantity().cast("double"))
    return quantiles(q, ["product_id"], "_q", [0.5, 0.9], ["q50", "q90"])


def heavy_hitter_products(ds: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all lines, with counts and shares."""
    return frequent_items(ds, "product_id", min_share)


def sample_by_month(ds: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible sample of the fact table with the order date's Year and Month."""
    columns = ["order_id", "customer_id", "product_id", "order_date", "sale_amount"]
    return with_calendar(bernoulli_sample(ds.select(*columns), fraction, seed)).select(*columns, "Year", "Month")


def _month_index() -> F.Column:
    return (F.col("Year") - TREND_ORIGIN_YEAR) * 12 + F.col("Month") - 1


def product_trends(by_month: DataFrame, min_months: int = 6) -> DataFrame:
    """Linear monthly sales trend per product (t = months since January 2022)."""
    pts = by_month.where(F.col("Month").isNotNull() & F.col("Year").isNotNull()
                         & F.col("Sale_per_month").isNotNull()).withColumn("_t", _month_index())
    fits = fit_lines(pts, ["product_id"], "_t", "Sale_per_month", min_points=min_months)
    return fits.select("product_id", F.col("points").cast("bigint").alias("months"), "slope", "intercept", "r2")


def monthly_forecast(by_month: DataFrame, horizon: int = 3, half_life_months: int = 6) -> DataFrame:
    """Next ``horizon`` months of sales per product, never below zero.

    Each product follows a line through its whole history, in which a month
    weighs half as much as one ``half_life_months`` later.
    """
    pts = by_month.where(F.col("Month").isNotNull() & F.col("Year").isNotNull()
                         & F.col("Sale_per_month").isNotNull()).withColumn("_t", _month_index())
    ahead = project(fit_recent(pts, ["product_id"], "_t", "Sale_per_month", half_life_months), horizon)
    return ahead.select("product_id", (F.floor(F.col("x") / 12) + TREND_ORIGIN_YEAR).cast("int").alias("Year"),
                        (F.pmod("x", F.lit(12)) + 1).cast("int").alias("Month"),
                        F.col("forecast").alias("forecast_sale"), F.col("points").alias("history_months"))
