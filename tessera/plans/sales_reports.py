"""Sales reports over the stored fact table ``sales.dataset``.

Every report is one aggregation (sometimes followed by a ranking window
over the already-aggregated rows), so Spark combines partial results
before the shuffle and a customer or product holding a large share of the
lines never lands in a single task as raw rows. Sums are taken over exact
decimals and converted to double once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_order_date
from tessera.operators.reshape import global_top_k_with_ties, top_k_with_ties
from tessera.plans.sales import exact_amount, exact_quantity


def _money(c: Column) -> Column:
    return c.cast("double")


def with_calendar(ds: DataFrame) -> DataFrame:
    """Adds the parsed order date and its Month, Quarter and Year."""
    d = parse_order_date("order_date")
    return ds.withColumns({"_date": d, "Month": F.month(d), "Quarter": F.quarter(d), "Year": F.year(d)})


def row_count(ds: DataFrame) -> DataFrame:
    """One row: the number of rows of the fact table."""
    return ds.agg(F.count(F.lit(1)).alias("row_count"))


def sales_per_customer(ds: DataFrame) -> DataFrame:
    """``(customer_id, name, Total_sale)``: exact sum of quantity x price per customer."""
    return ds.groupBy("customer_id", "name").agg(_money(F.sum(exact_amount())).alias("Total_sale"))


def avg_quantity_per_product(ds: DataFrame) -> DataFrame:
    """``(product_id, Average_quantity_per_product)``: mean numeric quantity per line."""
    q = exact_quantity()
    avg = F.sum(q).cast("double") / F.count(q)
    return ds.groupBy("product_id").agg(avg.alias("Average_quantity_per_product"))


def quantity_per_customer_product(ds: DataFrame) -> DataFrame:
    """``(customer_id, product_id, Total_quantity)``."""
    return (ds.groupBy("customer_id", "product_id")
            .agg(F.sum(exact_quantity()).cast("double").alias("Total_quantity")))


def top_products_per_customer(per_pair: DataFrame, k: int = 1) -> DataFrame:
    """Each customer's products ranked by total quantity; every tie at rank <= k survives."""
    top = top_k_with_ties(per_pair, ["customer_id"], [F.col("Total_quantity").desc_nulls_last()], k)
    return top.select("customer_id", F.col("product_id").alias("Top_selling_product_id"), "Total_quantity")


def product_sales_by_month(ds: DataFrame) -> DataFrame:
    """``(product_id, Month, Year, Sale_per_month)``; unreadable dates form NULL groups."""
    return (with_calendar(ds).groupBy("product_id", "Month", "Year")
            .agg(_money(F.sum(exact_amount())).alias("Sale_per_month")))


def product_sales_by_quarter(ds: DataFrame) -> DataFrame:
    """``(product_id, Quarter, Year, Sale_per_quarter)``; unreadable dates form NULL groups."""
    return (with_calendar(ds).groupBy("product_id", "Quarter", "Year")
            .agg(_money(F.sum(exact_amount())).alias("Sale_per_quarter")))


def total_sales_by_month(ds: DataFrame) -> DataFrame:
    """``(Month, Year, Total_Sale_per_month)``; months without sales are absent."""
    return (with_calendar(ds).groupBy("Month", "Year")
            .agg(_money(F.sum(exact_amount())).alias("Total_Sale_per_month")))


def total_sales_by_quarter(ds: DataFrame) -> DataFrame:
    """``(Quarter, Year, Total_Sale_per_quarter)``."""
    return (with_calendar(ds).groupBy("Quarter", "Year")
            .agg(_money(F.sum(exact_amount())).alias("Total_Sale_per_quarter")))


def quarterly_sales_above_temperature(ds: DataFrame, threshold: float = 265) -> DataFrame:
    """Quarterly totals over lines whose stored temperature is strictly above the threshold."""
    kept = ds.where(F.col("Temperature") > F.lit(threshold))
    return (with_calendar(kept).groupBy("Quarter", "Year")
            .agg(_money(F.sum(exact_amount())).alias("Total_Sale_per_quarter")))


def sales_by_city_month(ds: DataFrame) -> DataFrame:
    """``(city, Year, Month, total_sale, lines)``; city text as stored."""
    return (with_calendar(ds).groupBy("city", "Year", "Month")
            .agg(_money(F.sum(exact_amount())).alias("total_sale"), F.count(F.lit(1)).alias("lines")))


def sales_by_temperature_band(ds: DataFrame, width: int = 10) -> DataFrame:
    """``(band_start, total_sale, lines, customers)`` per ``width``-kelvin band."""
    band = (F.floor(F.col("Temperature") / width) * width).cast("int")
    return (ds.groupBy(band.alias("band_start"))
            .agg(_money(F.sum(exact_amount())).alias("total_sale"), F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("customer_id").alias("customers")))


def customer_lifetime_summary(ds: DataFrame) -> DataFrame:
    """``(customer_id, first_order_date, last_order_date, orders, lines, total_sale)``."""
    c = with_calendar(ds)
    return c.groupBy("customer_id").agg(
        F.min("_date").alias("first_order_date"), F.max("_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _money(F.sum(exact_amount())).alias("total_sale"))


def product_customer_reach(ds: DataFrame) -> DataFrame:
    """``(product_id, customers, lines, total_quantity, total_sale)``."""
    return ds.groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"),
        F.sum(exact_quantity()).cast("double").alias("total_quantity"),
        _money(F.sum(exact_amount())).alias("total_sale"))


def top_customers_by_sales(per_customer: DataFrame, k: int = 20) -> DataFrame:
    """The k best customers by total sales rounded to cents; ties share a rank and survive the cut."""
    ranked = global_top_k_with_ties(per_customer, F.round(F.col("Total_sale"), 2), k, name="sales_rank")
    return ranked.select("customer_id", "name", "Total_sale", "sales_rank")


def monthly_top_products(by_month: DataFrame, k: int = 10) -> DataFrame:
    """Per month, products ranked by sales rounded to cents (dense ranks), rank <= k."""
    known = by_month.where(F.col("Month").isNotNull() & F.col("Year").isNotNull()
                           & F.col("Sale_per_month").isNotNull())
    top = top_k_with_ties(known, ["Year", "Month"], [F.round("Sale_per_month", 2).desc()], k,
                          name="sales_rank")
    return top.select("Year", "Month", "product_id", "Sale_per_month", F.col("sales_rank").cast("int"))


def month_over_month_growth(by_month: DataFrame) -> DataFrame:
    """Each month's total with the previous calendar month's total and the growth.

    The previous month is found by an equi-join on a month index, so there is
    no global window and months without sales simply have no predecessor.
    """
    known = by_month.where(F.col("Month").isNotNull() & F.col("Year").isNotNull())
    idx = F.col("Year") * 12 + F.col("Month") - 1
    cur = known.select("Year", "Month", F.col("Total_Sale_per_month").alias("total_sale"), idx.alias("_i"))
    prev = known.select((idx + 1).alias("_i"), F.col("Total_Sale_per_month").alias("prev_total"))
    j = cur.join(prev, "_i", "left")
    growth = F.when(F.col("prev_total") != 0, (F.col("total_sale") - F.col("prev_total")) / F.col("prev_total"))
    return j.select("Year", "Month", "total_sale", "prev_total", growth.alias("growth"))


def customer_monthly_running_total(ds: DataFrame) -> DataFrame:
    """Per customer and month: the month's sales and the running total in calendar order.

    The window runs over the per-month aggregates of one customer (at most
    one row per month), never over raw lines.
    """
    c = with_calendar(ds).where(F.col("_date").isNotNull())
    monthly = c.groupBy("customer_id", "Year", "Month").agg(F.sum(exact_amount()).alias("_exact"))
    w = (Window.partitionBy("customer_id").orderBy("Year", "Month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("customer_id", "Year", "Month", _money(F.col("_exact")).alias("month_total"),
                          _money(F.sum("_exact").over(w)).alias("running_total"))


def customer_order_recency(ds: DataFrame, window_days: int = 90) -> DataFrame:
    """Per customer: last order date, days since it and activity in the trailing window.

    The reference day is the latest readable order date of the whole table
    (one global aggregate, joined back as a single row). ``orders_recent``
    and ``sales_recent`` cover orders dated within ``window_days`` days up
    to and including the reference day.
    """
    c = with_calendar(ds).where(F.col("_date").isNotNull())
    ref = c.agg(F.max("_date").alias("_ref"))
    j = c.join(F.broadcast(ref), how="inner")
    recent = F.datediff(F.col("_ref"), F.col("_date")) < window_days
    g = j.groupBy("customer_id", "_ref").agg(
        F.max("_date").alias("last_order_date"),
        F.countDistinct(F.when(recent, F.col("order_id"))).alias("orders_recent"),
        _money(F.sum(F.when(recent, exact_amount()))).alias("sales_recent"))
    return g.select("customer_id", "last_order_date",
                    F.datediff(F.col("_ref"), F.col("last_order_date")).alias("days_since_last_order"),
                    "orders_recent", "sales_recent")


def customer_retention_cohorts(ds: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed over the later months.

    Lines are summed per customer and month first, so the window over one
    customer sees at most one row per month.
    """
    dated = with_calendar(ds).where(F.col("_date").isNotNull())
    monthly = dated.groupBy("customer_id", F.trunc("_date", "month").alias("month")).agg(F.sum(exact_amount()).alias("_exact"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort_month").cast("int")
    cohorts = placed.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), _money(F.sum("_exact")).alias("total_sale"))
    first = F.when(F.col("months_since") == 0, F.col("customers"))
    sized = cohorts.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month")))
    return sized.select("cohort_month", "months_since", "cohort_size", "customers",
                        (F.col("customers") / F.col("cohort_size")).alias("retention"), "total_sale")


def products_bought_together(ds: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with how much more often than by chance (``lift``).

    A product counts once per order. Lines without an order id or product
    belong to no order. Pairs are made within single orders, which hold a
    handful of products, and are combined before their shuffle.
    """
    items = ds.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    left, right = items.toDF("order_id", "product_a"), items.toDF("order_id", "product_b")
    pairs = (left.join(right, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = items.agg(F.countDistinct("order_id").alias("_all"))
    lift = F.col("orders").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.join(sold.toDF("product_a", "orders_a"), "product_a").join(sold.toDF("product_b", "orders_b"), "product_b")
            .join(F.broadcast(total)).select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


def monthly_sales_restated(ds: DataFrame, current: DataFrame) -> DataFrame:
    """Per month, the lines and sales as delivered against those of the current line versions.

    ``current`` holds one version per order and product. Each row counts in
    the month of its own order date; unreadable dates form one group.
    """
    def measured(rows: DataFrame, name: str) -> DataFrame:
        return with_calendar(rows).select("Year", "Month", F.lit(name).alias("kind"), exact_amount().alias("_exact"))

    rows = measured(ds.where(F.col("product_id").isNotNull()), "delivered").unionByName(measured(current, "current"))
    kinds = ("delivered", "current")
    return rows.groupBy("Year", "Month").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in kinds],
        *[_money(F.sum(F.when(F.col("kind") == k, F.col("_exact")))).alias(f"{k}_total") for k in kinds])
