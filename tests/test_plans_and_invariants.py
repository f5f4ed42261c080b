"""Plan shapes that matter at scale, and laws that tie the reports together."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from tessera.plans import equipment as E
from tessera.plans import population as P
from tessera.plans import sales as S
from tessera.plans import sales_jobs as J
from tessera.plans import sales_reports as R

PYTHON_STAGES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def test_snapshot_window_is_pushed_into_the_scan(spark, sf001):
    slices = spark.read.parquet(os.path.join(sf001, "equipment_slices.parquet"))
    window = slices.where(F.col("eventDate").between(F.lit("2021-10-01").cast("date"), F.lit("2023-12-31").cast("date")))
    text = plan_text(window)
    assert "GreaterThanOrEqual(eventDate,2021-10-01)" in text and "LessThanOrEqual(eventDate,2023-12-31)" in text


def test_population_scan_reads_two_columns(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "population_raw.parquet"))
    text = plan_text(P.pivot_by_code(P.population_cells(raw)))
    assert "ReadSchema: struct<indic_geo:string,y2019:string>" in text


def test_top_products_limit_runs_per_group_before_the_shuffle(spark, sf001):
    ds = S.build_sales_dataset(spark, sf001)
    text = plan_text(R.top_products_per_customer(R.quantity_per_customer_product(ds)))
    assert "WindowGroupLimit" in text


def test_reports_have_no_python_stage(spark, sf001):
    ds = S.build_sales_dataset(spark, sf001)
    for report in (R.sales_per_customer, R.product_sales_by_month, R.customer_monthly_running_total,
                   R.sales_by_temperature_band, R.customer_lifetime_summary):
        text = plan_text(report(ds))
        assert not any(stage in text for stage in PYTHON_STAGES), report.__name__
    slices = spark.read.parquet(os.path.join(sf001, "equipment_slices.parquet"))
    for job in (E.state_transitions, E.slice_overlaps, E.daily_state_hours):
        assert not any(stage in plan_text(job(slices)) for stage in PYTHON_STAGES), job.__name__


def test_equipment_reports_spread_a_machine_by_slice(spark, sf001):
    slices = spark.read.parquet(os.path.join(sf001, "equipment_slices.parquet"))
    for job in (E.daily_state_hours, E.monthly_utilization, E.late_loads, E.site_daily_utilization, E.slice_overlaps):
        first_shuffle = plan_text(job(slices), mode="simple").split("Exchange hashpartitioning")[-1]
        assert first_shuffle.startswith("(slice_id"), job.__name__


def _total(rows, col):
    return sum(r[col] for r in rows if r[col] is not None)


def test_report_totals_agree(spark, sf001):
    ds = S.build_sales_dataset(spark, sf001)
    grand = ds.agg(F.sum(S.exact_amount()).cast("double")).first()[0]
    for report, col in ((R.sales_per_customer, "Total_sale"), (R.total_sales_by_month, "Total_Sale_per_month"),
                        (R.total_sales_by_quarter, "Total_Sale_per_quarter"), (R.product_sales_by_month, "Sale_per_month"),
                        (R.sales_by_city_month, "total_sale"), (R.sales_by_temperature_band, "total_sale")):
        assert abs(_total(report(ds).collect(), col) - grand) < 1e-6 * grand, report.__name__


def test_quarters_add_up_to_months(spark, sf001):
    ds = S.build_sales_dataset(spark, sf001)
    months = R.total_sales_by_month(ds).where("Year is not null").groupBy("Year").agg(F.sum("Total_Sale_per_month").alias("m"))
    quarters = R.total_sales_by_quarter(ds).where("Year is not null").groupBy("Year").agg(
        F.sum("Total_Sale_per_quarter").alias("q"))
    for r in months.join(quarters, "Year").collect():
        assert abs(r.m - r.q) < 1e-6 * abs(r.m)


def test_joined_plus_orphans_is_every_line(spark, sf001):
    joined = J.joined_row_count(spark, sf001).first().row_count
    orphans = J.orphan_order_lines(spark, sf001).count()
    lines = spark.read.parquet(os.path.join(sf001, "order_lines_raw.parquet")).count()
    assert joined + orphans == lines


def test_pivot_keeps_the_sum(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "population_raw.parquet"))
    cells = P.population_cells(raw).where((F.length("country_code") == 2) & F.col("age_group").isin(P.AGE_GROUPS))
    long_sum = cells.agg(F.sum("percentage_2019")).first()[0]
    wide = P.pivot_by_code(P.population_cells(raw))
    wide_sum = wide.agg(sum(F.coalesce(F.sum(g), F.lit(0)) for g in P.AGE_GROUPS)).first()[0]
    assert long_sum == wide_sum


def test_reruns_change_nothing(spark, sf001):
    first = sorted(tuple(r) for r in J.top_customers_by_sales(spark, sf001).collect())
    J.sales_analytics_run(spark, sf001).collect()
    again = sorted(tuple(r) for r in J.top_customers_by_sales(spark, sf001).collect())
    assert first == again
