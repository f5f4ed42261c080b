"""Runnable streaming jobs over the landed tables (triggered until the input is drained)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.tables import publish_external, register_external_table
from tessera.plans import customers as cust
from tessera.plans.layout import Lake
from tessera.sources.files import read_landed_table
from tessera.streaming import jobs as stream


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


STREAM_LINES_TABLE = "sales.order_lines_stream"
STREAM_TOTALS_TABLE = "sales.stream_monthly_totals"
ADMISSIONS_TOTALS_TABLE = "admissions.stream_daily_totals"


def sales_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated order lines from the landed-line stream (sink table sales.order_lines_stream)."""
    lake = Lake.for_source(spark, data_dir)
    sink = lake.path("stream", "landed_lines")
    lines = stream.ingest_order_lines(spark, _source(data_dir, "order_lines_raw"), sink,
                                      lake.path("stream", "_ckpt_landed_lines"))
    register_external_table(spark, STREAM_LINES_TABLE, sink, schema=lines.schema)
    return lines


def sales_stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales totals kept up to date from the order-line stream."""
    lake = Lake.for_source(spark, data_dir)
    sales_stream_ingest(spark, data_dir)
    customers = cust.customer_dimension(read_landed_table(spark, data_dir, "user_payloads"))
    by_customer = stream.customer_month_totals(
        spark, lake.path("stream", "landed_lines"), lake.path("stream", "customer_months"),
        lake.path("stream", "_ckpt_customer_months"))
    return publish_external(stream.monthly_totals(by_customer, customers), STREAM_TOTALS_TABLE,
                            lake.path("stream", "month_totals"))


def admissions_stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupancy totals kept up to date from the admissions-extract stream."""
    lake = Lake.for_source(spark, data_dir)
    countries = read_landed_table(spark, data_dir, "country_lookup")
    return stream.admissions_daily_totals(
        spark, _source(data_dir, "admission_extracts"), countries, lake.path("stream", "admissions_current"),
        lake.path("stream", "admissions_daily_totals"), lake.path("stream", "_ckpt_admissions"))
