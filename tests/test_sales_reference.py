"""Sales jobs against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from tessera.plans import sales_jobs as J
from tessera.plans import sales_reference_sql as Q
from tests.compare import compare_with_sql

CASES = [
    ("clean_sales_load", Q.CLEAN_SALES_LOAD_SQL, False),
    ("customer_dimension", Q.CUSTOMER_DIMENSION_SQL, False),
    ("user_payload_elements", Q.USER_PAYLOAD_ELEMENTS_SQL, False),
    ("weather_payload_fields", Q.WEATHER_PAYLOAD_FIELDS_SQL, False),
    ("weather_observations_load", Q.WEATHER_OBSERVATIONS_SQL, False),
    ("customer_weather_enrichment", Q.CUSTOMER_WEATHER_SQL, False),
    ("customers_without_weather", Q.CUSTOMERS_WITHOUT_WEATHER_SQL, False),
    ("customer_email_conflicts", Q.CUSTOMER_EMAIL_CONFLICTS_SQL, False),
    ("weather_request_urls", Q.WEATHER_REQUEST_URLS_SQL, False),
    ("sales_dataset_build", Q.SALES_DATASET_SQL, False),
    ("joined_row_count", Q.JOINED_ROW_COUNT_SQL, False),
    ("sales_per_customer", Q.SALES_PER_CUSTOMER_SQL, False),
    ("avg_quantity_per_product", Q.AVG_QUANTITY_PER_PRODUCT_SQL, True),
    ("quantity_per_customer_product", Q.QUANTITY_PER_CUSTOMER_PRODUCT_SQL, False),
    ("top_products_per_customer", Q.TOP_PRODUCTS_PER_CUSTOMER_SQL, False),
    ("product_sales_by_month", Q.PRODUCT_SALES_BY_MONTH_SQL, False),
    ("product_sales_by_quarter", Q.PRODUCT_SALES_BY_QUARTER_SQL, False),
    ("total_sales_by_month", Q.TOTAL_SALES_BY_MONTH_SQL, False),
    ("total_sales_by_quarter", Q.TOTAL_SALES_BY_QUARTER_SQL, False),
    ("quarterly_sales_above_temperature", Q.QUARTERLY_SALES_ABOVE_TEMPERATURE_SQL, False),
    ("sales_by_city_month", Q.SALES_BY_CITY_MONTH_SQL, False),
    ("sales_by_temperature_band", Q.SALES_BY_TEMPERATURE_BAND_SQL, False),
    ("customer_lifetime_summary", Q.CUSTOMER_LIFETIME_SUMMARY_SQL, False),
    ("product_customer_reach", Q.PRODUCT_CUSTOMER_REACH_SQL, False),
    ("top_customers_by_sales", Q.TOP_CUSTOMERS_BY_SALES_SQL, False),
    ("monthly_top_products", Q.MONTHLY_TOP_PRODUCTS_SQL, False),
    ("month_over_month_growth", Q.MONTH_OVER_MONTH_GROWTH_SQL, False),
    ("customer_monthly_running_total", Q.CUSTOMER_MONTHLY_RUNNING_TOTAL_SQL, False),
    ("orphan_order_lines", Q.ORPHAN_ORDER_LINES_SQL, False),
    ("sales_data_quality_report", Q.SALES_DATA_QUALITY_REPORT_SQL, False),
    ("duplicate_order_lines", Q.DUPLICATE_ORDER_LINES_SQL, False),
    ("order_calendar_parts", Q.ORDER_CALENDAR_PARTS_SQL, False),
    ("late_order_lines", Q.LATE_ORDER_LINES_SQL, False),
    ("customer_order_recency", Q.CUSTOMER_ORDER_RECENCY_SQL, False),
    ("approx_heavy_hitter_products", Q.APPROX_HEAVY_HITTER_PRODUCTS_SQL, False),
    ("customer_weather_refresh_schedule", Q.CUSTOMER_WEATHER_REFRESH_SCHEDULE_SQL, False),
    ("weather_lookup_retry", Q.WEATHER_LOOKUP_RETRY_SQL, False),
]
RAW_CASES = CASES[-9:-4]
LATER_CASES = [
    ("customer_retention_cohorts", Q.CUSTOMER_RETENTION_COHORTS_SQL, False),
    ("products_bought_together", Q.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("monthly_sales_restated", Q.MONTHLY_SALES_RESTATED_SQL, False),
    ("weather_at_order_time", Q.WEATHER_AT_ORDER_TIME_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES + LATER_CASES, ids=[c[0] for c in CASES + LATER_CASES])
def test_matches_reference_sql(spark, sf001, name, sql, ordered):
    df = getattr(J, name)(spark, sf001)
    compare_with_sql(df, sf001, sql, ordered=ordered)


ODD_CASES = CASES[:12] + CASES[-3:] + LATER_CASES


@pytest.mark.parametrize("name,sql,ordered", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, sql, ordered):
    df = getattr(J, name)(spark, odd_dir)
    compare_with_sql(df, odd_dir, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", RAW_CASES, ids=[c[0] for c in RAW_CASES])
def test_raw_line_checks_on_odd_rows(spark, odd_dir, name, sql, ordered):
    df = getattr(J, name)(spark, odd_dir)
    compare_with_sql(df, odd_dir, sql, ordered=ordered)
