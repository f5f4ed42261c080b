"""Runnable sales jobs: each takes a session and the folder of landed tables.

Each function runs the steps its result needs (typing, customers, weather,
the stored fact table) and returns the published result as a DataFrame.
Reports read the stored fact table ``sales.dataset``, never the sources.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import publish_external, publish_managed, write_version
from tessera.plans import customers as cust
from tessera.plans import sales as S
from tessera.plans import sales_analysis as An
from tessera.plans import recommendations as Rec
from tessera.plans import sales_files as Fl
from tessera.plans import sales_profiles as Pr
from tessera.plans import sales_quality as Qc
from tessera.plans import sales_reports as R
from tessera.plans import weather as wx
from tessera.plans.customer_load import load_customers_with_weather, recorded_customer_api, recorded_weather_service
from tessera.plans.dataset_refresh import Inputs, SalesFacts
from tessera.plans.layout import Lake
from tessera.sources.files import read_landed_table
from tessera.sources.json_schema import field_summary, parsed_objects, type_name
from tessera.sources.payloads import explode_json_array

REPORT_TABLES = {
    "sales.sales_per_customer": R.sales_per_customer,
    "sales.average_quantity_per_product": R.avg_quantity_per_product,
    "sales.quantity_per_customer_product": R.quantity_per_customer_product,
    "sales.product_sales_by_month": R.product_sales_by_month,
    "sales.product_sales_by_quarter": R.product_sales_by_quarter,
    "sales.total_sales_by_month": R.total_sales_by_month,
    "sales.total_sales_by_quarter": R.total_sales_by_quarter,
    "sales.quarterly_sales_above_temperature": R.quarterly_sales_above_temperature,
}


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_landed_table(spark, data_dir, name)


def clean_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines, published as external Parquet table sales.salesdata."""
    lake = Lake.for_source(spark, data_dir)
    return S.publish_clean_sales(_raw(spark, data_dir, "order_lines_raw"), lake)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of every customer, published as external table sales.customer."""
    lake = Lake.for_source(spark, data_dir)
    return S.publish_customers(_raw(spark, data_dir, "user_payloads"), lake)


def user_payload_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user element of every usable customer payload, flattened."""
    return cust.user_elements(_raw(spark, data_dir, "user_payloads"))


def weather_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five numeric measures of every usable weather response."""
    return wx.weather_fields(_raw(spark, data_dir, "weather_payloads"))


def weather_observations_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored current observation per coordinate."""
    return S.publish_observations(_raw(spark, data_dir, "weather_payloads"))


def customer_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with their stored weather measures, published as sales.customer_weather."""
    lake = Lake.for_source(spark, data_dir)
    customers = S.publish_customers(_raw(spark, data_dir, "user_payloads"), lake)
    observations = S.publish_observations(_raw(spark, data_dir, "weather_payloads"))
    return S.publish_customer_weather(customers, observations, lake)


def customers_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose enrichment is empty, with the reason (coverage check)."""
    customers = S.publish_customers(_raw(spark, data_dir, "user_payloads"), Lake.for_source(spark, data_dir))
    observations = S.publish_observations(_raw(spark, data_dir, "weather_payloads"))
    return wx.customers_without_weather(wx.enrich_customers(customers, observations), observations)


def customer_email_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails shared by several customer ids once case and spaces are ignored."""
    return cust.email_conflicts(cust.customer_dimension(_raw(spark, data_dir, "user_payloads")))


def weather_request_urls(spark: SparkSession, data_dir: str,
                         base: str = "https://weather.service.invalid/data/2.5/weather") -> DataFrame:
    """One request URL per distinct customer coordinate."""
    return wx.request_urls(cust.customer_dimension(_raw(spark, data_dir, "user_payloads")), base)


def customer_weather_refresh_schedule(spark: SparkSession, data_dir: str, as_of=None,
                                      max_age_days: int = 30) -> DataFrame:
    """Coordinates whose stored observation is missing or stale as of a time.

    ``as_of`` defaults to the time of the newest landed weather response.
    """
    customers = cust.customer_dimension(_raw(spark, data_dir, "user_payloads"))
    responses = _raw(spark, data_dir, "weather_payloads")
    observations = S.publish_observations(responses)
    if as_of is None:
        as_of = F.lit(responses.agg(F.max("requested_at")).first()[0])
    return wx.refresh_schedule(customers, observations, as_of, max_age_days)


def sales_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 17-column fact table behind every sales report; rebuilt when the sources have changed."""
    return S.build_sales_dataset(spark, data_dir)


def joined_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of order lines that survive the join to customers."""
    return R.row_count(S.build_sales_dataset(spark, data_dir))


def sales_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per customer; saved as sales.sales_per_customer."""
    ds = S.build_sales_dataset(spark, data_dir)
    return publish_managed(R.sales_per_customer(ds), "sales.sales_per_customer")


def avg_quantity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean line quantity per product, ordered by product; saved as sales.average_quantity_per_product."""
    ds = S.build_sales_dataset(spark, data_dir)
    table = publish_managed(R.avg_quantity_per_product(ds), "sales.average_quantity_per_product")
    return table.orderBy(F.col("product_id").asc_nulls_first())


def quantity_per_customer_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity each customer bought of each product."""
    return R.quantity_per_customer_product(S.build_sales_dataset(spark, data_dir))


def top_products_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's top products by quantity, ties kept; saved as sales.top_selling_pro_percustomer."""
    ds = S.build_sales_dataset(spark, data_dir)
    top = R.top_products_per_customer(R.quantity_per_customer_product(ds))
    return publish_managed(top, "sales.top_selling_pro_percustomer")


def product_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every product per calendar month of each year."""
    return R.product_sales_by_month(S.build_sales_dataset(spark, data_dir))


def product_sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every product per calendar quarter of each year."""
    return R.product_sales_by_quarter(S.build_sales_dataset(spark, data_dir))


def total_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar month of each year."""
    return R.total_sales_by_month(S.build_sales_dataset(spark, data_dir))


def total_sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar quarter of each year."""
    return R.total_sales_by_quarter(S.build_sales_dataset(spark, data_dir))


def quarterly_sales_above_temperature(spark: SparkSession, data_dir: str, threshold: float = 265) -> DataFrame:
    """Quarterly sales over lines whose customer's stored temperature exceeds the threshold."""
    return R.quarterly_sales_above_temperature(S.build_sales_dataset(spark, data_dir), threshold)


def sales_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and lines per customer city and calendar month."""
    return R.sales_by_city_month(S.build_sales_dataset(spark, data_dir))


def sales_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, lines and customers per 10-kelvin band of the stored temperature."""
    return R.sales_by_temperature_band(S.build_sales_dataset(spark, data_dir))


def customer_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order date, orders, lines and total sales."""
    return R.customer_lifetime_summary(S.build_sales_dataset(spark, data_dir))


def product_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: distinct customers, lines, total quantity and sales."""
    return R.product_customer_reach(S.build_sales_dataset(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty best customers by sales rounded to cents, ties at the cut kept."""
    return R.top_customers_by_sales(R.sales_per_customer(S.build_sales_dataset(spark, data_dir)))


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten best products by sales rounded to cents (dense ranks, ties kept)."""
    return R.monthly_top_products(R.product_sales_by_month(S.build_sales_dataset(spark, data_dir)))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals with the previous calendar month's total and the growth."""
    return R.month_over_month_growth(R.total_sales_by_month(S.build_sales_dataset(spark, data_dir)))


def customer_monthly_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's monthly sales with the running total in calendar order."""
    return R.customer_monthly_running_total(S.build_sales_dataset(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines the customer join drops: unreadable id or unknown customer."""
    customers = cust.customer_dimension(_raw(spark, data_dir, "user_payloads"))
    return S.orphan_lines(_raw(spark, data_dir, "order_lines_raw"), customers)


def sales_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole sales job: every step published, then every report saved as a table.

    Returns one row per published table with its row count.
    """
    ds = S.build_sales_dataset(spark, data_dir)
    lake = Lake.for_source(spark, data_dir)
    customers = S.publish_customers(_raw(spark, data_dir, "user_payloads"), lake)
    observations = S.publish_observations(_raw(spark, data_dir, "weather_payloads"))
    published = {
        S.LINES_TABLE: S.publish_clean_sales(_raw(spark, data_dir, "order_lines_raw"), lake),
        S.CUSTOMER_TABLE: customers,
        S.OBSERVATION_TABLE: observations,
        S.CUSTOMER_WEATHER_TABLE: S.publish_customer_weather(customers, observations, lake),
        S.DATASET_TABLE: ds,
    }
    for name, report in REPORT_TABLES.items():
        published[name] = publish_managed(report(ds), name)
    top = R.top_products_per_customer(R.quantity_per_customer_product(ds))
    published["sales.top_selling_pro_percustomer"] = publish_managed(top, "sales.top_selling_pro_percustomer")
    counts = None
    for name, rows in published.items():
        part = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def sales_data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw field: missing values and values the typing rules cannot read."""
    return Qc.data_quality_report(_raw(spark, data_dir, "order_lines_raw"))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once with identical content."""
    return Qc.duplicate_lines(_raw(spark, data_dir, "order_lines_raw"))


def order_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw order-date text parsed into date, month, quarter and year."""
    return Qc.order_calendar_parts(_raw(spark, data_dir, "order_lines_raw"))


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month: order lines landing more than 30 days after their order date."""
    return Qc.late_lines(_raw(spark, data_dir, "order_lines_raw"))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per month."""
    return An.approx_distinct_customers_by_month(S.build_sales_dataset(spark, data_dir))


def approx_quantity_quantiles_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line quantity per product."""
    return An.approx_quantity_quantiles_by_product(S.build_sales_dataset(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least one percent of all sales lines."""
    return An.heavy_hitter_products(S.build_sales_dataset(spark, data_dir))


def sales_sample_by_month(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reproducible one-percent sample of sales lines with their calendar month."""
    return An.sample_by_month(S.build_sales_dataset(spark, data_dir), 0.01, seed)


def product_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear monthly sales trend per product with at least six months of sales."""
    return An.product_trends(R.product_sales_by_month(S.build_sales_dataset(spark, data_dir)))


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales forecast per product for the three months after its last month of sales."""
    return An.monthly_forecast(R.product_sales_by_month(S.build_sales_dataset(spark, data_dir)))


def sales_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every landed order-line file not merged before into the current sales table."""
    lake = Lake.for_source(spark, data_dir)
    return S.merge_landed_batches(spark, _raw(spark, data_dir, "order_lines_raw"), lake.path("sales", "upsert"))


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges new customer payloads into the stored version history and returns the history."""
    lake = Lake.for_source(spark, data_dir)
    return cust.merge_payload_history(spark, _raw(spark, data_dir, "user_payloads"),
                                      lake.path("sales", "customer_history"))


def weather_lookup_retry(spark: SparkSession, data_dir: str, max_rounds: int = 3) -> DataFrame:
    """Retry schedule over the customer coordinates, replaying the landed weather responses.

    Round r of the schedule is answered by each coordinate's r-th recorded
    response; coordinates resolved in a round are not asked again.
    """
    lake = Lake.for_source(spark, data_dir)
    customers = cust.customer_dimension(_raw(spark, data_dir, "user_payloads"))
    coords = wx.distinct_coordinates(customers)
    fetch_round = wx.replay_rounds(_raw(spark, data_dir, "weather_payloads"))
    return wx.retry_lookups(spark, coords, fetch_round, max_rounds, lake.path("weather", "retry"))


def weather_fetch(spark: SparkSession, data_dir: str, fetch,
                  base: str = "https://weather.service.invalid/data/2.5/weather",
                  partitions: int | None = None) -> DataFrame:
    """Calls the weather service once per distinct customer coordinate and lands every answer.

    ``fetch`` is ``url -> (status, body)``; it adds any credential itself.
    The responses are stored below ``<lake>/weather/responses`` and read from there.
    """
    lake = Lake.for_source(spark, data_dir)
    customers = cust.customer_dimension(_raw(spark, data_dir, "user_payloads"))
    requests = wx.request_urls(customers, base)
    landed = wx.fetch_for_coordinates(requests, fetch, partitions)
    return write_version(landed, lake.path("weather", "responses"))


def sales_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales lines landed as CSV files and loaded from them; one log row per file."""
    lake = Lake.for_source(spark, data_dir)
    return Fl.load_sales_files(spark, Fl.landed_sales_files(spark, data_dir, lake), lake)


def sales_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed sales files that don't fit the declared types, with the fields at fault."""
    lake = Lake.for_source(spark, data_dir)
    return Fl.set_aside_unfit_lines(spark, Fl.landed_sales_files(spark, data_dir, lake), lake)


def user_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the customer API's users with its type and counts; the users load under that schema."""
    users = explode_json_array(cust.usable_payloads(_raw(spark, data_dir, "user_payloads")), "body", ["payload_id", "fetched_at"])
    summary = field_summary(users, "element")
    nested = users.where(F.json_object_keys("element").isNotNull()).withColumn("user", parsed_objects("element", summary)).drop("element")
    publish_external(nested, "sales.users", Lake.for_source(spark, data_dir).path("sales", "users"))
    return summary.select(F.array_join("path", ".").alias("path"), type_name("kinds").alias("type"), "filled", "nulls")


def customer_api_weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and the weather at their coordinates in one run, over the recorded answers of both services."""
    payloads = _raw(spark, data_dir, "user_payloads")
    return load_customers_with_weather(payloads.select("request_url").distinct(), recorded_customer_api(payloads),
                                       recorded_weather_service(_raw(spark, data_dir, "weather_history")), Lake.for_source(spark, data_dir))


def weather_fetch_distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer the recorded weather service gives when asked for each distinct customer coordinate."""
    places = wx.distinct_coordinates(cust.customer_dimension(_raw(spark, data_dir, "user_payloads")))
    answers = recorded_weather_service(_raw(spark, data_dir, "weather_history"))(places)
    landed = answers.select("lat", "lng", "requested_at", "http_status", "body", "error")
    return write_version(landed, Lake.for_source(spark, data_dir).path("weather", "responses"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every customer that they haven't bought yet, best first."""
    bought = write_version(Rec.purchases(S.build_sales_dataset(spark, data_dir)), Lake.for_source(spark, data_dir).path("sales", "purchases"))
    return Rec.recommend_products(bought, Rec.fit_tastes(bought))


def sales_with_profile_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line of a known customer with the profile valid when it was ordered."""
    lake = Lake.for_source(spark, data_dir)
    lines = Pr.store_lines_by_customer(S.type_order_lines(_raw(spark, data_dir, "order_lines_raw")), lake)
    history = cust.profile_history(cust.user_versions(_raw(spark, data_dir, "user_payloads")))
    return Pr.lines_with_profile(lines, Pr.store_profiles_by_customer(history, lake))


def refreshed_sales_dataset(spark: SparkSession, data_dir: str,
                            build_times: tuple[str, ...] = ("2024-11-15 00:00:00+00:00", "2025-06-01 00:00:00+00:00")) -> DataFrame:
    """The fact table kept up to date by builds as of each given time and one over all that has arrived."""
    facts = SalesFacts(spark, Lake.for_source(spark, data_dir).path("sales", "facts"))
    inputs = Inputs(*[spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet") for name in S.SALES_INPUTS])
    for until in (*[datetime.fromisoformat(t) for t in build_times], None):
        facts.refresh(inputs, until)
    return facts.current()


def customer_order_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: days since the last order and the last 90 days' orders and sales."""
    return R.customer_order_recency(S.build_sales_dataset(spark, data_dir))


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in every later month."""
    return R.customer_retention_cohorts(S.build_sales_dataset(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought in the same order, with their lift over chance."""
    return R.products_bought_together(S.build_sales_dataset(spark, data_dir))


def monthly_sales_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales as delivered against sales after repeats and corrections are resolved."""
    current = sales_incremental_upsert(spark, data_dir)
    customers = cust.customer_dimension(_raw(spark, data_dir, "user_payloads")).select(F.col("id").alias("customer_id"))
    return R.monthly_sales_restated(S.build_sales_dataset(spark, data_dir), current.join(customers, "customer_id", "left_semi"))


def weather_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line with the weather last observed at its customer's place by the order date."""
    lines = S.type_order_lines(_raw(spark, data_dir, "order_lines_raw"))
    customers = cust.customer_dimension(_raw(spark, data_dir, "user_payloads"))
    return S.lines_with_past_weather(lines, customers, _raw(spark, data_dir, "weather_history"))
