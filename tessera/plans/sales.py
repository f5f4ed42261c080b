"""The sales job: typed order lines, customers with weather, the fact table.

Order lines land as CSV text. They are typed once, published as an
external Parquet table, joined to the customer-with-weather table and
stored as the fact table ``sales.dataset`` that every sales report reads.

Money is exact: quantity text is read as a decimal, multiplied by the
decimal(13,4) price and summed as decimals; only published values are
converted to double, so totals do not depend on the order of summation.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_order_date, quantity_times_price, text_to_decimal, text_to_int, text_to_number
from tessera.operators.inputs import input_fingerprint
from tessera.operators.tables import publish_external, publish_managed, publish_stored
from tessera.plans import customers as cust
from tessera.plans import weather as wx
from tessera.plans.layout import Lake
from tessera.sources.files import read_landed_table

DATABASE = "sales"
LINES_TABLE = "sales.salesdata"
CUSTOMER_TABLE = "sales.customer"
OBSERVATION_TABLE = "sales.weather_observations"
CUSTOMER_WEATHER_TABLE = "sales.customer_weather"
DATASET_TABLE = "sales.dataset"

RAW_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date",
               "source_file", "landed_at"]
LINE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "price", "order_date"]
CUSTOMER_COLUMNS = ["name", "username", "email", "city", "lat", "lng",
                    "humidity", "Temperature", "Pressure", "Wind_speed"]


def typed_line_columns() -> list[Column]:
    """The six typed columns of an order line, from its raw text columns."""
    return [
        F.col("order_id"),
        text_to_int("customer_id").alias("customer_id"),
        text_to_int("product_id").alias("product_id"),
        F.col("quantity"),
        text_to_decimal("price", 13, 4).alias("price"),
        F.col("order_date"),
    ]


def type_order_lines(raw: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Raw order-line text to the six-column sales table (one row per raw line)."""
    extra = [F.col("source_file"), F.col("landed_at")] if keep_landing else []
    return raw.select(*typed_line_columns(), *extra)


def exact_quantity(col: str = "quantity") -> Column:
    """Quantity text as an exact decimal (NULL when not a decimal number)."""
    return text_to_number(col)


def exact_amount(quantity: str = "quantity", price: str = "price") -> Column:
    """quantity x price as an exact decimal; NULL when either is NULL."""
    return exact_quantity(quantity) * F.col(price)


def sales_dataset(lines: DataFrame, customers_with_weather: DataFrame) -> DataFrame:
    """Inner join of typed lines to customers with weather, plus ``sale_amount``.

    Lines with a NULL or unknown customer id drop; repeated lines stay. The
    customer side has one row per id, so the join never multiplies lines;
    a customer holding a large share of lines is a skewed key that adaptive
    execution splits (or the customer side is broadcast when small).
    """
    c = customers_with_weather.withColumnRenamed("id", "_cid")
    joined = lines.join(c, F.col("customer_id") == F.col("_cid"), "inner")
    return joined.select(*LINE_COLUMNS, *CUSTOMER_COLUMNS,
                         quantity_times_price("quantity", "price").alias("sale_amount"))


def lines_with_past_weather(lines: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Lines of known customers with the observation valid on their order date.

    Weather is looked up once for each distinct place and date, and joined
    back by both, so a customer with very many lines is spread over the dates.
    """
    places = customers.select(F.col("id").alias("_cid"), "lat", "lng")
    placed = lines.join(places, F.col("customer_id") == F.col("_cid")).withColumns(
        {"order_date": parse_order_date("order_date"), "sale_amount": quantity_times_price("quantity", "price")})
    known = placed.where(wx.has_coordinate() & F.col("order_date").isNotNull())
    weather = wx.weather_on_dates(known.select("lat", "lng", F.col("order_date").alias("day")).distinct(), history)
    weather = weather.withColumnsRenamed({"lat": "_lat", "lng": "_lng"})
    same = (F.col("lat") == F.col("_lat")) & (F.col("lng") == F.col("_lng")) & (F.col("order_date") == F.col("day"))
    return placed.join(weather, same, "left").select(
        "order_id", "customer_id", "product_id", "order_date", "sale_amount", "observed_at", *wx.MEASURES)


def orphan_lines(lines_raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed lines that the customer join drops, with the reason."""
    typed = lines_raw.select(*typed_line_columns(), F.col("customer_id").alias("raw_customer_id"))
    ids = customers.select(F.col("id").alias("_cid"))
    orphans = typed.join(ids, F.col("customer_id") == F.col("_cid"), "left_anti")
    reason = F.when(F.col("customer_id").isNull(), "unreadable_id").otherwise("unknown_customer")
    return orphans.select("order_id", "customer_id", "product_id", "raw_customer_id",
                          reason.alias("reason"))


# --- the job, step by step, publishing each table ---------------------------------


def publish_clean_sales(raw: DataFrame, lake: Lake) -> DataFrame:
    """Types the landed lines and publishes them as external table ``sales.salesdata``."""
    return publish_external(type_order_lines(raw), LINES_TABLE, lake.path("sales", "salesdata"))


def publish_customers(payloads: DataFrame, lake: Lake) -> DataFrame:
    """Builds the customer dimension and publishes it as external table ``sales.customer``."""
    return publish_external(cust.customer_dimension(payloads), CUSTOMER_TABLE, lake.path("sales", "customer"))


def publish_observations(responses: DataFrame) -> DataFrame:
    """Stores one current observation per coordinate before anything joins it."""
    return publish_managed(wx.weather_observations(responses), OBSERVATION_TABLE)


def publish_customer_weather(customers: DataFrame, observations: DataFrame, lake: Lake) -> DataFrame:
    """Publishes customers with weather as external table ``sales.customer_weather``."""
    return publish_external(wx.enrich_customers(customers, observations), CUSTOMER_WEATHER_TABLE,
                            lake.path("sales", "customer_weather"))


SALES_INPUTS = ["order_lines_raw", "user_payloads", "weather_payloads"]


def stored_build(spark: SparkSession, log: str, fingerprint: str) -> str | None:
    """Folder of what was completely built from these inputs before, or None."""
    try:
        builds = spark.read.parquet(log)
    except AnalysisException:
        return None
    return builds.where(F.col("inputs") == fingerprint).agg(F.min("path")).first()[0]


def log_build(spark: SparkSession, log: str, fingerprint: str, path: str) -> None:
    """Records that ``path`` holds all that is built from these inputs."""
    spark.createDataFrame([(fingerprint, path)], "inputs string, path string").write.mode("append").parquet(log)


def build_sales_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the sales job up to the stored fact table and returns its rows.

    A log beside the stored rows tells which input files each build was made
    from. A build from the same files is reused, also by other sessions, and
    is never written to again. Builds that start side by side each store
    their own rows, and later runs agree on one of them.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in SALES_INPUTS]
    fingerprint = input_fingerprint(spark, paths)
    lake = Lake.for_source(spark, data_dir)
    log = lake.path("sales", "dataset_builds")
    path = stored_build(spark, log, fingerprint)
    if path is None:
        lines = publish_clean_sales(read_landed_table(spark, data_dir, "order_lines_raw"), lake)
        customers = publish_customers(read_landed_table(spark, data_dir, "user_payloads"), lake)
        observations = publish_observations(read_landed_table(spark, data_dir, "weather_payloads"))
        enriched = publish_customer_weather(customers, observations, lake)
        path = lake.path("sales", "dataset", uuid.uuid4().hex)
        sales_dataset(lines, enriched).write.parquet(path)
        log_build(spark, log, fingerprint, path)
    stored = spark.read.parquet(path)
    publish_stored(stored, DATASET_TABLE, path)
    return stored


# --- incremental upsert of landed batches -----------------------------------------

UPSERT_KEY = ("order_id", "product_id")
UPSERT_ORDER = ("landed_at", "source_file", "quantity", "price_text")


def upsert_rows(raw: DataFrame) -> DataFrame:
    """Typed lines with their landing columns and the raw price text used to order versions."""
    return raw.select(*typed_line_columns(), "source_file", "landed_at", F.col("price").alias("price_text"))


def merge_landed_batches(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Merges landed order-line files into the current sales table keyed by order and product.

    A batch is what one landed file (``source_file``) holds, told apart by its
    number of lines and a checksum over them. A file that has gained or
    changed lines is merged again; unchanged ones are skipped, so a restart
    resumes where it stopped. Lines whose product id cannot be read are
    written to ``<path>/quarantine``, each once, and never merged. Per key the
    table holds the line of the latest landing (then the greatest file name,
    quantity text and price text).
    """
    from tessera.operators.merge import KeyedStore

    store = KeyedStore(spark, f"{path}/table", key=UPSERT_KEY, order=UPSERT_ORDER, batch_col="source_file")
    rows = upsert_rows(raw)
    file_name = F.coalesce("source_file", F.lit(""))
    files = rows.groupBy(file_name.alias("_file")).agg(
        F.concat_ws("|", F.first(file_name), F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).alias("batch_id"))
    log = store.committed_batches()
    if log is not None:
        files = files.join(log.select("batch_id"), "batch_id", "left_anti")
    rows = rows.join(files.select("_file"), file_name == F.col("_file"), "left_semi")
    bad = rows.where(F.col("product_id").isNull()).drop("price_text")
    try:
        bad = bad.exceptAll(spark.read.parquet(f"{path}/quarantine").select(*bad.columns))
    except AnalysisException:
        pass  # nothing set aside yet
    if not bad.isEmpty():
        bad.write.mode("append").parquet(f"{path}/quarantine")
    store.merge_rows(rows.where(F.col("product_id").isNotNull()))
    store.log_batches(files.select("batch_id"))
    if not store.has_rows():
        return spark.createDataFrame([], "order_id string, product_id int, customer_id int, quantity string, "
                                         "price decimal(13,4), order_date string, source_file string, "
                                         "landed_at timestamp")
    return store.current().select("order_id", "product_id", "customer_id", "quantity", "price", "order_date",
                                  "source_file", "landed_at")
