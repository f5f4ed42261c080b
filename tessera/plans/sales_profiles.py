"""Sales lines with the customer profile that was valid when they were ordered.

Lines and profiles are stored in buckets by customer, so joining them again
moves no lines. A customer with very many lines is spread over a few slots,
and each slot has the customer's profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_order_date, quantity_times_price, utc_date
from tessera.operators.tables import publish_bucketed
from tessera.plans.layout import Lake

BUCKETS = 32
SLOTS = 8
KEYS = ["customer_id", "slot"]
LINES_TABLE = "sales.lines_by_customer"
PROFILES_TABLE = "sales.profiles_by_customer"


def store_lines_by_customer(lines: DataFrame, lake: Lake) -> DataFrame:
    """Typed lines of readable customers, with date and amount, in buckets by customer."""
    known = lines.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "product_id", parse_order_date("order_date").alias("order_date"),
        quantity_times_price("quantity", "price").alias("sale_amount"))
    slotted = known.withColumn("slot", F.pmod(F.xxhash64("order_id"), F.lit(SLOTS)).cast("int"))
    return publish_bucketed(slotted, LINES_TABLE, lake.path("sales", "lines_by_customer"), KEYS, BUCKETS)


def store_profiles_by_customer(history: DataFrame, lake: Lake) -> DataFrame:
    """One row per customer and slot with all ``profiles`` in order of time, in the same buckets as the lines."""
    profile = F.struct("valid_from", "payload_id", "element_no", "name", "email", "city")
    by_customer = history.groupBy(F.col("id").try_cast("int").alias("customer_id")).agg(F.array_sort(F.collect_list(profile)).alias("profiles"))
    slotted = by_customer.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))))
    return publish_bucketed(slotted, PROFILES_TABLE, lake.path("sales", "profiles_by_customer"), KEYS, BUCKETS)


def lines_with_profile(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each line with its customer's last profile from its order date or before, or else the first one."""
    joined = lines.join(profiles, KEYS)
    past = F.filter("profiles", lambda p: utc_date(p["valid_from"]) <= F.col("order_date"))
    valid = F.coalesce(F.try_element_at(past, F.lit(-1)), F.col("profiles")[0])
    return joined.withColumn("valid", valid).select(
        "order_id", "customer_id", "product_id", "order_date", "sale_amount", "valid.name", "valid.email", "valid.city", "valid.valid_from")
