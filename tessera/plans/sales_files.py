"""Sales lines as CSV files: landing them, loading them, and what each file delivered."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_order_date, text_to_decimal, text_to_double, text_to_int, trimmed
from tessera.operators.inputs import input_fingerprint
from tessera.operators.tables import publish_external
from tessera.plans import sales as S
from tessera.plans.layout import Lake
from tessera.sources.files import read_landed_table, scan_csv_files
from tessera.sources.landing import land_csv_files

QUARANTINE_TABLE = "sales.rejected_lines"
TYPED_TABLE = "sales.accepted_lines"


def declared_types() -> dict[str, Column]:
    """How each field's text is read under its declared type; NULL where it can't be."""
    return {
        "customer_id": text_to_int("customer_id"),
        "product_id": text_to_int("product_id"),
        "quantity": text_to_double("quantity"),
        "price": text_to_decimal("price", 13, 4),
        "order_date": parse_order_date("order_date"),
    }


def land_sales_files(lines: DataFrame, folder: str) -> str:
    """Writes each ``source_file`` as a CSV file with a header below a new folder, and returns that folder."""
    landed = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    # A stated number of partitions: the work lies in the number of files, so few bytes aren't merged into one task.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    land_csv_files(lines, S.LINE_COLUMNS, "source_file", landed, tasks)
    return landed


def landed_sales_files(spark: SparkSession, data_dir: str, lake: Lake) -> str:
    """The folder of CSV files with the raw order lines, landed anew only when the lines have changed."""
    inputs = input_fingerprint(spark, [f"{data_dir.rstrip('/')}/order_lines_raw.parquet"])
    log = lake.path("sales", "file_landings")
    folder = S.stored_build(spark, log, inputs)
    if folder is None:
        folder = land_sales_files(read_landed_table(spark, data_dir, "order_lines_raw"), lake.path("sales", "landed_files"))
        S.log_build(spark, log, inputs, folder)
    return folder


def read_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines, all text, with the ``source_file`` that each came from."""
    return scan_csv_files(spark, folder, S.LINE_COLUMNS, "source_file")


def _missing(field: str) -> Column:
    return F.col(field).isNull() | (trimmed(field) == "")


def _typed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines as text, and each typed field again as ``typed.<field>``."""
    return read_sales_files(spark, folder).withColumn("typed", F.struct(*[typed.alias(field) for field, typed in declared_types().items()]))


def load_sales_files(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Replaces the typed sales table with the lines of the landed files; one log row per file.

    The log counts the lines and those with a field missing or unreadable,
    and gives the first and last order date and the amount sold.
    """
    # Opening files and typing lines is most of the work, so both tables are made from one reading.
    lines = _typed_lines(spark, folder).persist()
    try:
        S.publish_clean_sales(lines, lake)
        unreadable = reduce(Column.__or__, [F.col(f"typed.{field}").isNull() for field in declared_types()])
        typed = lines.select("source_file", unreadable.alias("unreadable"), F.col("typed.order_date").alias("day"), "quantity", "typed.price")
        log = typed.groupBy("source_file").agg(
            F.count("*").alias("lines"), F.count_if("unreadable").alias("unreadable_lines"), F.min("day").alias("first_order_date"),
            F.max("day").alias("last_order_date"), F.sum(S.exact_amount()).cast("double").alias("amount"))
        return publish_external(log, "sales.file_log", lake.path("sales", "file_log"))
    finally:
        lines.unpersist()


def set_aside_unfit_lines(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Splits the landed lines into a typed table and a quarantine, which is returned.

    A line is set aside if a field holds text that its declared type can't
    read. It keeps the text as landed, the file's name and the fields at
    fault; a missing value is no fault.
    """
    lines = _typed_lines(spark, folder).persist()
    try:
        faults = F.array_compact(F.array(*[F.when(F.col(f"typed.{field}").isNull() & ~_missing(field), field) for field in declared_types()]))
        judged = lines.withColumn("bad_fields", faults)
        fit = judged.where(F.size("bad_fields") == 0).select("source_file", "order_id", "typed.*")
        publish_external(fit, TYPED_TABLE, lake.path("sales", "accepted_lines"))
        unfit = judged.where(F.size("bad_fields") > 0).select(
            "source_file", *[F.nullif(F.col(c), F.lit("")).alias(c) for c in S.LINE_COLUMNS], "bad_fields")
        return publish_external(unfit, QUARANTINE_TABLE, lake.path("sales", "rejected_lines"))
    finally:
        lines.unpersist()
