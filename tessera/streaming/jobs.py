"""Streaming versions of the ingest and totals jobs.

Landed tables are read with the file stream source, so files that land
later are picked up by the next trigger. Each query keeps its progress in a
checkpoint folder under the lake. Sinks write each batch so that repeating
it changes nothing; a query stopped at any point and started again neither
loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import KeyedStore
from tessera.operators.parts import ReplaceableParts
from tessera.plans import admissions as A
from tessera.plans import sales as S
from tessera.plans import sales_reports as R

RAW_SCHEMA = ("order_id string, customer_id string, product_id string, quantity string, price string, "
              "order_date string, source_file string, landed_at timestamp")
EXTRACT_SCHEMA = "extract_id bigint, source_url string, fetched_at timestamp, body string"


def landed_stream(spark: SparkSession, source: str, schema: str, files_per_trigger: int) -> DataFrame:
    """File stream over a landing location: a folder, or a folder/pattern of names.

    ``source`` may name a folder (every file in it) or ``<folder>/<glob>``
    such as ``landing/order_lines_*.parquet``. What the pattern names may be
    a file or, as Spark writes tables, a folder of files.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    folder, _, pattern = source.rstrip("/").rpartition("/")
    if any(ch in pattern for ch in "*?[{"):
        return reader.parquet(source)
    # The stream reads a single file only where a pattern names it.
    return reader.parquet(f"{folder}/{{{pattern}}}" if pattern.endswith(".parquet") else source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


LINE_SCHEMA = ("order_id string, customer_id int, product_id int, quantity string, price decimal(13,4), "
               "order_date string, source_file string, landed_at timestamp")


def ingest_order_lines(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       files_per_trigger: int = 16) -> DataFrame:
    """Streams landed order lines into a typed, de-duplicated Parquet sink; returns the sink.

    Lines equal in all eight raw columns are one delivery. Each trigger
    appends the lines whose digest the sink lacks, however late they land.
    Copies share their landing time, so only stored lines from the batch's
    span of landing times are read. A trigger that is repeated after a stop
    finds what it wrote before and adds only the rest.
    """
    # The JSON form of a line tells NULL from empty text, but cuts times to milliseconds.
    fields = [F.unix_micros(c).alias(c) if c == "landed_at" else F.col(c) for c in S.RAW_COLUMNS]
    digest = F.sha2(F.to_json(F.struct(*fields)), 256)
    lines = landed_stream(spark, source, RAW_SCHEMA, files_per_trigger).withColumn("line_digest", digest)

    def append(batch: DataFrame, epoch: int) -> None:
        fresh = batch.dropDuplicates(["line_digest"])
        if _has(spark, sink):
            first, last = batch.agg(F.min("landed_at"), F.max("landed_at")).first()
            landed = F.col("landed_at")
            stored = spark.read.schema(f"{LINE_SCHEMA}, line_digest string").parquet(sink)
            near = stored.where(landed.isNull() | landed.between(F.lit(first), F.lit(last)))
            fresh = fresh.join(near.select("line_digest"), "line_digest", "left_anti")
        typed = fresh.select(*S.typed_line_columns(), "source_file", "landed_at", "line_digest")
        typed.write.mode("append").parquet(sink)

    _run(lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    return spark.read.schema(LINE_SCHEMA).parquet(sink) if _has(spark, sink) else spark.createDataFrame([], LINE_SCHEMA)


def customer_month_totals(spark: SparkSession, typed_sink: str, out: str, checkpoint: str) -> DataFrame:
    """Streams the typed lines and keeps exact sales totals per (customer_id, Year, Month).

    Each trigger adds the totals it changed, and the latest of each key
    counts, so a late line costs one row, a repeated trigger changes nothing
    and results read before stay readable.
    """
    def totals(lines: DataFrame) -> DataFrame:
        dated = R.with_calendar(lines.withColumn("_amount", S.exact_amount()))
        return dated.groupBy("customer_id", "Year", "Month").agg(
            F.sum("_amount").alias("amount"), F.count(F.lit(1)).alias("lines"))

    nothing = totals(spark.createDataFrame([], LINE_SCHEMA))
    if not _has(spark, typed_sink):
        return nothing

    def store(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("append").parquet(out)

    changed = totals(spark.readStream.schema(LINE_SCHEMA).parquet(typed_sink))
    _run(changed.writeStream.outputMode("update").foreachBatch(store)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if not _has(spark, out):
        return nothing
    latest = spark.read.parquet(out).groupBy("customer_id", "Year", "Month").agg(F.max(F.struct("epoch", "amount", "lines")).alias("v"))
    return latest.select("customer_id", "Year", "Month", "v.amount", "v.lines")


def monthly_totals(by_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales totals per (Year, Month) of the customers known now.

    Lines whose customer becomes known only later count from then on.
    """
    known = by_customer.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return known.groupBy("Year", "Month").agg(
        F.sum("amount").cast("double").alias("total_sale"), F.sum("lines").alias("lines"))


def admissions_daily_totals(spark: SparkSession, source: str, countries: DataFrame, store_path: str,
                            out: str, checkpoint: str, files_per_trigger: int = 16) -> DataFrame:
    """Streams admissions extracts; revisions replace earlier values; totals per country and day.

    Each trigger merges its extracts into a keyed store of current values
    (one per country, indicator, date and feed; the latest revision wins and
    an extract already merged is skipped), then republishes the daily
    totals from the store. Repeated lines count once because the store holds
    one value per key.
    """
    store = admissions_store(spark, store_path)
    extracts = landed_stream(spark, source, EXTRACT_SCHEMA, files_per_trigger)
    lines = A.typed_lines(extracts).where(F.col("date").isNotNull())

    def merge(batch: DataFrame, epoch: int) -> None:
        rows = A.canonical_countries(batch, countries).select(
            *A.KEY, "year_week", "value", "url", "fetched_at", "extract_id", "line_no")
        store.merge(rows)
        # A trigger repeated after a stop has nothing left to merge but may still have to publish.
        if store.has_rows():
            republish_months(store, rows.select(F.trunc("date", "month").alias("month")).distinct(), out)

    query = (lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    published = ReplaceableParts(spark, out, "month")
    if published.read() is None:
        if not store.has_rows():
            return spark.createDataFrame([], "country string, indicator string, date date, total double, "
                                             "sources bigint")
        republish_months(store, None, out)
    return published.read().drop("month")


def republish_months(store: KeyedStore, months: DataFrame | None, out: str) -> None:
    """Replaces the daily totals of the given months (all months when None).

    The totals are divided by month, so a trigger touching a few months
    writes only those, and totals read before stay readable.
    """
    current = store.current().withColumn("month", F.trunc("date", "month"))
    if months is not None:
        current = current.join(months, "month", "left_semi")
    totals = A.daily_occupancy(current).withColumn("month", F.trunc("date", "month"))
    ReplaceableParts(store.spark, out, "month").replace(totals)


def admissions_store(spark: SparkSession, path: str) -> KeyedStore:
    """The keyed store of current admissions values used by the stream."""
    return KeyedStore(spark, path, key=tuple(A.KEY), order=("fetched_at", "extract_id", "line_no"),
                      batch_col="extract_id")


def _has(spark: SparkSession, path: str) -> bool:
    from tessera.operators.merge import _exists

    return _exists(spark, path)
