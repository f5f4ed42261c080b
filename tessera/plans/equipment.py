"""Equipment time slices: hours by state, utilisation, transitions, overlaps, late loads.

The slice table is read by path. Rows sharing a slice_id are exact copies
(re-deliveries), so every measure first keeps one row per slice_id. State
text is normalised by trimming spaces and upper-casing ('Idle ' is 'IDLE').

A machine may hold a large share of all slices, so no step partitions by
machine alone over raw slices: steps that need an order work inside
(machine, day) buckets and stitch the buckets with a window over per-day
summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import utc_date
from tessera.operators.merge import KeyedStore
from tessera.operators.tables import create_table_as

COLUMNS = ["slice_id", "equipment_id", "eventDate", "slice_start", "slice_end", "state", "duration_hours",
           "site", "loaded_at"]
MICROS_PER_HOUR = 3_600_000_000


def normalised_state(c: Column | str = "state") -> Column:
    """State text trimmed of spaces and upper-cased ('Idle ' is 'IDLE')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def distinct_slices(slices: DataFrame, *columns: str) -> DataFrame:
    """One row per slice_id (copies are identical) with the named columns, state normalised.

    Copies meet by slice_id, which spreads a machine with many slices over
    all tasks; what callers aggregate is then combined before its shuffle.
    """
    s = slices.select("slice_id", *columns).dropDuplicates(["slice_id"])
    return s.withColumn("state", normalised_state()) if "state" in columns else s


def daily_state_hours(slices: DataFrame) -> DataFrame:
    """Hours and distinct slices per machine, event day and normalised state."""
    s = distinct_slices(slices, "equipment_id", "eventDate", "state", "duration_hours")
    return s.groupBy("equipment_id", "eventDate", "state").agg(
        F.sum("duration_hours").alias("hours"), F.count(F.lit(1)).alias("slices"))


def late_loads(slices: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per machine and UTC month of loading: slices loaded more than ``max_delay_days`` after their day."""
    load_day = utc_date("loaded_at")
    s = distinct_slices(slices.where(F.col("eventDate").isNotNull()), "equipment_id", "eventDate", "loaded_at")
    s = s.select("equipment_id", F.trunc(load_day, "month").alias("load_month"), F.datediff(load_day, F.col("eventDate")).alias("delay_days"))
    late = s.where(F.col("delay_days") > max_delay_days)
    return late.groupBy("equipment_id", "load_month").agg(
        F.count(F.lit(1)).alias("late_slices"), F.max("delay_days").cast("int").alias("max_delay_days"))


def monthly_utilization(slices: DataFrame) -> DataFrame:
    """Per machine and month: recorded hours, running hours and their ratio."""
    known = slices.where(F.col("eventDate").isNotNull() & F.col("duration_hours").isNotNull())
    s = distinct_slices(known, "equipment_id", "eventDate", "state", "duration_hours").withColumn("month", F.trunc("eventDate", "month"))
    running = F.when(F.col("state") == "RUNNING", F.col("duration_hours")).otherwise(F.lit(0.0))
    g = s.groupBy("equipment_id", "month").agg(
        F.sum("duration_hours").alias("total_hours"), F.sum(running).alias("running_hours"))
    util = F.when(F.col("total_hours") != 0, F.col("running_hours") / F.col("total_hours"))
    return g.withColumn("utilization", util)


def state_transitions(slices: DataFrame) -> DataFrame:
    """Counts of (from_state, to_state) moves per machine, slices taken in start order.

    Order is by slice_start, then slice_id. Slices are bucketed by the UTC
    day of their start; the predecessor of a slice is found inside its
    bucket, and the first slice of a bucket takes the last state of the
    machine's previous non-empty day.
    """
    s = distinct_slices(slices, "equipment_id", "slice_start", "state").withColumn("_day", utc_date("slice_start"))
    order = F.struct("slice_start", "slice_id")
    in_day = Window.partitionBy("equipment_id", "_day").orderBy("slice_start", "slice_id")
    within = (s.withColumn("from_state", F.lag("state").over(in_day))
              .where(F.col("from_state").isNotNull())
              .select("equipment_id", "from_state", F.col("state").alias("to_state")))
    days = s.groupBy("equipment_id", "_day").agg(
        F.min_by("state", order).alias("_first"), F.max_by("state", order).alias("_last"))
    by_day = Window.partitionBy("equipment_id").orderBy("_day")
    across = (days.withColumn("from_state", F.lag("_last").over(by_day))
              .where(F.col("from_state").isNotNull())
              .select("equipment_id", "from_state", F.col("_first").alias("to_state")))
    return (within.unionByName(across).groupBy("equipment_id", "from_state", "to_state")
            .agg(F.count(F.lit(1)).alias("transitions")))


def _moments(slices: DataFrame, bucket_hours: int) -> DataFrame:
    """Per machine and moment: how many closed slices start and end then, and the moment's time bucket."""
    s = distinct_slices(slices, "equipment_id", "slice_start", "slice_end").where(
        F.col("equipment_id").isNotNull() & (F.col("slice_end") > F.col("slice_start")))
    events = F.explode(F.array(
        F.struct(F.unix_micros("slice_start").alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.unix_micros("slice_end").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    return (s.select("equipment_id", events.alias("e")).groupBy("equipment_id", F.col("e.at").alias("at"))
            .agg(F.sum("e.starts").alias("starts"), F.sum("e.ends").alias("ends"))
            .withColumn("bucket", F.floor(F.col("at") / (bucket_hours * MICROS_PER_HOUR))))


def _running_sum(moments: DataFrame, value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over a machine's moments so far, inside time buckets with the totals before them."""
    by_bucket = Window.partitionBy("equipment_id").orderBy("bucket")
    totals = moments.groupBy("equipment_id", "bucket").agg(F.sum(value).alias("_total"))
    before = totals.select("equipment_id", "bucket", (F.sum("_total").over(by_bucket) - F.col("_total")).alias("_before"))
    so_far = F.sum(value).over(Window.partitionBy("equipment_id", "bucket").orderBy("at"))
    return moments.join(before, ["equipment_id", "bucket"]).withColumn(name, F.col("_before") + so_far).drop("_before")


def coverage_spans(slices: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Per machine, the unbroken stretches of time with records, and the gap before each.

    A stretch begins where a slice starts while none is open. Numbering these
    beginnings numbers the stretches, so each is one group of moments and
    its predecessor is found by number. Slices that touch are one stretch.
    """
    opened = _running_sum(_moments(slices, bucket_hours), F.col("starts") - F.col("ends"), "open")
    begins = (F.col("open") - F.col("starts") + F.col("ends") == 0).cast("int")
    spans = (_running_sum(opened, begins, "number").groupBy("equipment_id", "number")
             .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("starts").alias("slices")))
    previous = spans.select("equipment_id", (F.col("number") + 1).alias("number"), F.col("last").alias("before"))
    return spans.join(previous, ["equipment_id", "number"], "left").select(
        "equipment_id", F.timestamp_micros("first").alias("covered_from"), F.timestamp_micros("last").alias("covered_to"),
        "slices", ((F.col("first") - F.col("before")) / MICROS_PER_HOUR).alias("gap_hours"))


def slice_overlaps(slices: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Per machine: unordered pairs of slices whose spans overlap, and the shared hours.

    A sweep over starts and ends, without listing any pair. A slice overlaps
    every slice open at its start, and while k slices are open, k(k-1)/2
    pairs share the time. Spans are half-open, so ends count before starts
    at the same moment. The sweep runs inside (machine, time bucket); how
    many slices are open at a bucket's begin comes from the bucket totals.
    """
    moments = _moments(slices, bucket_hours)
    change = F.col("starts") - F.col("ends")
    by_bucket = Window.partitionBy("equipment_id").orderBy("bucket")
    buckets = moments.groupBy("equipment_id", "bucket").agg(F.sum(change).alias("change"), F.min("at").alias("first"))
    buckets = buckets.select(
        "equipment_id", "bucket", F.lead("first").over(by_bucket).alias("next_bucket_at"),
        (F.sum("change").over(by_bucket) - F.col("change")).alias("carried"))
    in_bucket = Window.partitionBy("equipment_id", "bucket").orderBy("at")
    swept = moments.join(buckets, ["equipment_id", "bucket"]).withColumns({
        "open": F.col("carried") + F.sum(change).over(in_bucket),
        "next_at": F.coalesce(F.lead("at").over(in_bucket), "next_bucket_at")})
    kept_open = F.col("open") - F.col("starts")
    pairs = F.col("starts") * kept_open + F.shiftright(F.col("starts") * (F.col("starts") - 1), 1)
    hours = F.col("open") * (F.col("open") - 1) / 2 * ((F.col("next_at") - F.col("at")) / MICROS_PER_HOUR)
    return (swept.groupBy("equipment_id").agg(F.sum(pairs).alias("overlapping_pairs"), F.sum(hours).alias("overlap_hours"))
            .where("overlapping_pairs > 0"))


def duration_quantiles(slices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact slice count and approximate median and 95th percentile of duration per state.

    ``percentile_approx`` keeps a mergeable sketch per state, so the rank of a
    returned value is within n/accuracy of the requested rank.
    """
    s = distinct_slices(slices, "state", "duration_hours").where(F.col("duration_hours").isNotNull())
    q = F.percentile_approx("duration_hours", [0.5, 0.95], accuracy)
    g = s.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("state", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def snapshot_date_range(df: DataFrame, column: str, lo: str, hi: str, table: str) -> DataFrame:
    """Stores the rows with lo <= column <= hi (both inclusive) as a new catalog table.

    Fails without changes when the table already exists. The bounds are
    typed date literals, so the filter is pushed into the Parquet scan.
    """
    window = df.where(F.col(column).between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    create_table_as(window, table)
    return df.sparkSession.table(table)


def slice_store(spark, path: str) -> KeyedStore:
    """Deduplicated slice table: a slice_id is inserted once, whenever it arrives."""
    return KeyedStore(spark, path, key=("slice_id",), order=("loaded_at",), batch_col="load_day",
                      insert_only=True)


def merge_slices(store: KeyedStore, slices: DataFrame) -> DataFrame:
    """Merges the slices whose ids the table lacks, whenever they were loaded, and returns the current table."""
    store.merge_rows(slices.withColumn("load_day", utc_date("loaded_at")))
    return store.current().select(*COLUMNS)


def site_daily_utilization(slices: DataFrame) -> DataFrame:
    """Per site and event day: recorded hours, running hours, their ratio and the machines seen.

    The site rollup of the machine utilisation: distinct slices with a day
    and a duration, state normalised; ``utilization`` is NULL when no hours
    were recorded.
    """
    known = slices.where(F.col("eventDate").isNotNull() & F.col("duration_hours").isNotNull())
    s = distinct_slices(known, "site", "eventDate", "equipment_id", "state", "duration_hours")
    running = F.when(F.col("state") == "RUNNING", F.col("duration_hours")).otherwise(F.lit(0.0))
    g = s.groupBy("site", "eventDate").agg(
        F.sum("duration_hours").alias("total_hours"), F.sum(running).alias("running_hours"),
        F.countDistinct("equipment_id").alias("machines"))
    return g.withColumn("utilization", F.when(F.col("total_hours") != 0, F.col("running_hours") / F.col("total_hours")))
