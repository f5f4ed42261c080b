"""Hospital admissions: CSV extracts landed as response bodies, typed and analysed.

Each landed extract is one row whose body is a whole CSV download (header,
then data lines, LF or CRLF line ends). Bodies are split into numbered lines
inside Spark, so the work spreads across extracts and no file is staged on
the driver. Lines are typed under the seven-column schema; lines that do
not fit it are set aside with the reason. Later extracts revise earlier
values for the same country, indicator, date and reporting feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import DECIMAL_NUMBER, parse_iso_date
from tessera.operators.trend import fit_recent, project
from tessera.sources.payloads import csv_body_lines, parse_csv_struct, unpack_csv_struct

FIELDS = ["country", "indicator", "date", "year_week", "value", "source", "url"]
SCHEMA_DDL = ("country string, indicator string, date date, year_week string, value double, "
              "source string, url string")
DAILY_INDICATORS = ["Daily bed occupancy", "Daily intensive care occupancy"]
WEEKLY_INDICATORS = ["Weekly new admissions per 100k", "Weekly new intensive care admissions per 100k"]
KEY = ["country", "indicator", "date", "source"]


def body_lines(extracts: DataFrame) -> DataFrame:
    """Every line of every extract, numbered from 1 (header and empty lines included)."""
    return csv_body_lines(extracts, "body", ["extract_id", "fetched_at"])


def split_lines(extracts: DataFrame, include_header: bool = False, names: list[str] | None = None) -> DataFrame:
    """Non-empty lines split into text fields by position, with the field count."""
    names = names or FIELDS
    lines = body_lines(extracts).where(F.col("line") != "")
    if not include_header:
        lines = lines.where(F.col("line_no") > 1)
    parsed = lines.select("extract_id", "fetched_at", "line_no", "line", *parse_csv_struct("line", names))
    return parsed.select("extract_id", "fetched_at", "line_no", "line", *unpack_csv_struct(names), "field_count")


def csv_rows(extracts: DataFrame) -> DataFrame:
    """Data lines as text fields: header and empty lines dropped."""
    return split_lines(extracts).select("extract_id", "line_no", *FIELDS)


def positional_rows(extracts: DataFrame) -> DataFrame:
    """Every non-empty line, header included, as positional text columns _c0.._c6."""
    names = [f"_c{i}" for i in range(len(FIELDS))]
    return split_lines(extracts, include_header=True, names=names).select("extract_id", "line_no", *names)


def _typed(fields: DataFrame) -> DataFrame:
    return fields.withColumns({
        "date_text": F.col("date"),
        "value_text": F.col("value"),
        "date": parse_iso_date("date"),
        "value": F.when(F.col("value").rlike(DECIMAL_NUMBER), F.col("value").try_cast("double")),
    })


def typed_lines(extracts: DataFrame) -> DataFrame:
    """Data lines under the seven-column schema, with their extract and line number."""
    return _typed(split_lines(extracts))


def ingest(extracts: DataFrame) -> DataFrame:
    """The typed seven-column admissions table; unreadable dates and values are NULL."""
    return typed_lines(extracts).select(*FIELDS)


def rejected(extracts: DataFrame) -> DataFrame:
    """Data lines with the wrong field count or an unreadable, non-empty date or value."""
    return rejected_from_typed(typed_lines(extracts))


def rejected_from_typed(t: DataFrame) -> DataFrame:
    """The rejected lines among already typed lines (see ``rejected``)."""
    bad_date = F.col("date_text").isNotNull() & F.col("date").isNull()
    bad_value = F.col("value_text").isNotNull() & F.col("value").isNull()
    out = t.select("extract_id", "line_no", "line", bad_date.alias("bad_date"), bad_value.alias("bad_value"),
                   "field_count")
    return (out.where((F.col("field_count") != len(FIELDS)) | F.col("bad_date") | F.col("bad_value"))
            .drop("field_count"))


def canonical_countries(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Country text trimmed; when it equals a lookup name ignoring case it becomes that name.

    The lookup side is reduced to one name per lower-cased name first, so the
    join can never multiply lines.
    """
    names = (countries.where(F.col("country").isNotNull())
             .groupBy(F.lower("country").alias("_lc")).agg(F.min("country").alias("_name")))
    trimmed = lines.withColumn("country", F.trim("country"))
    j = trimmed.join(names, F.lower(F.col("country")) == F.col("_lc"), "left")
    return j.withColumn("country", F.coalesce("_name", "country")).drop("_lc", "_name")


def current_values(extracts: DataFrame, countries: DataFrame) -> DataFrame:
    """One current value per (country, indicator, date, source): the latest revision.

    Latest is by the extract's fetched_at, then extract id, then line number
    (unique per line), so the maximum of a struct led by those columns is the
    latest line; the aggregation combines partially before the shuffle, so a
    key repeated in many extracts sends little data.
    """
    t = typed_lines(extracts).where(F.col("date").isNotNull())
    t = canonical_countries(t, countries)
    newest = F.max(F.struct("fetched_at", "extract_id", "line_no", "year_week", "value", "url"))
    latest = t.groupBy(*KEY).agg(newest.alias("v"))
    return latest.select(*KEY, "v.year_week", "v.value", "v.url", "v.fetched_at")


def daily_occupancy(current: DataFrame) -> DataFrame:
    """Total daily occupancy per country, indicator and day, summed over feeds."""
    daily = current.where(F.col("indicator").isin(DAILY_INDICATORS))
    return daily.groupBy("country", "indicator", "date").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("sources"))


def rolling_7day(daily: DataFrame) -> DataFrame:
    """Seven-calendar-day trailing mean of each series' daily totals (missing days skipped).

    The window covers days date-6 .. date of one (country, indicator) series,
    ranged on the day number, so gaps are handled without filling them.
    """
    from pyspark.sql import Window

    day = F.unix_date("date")
    w = Window.partitionBy("country", "indicator").orderBy(day).rangeBetween(-6, 0)
    return daily.select("country", "indicator", "date", "total",
                        F.avg("total").over(w).alias("avg_7d"), F.count("total").over(w).alias("days"))


def latest_per_country(current: DataFrame) -> DataFrame:
    """Per (country, indicator): the latest date with a value and the sum over feeds that day."""
    known = current.where(F.col("value").isNotNull())
    daily = known.groupBy("country", "indicator", "date").agg(
        F.sum("value").alias("value_total"), F.count(F.lit(1)).alias("sources"))
    latest = daily.groupBy("country", "indicator").agg(F.max(F.struct("date", "value_total", "sources")).alias("v"))
    return latest.select("country", "indicator", F.col("v.date").alias("latest_date"), "v.value_total", "v.sources")


def per_million(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Daily totals per million inhabitants, by exact country name."""
    pop = countries.select(
        F.col("country").alias("_c"),
        F.when(F.col("population").rlike(r"^[0-9]+\z"), F.col("population").try_cast("bigint")).alias("population"))
    j = daily.join(pop, daily["country"] == F.col("_c"), "inner")
    pm = F.when(F.col("population") != 0, F.col("total") / F.col("population") * F.lit(1_000_000))
    return j.select("country", "indicator", "date", "total", "population", pm.alias("per_million"))


def reporting_gaps(current: DataFrame) -> DataFrame:
    """Days missing strictly inside each feed's daily series.

    Consecutive reported days are paired with ``lead`` within a series and
    only the missing stretch between them is generated, so the output is the
    gaps themselves, never a full calendar per series.
    """
    from pyspark.sql import Window

    daily = (current.where(F.col("indicator").isin(DAILY_INDICATORS))
             .select("source", "country", "indicator", "date").distinct())
    w = Window.partitionBy("source", "country", "indicator").orderBy("date")
    pairs = daily.withColumn("_next", F.lead("date").over(w))
    gaps = pairs.where(F.datediff("_next", "date") > 1)
    missing = F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1)))
    return gaps.select("source", "country", "indicator", missing.alias("missing_date"))


def weekly_rates(current: DataFrame) -> DataFrame:
    """Mean weekly admission rate per country, indicator and ISO week across feeds."""
    weekly = current.where(F.col("indicator").isin(WEEKLY_INDICATORS))
    return weekly.groupBy("country", "indicator", "year_week").agg(
        F.avg("value").alias("mean_rate"), F.count(F.lit(1)).alias("sources"))


def occupancy_forecast(daily: DataFrame, days_ahead: int = 14, half_life_days: int = 14) -> DataFrame:
    """Daily occupancy per country and indicator for the next ``days_ahead`` days, never below zero.

    Each series follows a line through its whole history, in which a day
    weighs half as much as one ``half_life_days`` later.
    """
    pts = daily.where(F.col("total").isNotNull() & F.col("date").isNotNull()).withColumn("_d", F.unix_date("date"))
    ahead = project(fit_recent(pts, ["country", "indicator"], "_d", "total", half_life_days), days_ahead)
    return ahead.select("country", "indicator", F.date_from_unix_date(F.col("x").cast("int")).alias("date"),
                        "forecast", F.col("points").alias("history_points"))


def feed_latency(extracts: DataFrame) -> DataFrame:
    """Reporting delay per feed and indicator: days from a value's date to its first delivery.

    A value is one (country, indicator, date, source) key; it is first
    delivered by the earliest extract (by fetched_at) holding it. The delay
    is the number of days from its date to that extract's UTC fetch date.
    Output per (source, indicator): ``values``, ``mean_days``,
    ``p50_days`` (approximate median) and ``max_days``.
    """
    from tessera.functions.parsing import utc_date

    t = typed_lines(extracts).where(F.col("date").isNotNull())
    first = t.groupBy("country", "indicator", "date", "source").agg(F.min("fetched_at").alias("_first"))
    delay = first.withColumn("_days", F.datediff(utc_date("_first"), F.col("date")))
    return delay.groupBy("source", "indicator").agg(
        F.count(F.lit(1)).alias("values"), F.avg("_days").alias("mean_days"),
        F.percentile_approx("_days", 0.5, 10_000).alias("p50_days"), F.max("_days").alias("max_days"))


INFERRED_TYPES = ["int", "bigint", "double", "date"]


def _readable_as(c, type_name: str):
    # A pattern check first: a failed cast is far slower than a failed match.
    if type_name == "double":
        return c.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    if type_name == "date":
        return c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & c.try_cast("date").isNotNull()
    return c.rlike(r"^[+-]?[0-9]+$") & c.try_cast(type_name).isNotNull()


def infer_types(rows: DataFrame, fields: list[str]) -> DataFrame:
    """Casts text columns to the narrowest type that reads all their values, as CSV inference would.

    Candidates are int, bigint, double and date; a column with any other
    non-empty value stays text, and a column with no value at all too. The
    inference is one distributed aggregation: per value a bit mask of the
    types that read it, combined with a bitwise AND per column; only the
    resulting one-row verdict reaches the driver.
    """
    masks = []
    for name in fields:
        c = F.col(name)
        bits = sum(F.when(_readable_as(c, t), F.lit(1 << i)).otherwise(F.lit(0))
                   for i, t in enumerate(INFERRED_TYPES))
        masks.append(F.bit_and(F.when(c.isNotNull(), bits)).alias(name))
    verdict = rows.agg(*masks).first()
    types = {}
    for name in fields:
        mask = verdict[name]
        types[name] = next((t for i, t in enumerate(INFERRED_TYPES) if mask is not None and mask & (1 << i)),
                           "string")
    return rows.withColumns({n: F.col(n).try_cast(types[n]) for n in fields if types[n] != "string"})
