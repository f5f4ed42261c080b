"""Runnable admissions jobs: each takes a session and the folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.merge import KeyedStore
from tessera.operators.tables import publish_external, write_parquet
from tessera.plans import admissions as A
from tessera.plans import population
from tessera.plans.admissions_download import load_downloads
from tessera.plans.layout import Lake
from tessera.sources.files import read_landed_table

INGEST_TABLE = "admissions.hospital_admissions"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_landed_table(spark, data_dir, "admission_extracts"),
            read_landed_table(spark, data_dir, "country_lookup"))


def admissions_csv_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract's data lines as text fields by position, with extract id and line number."""
    extracts, _ = _inputs(spark, data_dir)
    return A.csv_rows(extracts)


def admissions_positional_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty line of every extract, header included, as columns _c0.._c6."""
    extracts, _ = _inputs(spark, data_dir)
    return A.positional_rows(extracts)


def admissions_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines set aside: wrong field count, or a non-empty date or value that cannot be read."""
    extracts, _ = _inputs(spark, data_dir)
    return A.rejected(extracts)


def hospital_admissions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed admissions table (replaced) plus a quarantine folder of unreadable lines.

    The bodies are split and typed once and kept (memory, then disk) for the
    two writes; a lost block is recomputed from the landed extracts.
    """
    from pyspark import StorageLevel

    extracts, _ = _inputs(spark, data_dir)
    lake = Lake.for_source(spark, data_dir)
    typed = A.typed_lines(extracts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(A.rejected_from_typed(typed), lake.path("admissions", "rejected_rows"))
        return publish_external(typed.select(*A.FIELDS), INGEST_TABLE, lake.path("admissions", "hospital_admissions"))
    finally:
        typed.unpersist()


def admissions_download_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloaded extracts landed as CSV files and loaded from them; one log row per extract."""
    extracts, _ = _inputs(spark, data_dir)
    return load_downloads(extracts, Lake.for_source(spark, data_dir))


def admissions_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines with column types inferred from the values instead of a declared schema."""
    extracts, _ = _inputs(spark, data_dir)
    rows = A.csv_rows(extracts)
    return A.infer_types(rows, A.FIELDS).select("extract_id", "line_no", *A.FIELDS)


def admissions_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every not-yet-merged extract into the stored current admissions table."""
    extracts, countries = _inputs(spark, data_dir)
    store = admissions_store(spark, Lake.for_source(spark, data_dir).path("admissions", "current"))
    rows = A.typed_lines(extracts).where(F.col("date").isNotNull())
    rows = A.canonical_countries(rows, countries)
    store.merge(rows.select(*A.KEY, "year_week", "value", "url", "fetched_at", "extract_id", "line_no"))
    return store.current().select(*A.KEY, "year_week", "value", "url", "fetched_at")


def admissions_store(spark: SparkSession, path: str) -> KeyedStore:
    """The keyed store of current admissions values (one per country, indicator, date and feed)."""
    return KeyedStore(spark, path, key=tuple(A.KEY), order=("fetched_at", "extract_id", "line_no"),
                      batch_col="extract_id")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts, countries = _inputs(spark, data_dir)
    return A.current_values(extracts, countries)


def admissions_daily_occupancy_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bed and intensive-care occupancy per country and day, summed over feeds."""
    return A.daily_occupancy(_current(spark, data_dir))


def admissions_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-calendar-day trailing mean of each country's daily occupancy series."""
    return A.rolling_7day(A.daily_occupancy(_current(spark, data_dir)))


def admissions_latest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported date per country and indicator, with the value summed over feeds."""
    return A.latest_per_country(_current(spark, data_dir))


def admissions_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily occupancy per million inhabitants, from the country lookup's population."""
    _, countries = _inputs(spark, data_dir)
    return A.per_million(A.daily_occupancy(_current(spark, data_dir)), countries)


def hospital_load_by_age_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of older inhabitants beside the peak hospital load per million, for every published country."""
    raw, countries = (read_landed_table(spark, data_dir, name) for name in ("population_raw", "country_lookup"))
    by_age = population.population_by_age(population.population_cells(raw), countries)
    return population.hospital_load_by_age(by_age, admissions_per_million(spark, data_dir))


def admissions_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days missing inside each feed's daily series."""
    return A.reporting_gaps(_current(spark, data_dir))


def admissions_weekly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly admission rate per country, indicator and ISO week across feeds."""
    return A.weekly_rates(_current(spark, data_dir))


def admissions_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-week daily occupancy forecast per country and indicator."""
    return A.occupancy_forecast(A.daily_occupancy(_current(spark, data_dir)))


def admissions_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a reported date to the first extract delivering it, per feed and indicator."""
    extracts, _ = _inputs(spark, data_dir)
    return A.feed_latency(extracts)
