"""Hospital admissions from the download to the typed table, with a log of what each extract delivered."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tables import publish_external, write_version
from tessera.plans import admissions as A
from tessera.plans.layout import Lake
from tessera.sources.landing import land_bodies, read_bodies

TABLE = "admissions.downloaded_admissions"


def load_downloads(extracts: DataFrame, lake: Lake) -> DataFrame:
    """Lands each downloaded body as a CSV file and loads the typed table from these files.

    ``extracts`` has one row per download: ``extract_id``, ``source_url``,
    ``fetched_at`` and ``body``. Lines that don't fit the schema are set
    aside as well. The log has one row per extract, also without lines;
    ``new_lines`` counts lines that no earlier extract held, whatever their
    position and line ends.
    """
    folder = lake.path("admissions", "downloads", uuid.uuid4().hex)
    named = extracts.withColumn("file", F.format_string("extract_%d.csv", "extract_id"))
    write_version(land_bodies(named, "file", "body", folder), lake.path("admissions", "landed_files"))
    downloads = named.drop("body")
    landed = read_bodies(extracts.sparkSession, folder).join(downloads, F.col("name") == F.col("file"))
    typed = A.typed_lines(landed.select("extract_id", "fetched_at", "body")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_external(typed.select(*A.FIELDS), TABLE, lake.path("admissions", "downloaded_admissions"))
        rejected = write_version(A.rejected_from_typed(typed), lake.path("admissions", "downloads_rejected"))
        log = downloads.select("extract_id", "source_url")
        for counted in (_delivered(typed), _first_seen(typed), rejected.groupBy("extract_id").agg(F.count("*").alias("rejected_lines"))):
            log = log.join(counted, "extract_id", "left")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "rejected_lines", "new_lines")]
        return publish_external(log.select("extract_id", "source_url", *counts, "first_date", "last_date"), "admissions.download_log",
                                lake.path("admissions", "download_log"))
    finally:
        typed.unpersist()


def _delivered(typed: DataFrame) -> DataFrame:
    return typed.groupBy("extract_id").agg(F.count("*").alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def _first_seen(typed: DataFrame) -> DataFrame:
    """Distinct lines by the extract that first held them."""
    texts = [F.col({"date": "date_text", "value": "value_text"}.get(c, c)).alias(c) for c in A.FIELDS]
    first = typed.groupBy(*texts).agg(F.min(F.struct("fetched_at", "extract_id")).alias("first"))
    return first.groupBy(F.col("first.extract_id").alias("extract_id")).agg(F.count("*").alias("new_lines"))
