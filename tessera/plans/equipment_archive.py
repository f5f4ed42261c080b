"""Equipment slices stored by event day.

Each day is a folder of its own, so a date window reads only its days and a
late load adds files only to the days it brings slices for. A load first
drops the slices that these days already hold; a load repeated after a stop
therefore adds just what is missing.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import utc_date


class SliceArchive:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._listed: DataFrame | None = None  # listing the folders of all days takes time

    def slices(self) -> DataFrame | None:
        """All archived slices with ``load_no``, the load that brought them; None before the first load."""
        if self._listed is None:
            try:
                self._listed = self.spark.read.parquet(self.path)
            except AnalysisException:
                return None
        return self._listed

    def add(self, slices: DataFrame, load_no: int) -> None:
        """Files the slices that the archive lacks under their event day; those without a day are kept together."""
        new = slices.dropDuplicates(["slice_id"])
        stored = self.slices()
        if stored is not None:
            days = [r[0] for r in slices.select("eventDate").distinct().collect()]  # at most the days of the calendar
            touched = F.col("eventDate").isin([d for d in days if d is not None])
            known = stored.where(touched | F.col("eventDate").isNull() if None in days else touched)
            new = new.join(known.select("slice_id"), "slice_id", "left_anti")
        if not new.isEmpty():
            # Days of few slices share a task and a very full day is split.
            (new.withColumn("load_no", F.lit(load_no)).hint("rebalance", "eventDate")
             .write.mode("append").partitionBy("eventDate").parquet(self.path))
            self._listed = None

    def between(self, first: date, last: date) -> DataFrame:
        """The slices of a window of days, both included, read from the folders of these days alone."""
        return self.slices().where(F.col("eventDate").between(F.lit(first), F.lit(last)))

    def days(self) -> DataFrame:
        """Per event day: its slices and hours, how many loads brought slices for it, and the latest of them."""
        return self.slices().groupBy("eventDate").agg(
            F.count("*").alias("slices"), F.sum("duration_hours").alias("hours"),
            F.count_distinct("load_no").cast("int").alias("loads"), F.max("load_no").alias("last_load"))


def archive_by_year(slices: DataFrame, archive: SliceArchive) -> None:
    """Loads the slices into the archive, one load per UTC year in which they arrived."""
    year = F.year(utc_date("loaded_at"))
    for (loaded_in,) in sorted(slices.select(year).distinct().collect()):
        archive.add(slices.where(year == loaded_in), loaded_in)
