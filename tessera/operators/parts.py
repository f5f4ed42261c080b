"""A stored table whose parts are replaced one by one, while earlier readers keep theirs."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ReplaceableParts:
    """Rows below ``path``, divided by the column ``part``.

    Replacing parts writes them to a new folder and then logs them, so a
    result that was read before stays as it was, and a write that stops
    half-way changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, part: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part = part

    def _current(self) -> dict[str, tuple[int, str]]:
        try:
            log = self.spark.read.parquet(f"{self.path}/log")
        except AnalysisException:
            return {}
        # One row per part, such as a month or one of a fixed number of buckets.
        latest = log.groupBy("part").agg(F.max(F.struct("turn", "folder")).alias("v"))
        return {r.part: (r.v.turn, r.v.folder) for r in latest.collect()}

    def replace(self, rows: DataFrame) -> None:
        """Stores the parts that ``rows`` holds in place of their earlier versions."""
        turn = 1 + max((t for t, _ in self._current().values()), default=0)
        folder = f"{self.path}/versions/{uuid.uuid4().hex}"
        rows.withColumn("part", F.col(self.part).cast("string")).write.partitionBy("part").parquet(folder)
        written = self.spark.read.parquet(folder).select(F.col(self.part).cast("string").alias("part")).distinct()
        log = written.select("part", F.lit(turn).alias("turn"), F.concat(F.lit(f"{folder}/part="), "part").alias("folder"))
        log.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def read(self) -> DataFrame | None:
        """All parts as last stored, or None before the first."""
        folders = [folder for _, folder in self._current().values()]
        return self.spark.read.parquet(*sorted(folders)) if folders else None
