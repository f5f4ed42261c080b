"""Incremental merges of landed batches into keyed tables.

Spark's built-in file tables cannot update rows in place, so a merged table
is kept as an append-only folder of row versions plus a log of committed
batches:

* ``<path>/rows``     - every accepted row version (Parquet, only appended to);
* ``<path>/_batches`` - one row per committed batch id.

The current table is the latest version of each key, computed with one
``max`` aggregation. A merge only appends versions newer than the
current one for their key (or, in insert-only mode, rows of unseen keys),
then logs its batch ids. That makes every step idempotent: after a stop at
any point, rerunning the merge appends only what is still missing, and a
batch that is already logged is skipped. Keys compare NULL-safely, so a
NULL key part is a value of its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table (reading resolves its files and schema)."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


@dataclass(frozen=True)
class KeyedStore:
    """A keyed table merged from batches; see the module documentation.

    ``order`` names the columns that decide which version of a key is newer
    (compared left to right, NULL lowest); ``batch_col`` names the column
    that identifies the batch a row came from. With ``insert_only`` a key
    keeps the first version ever merged and later versions are ignored.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...]
    order: tuple[str, ...]
    batch_col: str
    insert_only: bool = False

    @property
    def rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def log_path(self) -> str:
        return f"{self.path}/_batches"

    def has_rows(self) -> bool:
        return _exists(self.spark, self.rows_path)

    def committed_batches(self) -> DataFrame | None:
        if not _exists(self.spark, self.log_path):
            return None
        return self.spark.read.parquet(self.log_path)

    def versions(self) -> DataFrame:
        return self.spark.read.parquet(self.rows_path)

    def _rank(self, df: DataFrame) -> Column:
        """Version order: the order columns, then every other column as a tiebreak."""
        rest = [c for c in df.columns if c not in self.key and c not in self.order]
        return F.struct(*[df[c] for c in self.order], *[df[c] for c in rest])

    def _latest(self, rows: DataFrame) -> DataFrame:
        """One row per key: the greatest version in ``_rank`` order.

        The maximum of a struct that holds the order columns first and every
        other column after them is the latest row itself, so one ``max``
        (cheaper than ``max_by`` with a separate value) picks it.
        """
        cols = [c for c in rows.columns if c not in self.key]
        picked = rows.groupBy(*self.key).agg(F.max(self._rank(rows)).alias("_v"))
        return picked.select(*self.key, *[F.col(f"_v.`{c}`").alias(c) for c in cols])

    def current(self) -> DataFrame:
        """The latest stored version of every key.

        A merge appends only versions newer than the stored one, so the
        folder holds about one row per key plus one per revision, and this
        aggregation stays close to the size of the current table. An
        insert-only store holds exactly one row per key and is read as it is.
        """
        if self.insert_only:
            return self.versions()
        return self._latest(self.versions())

    def merge(self, rows: DataFrame, batches: DataFrame | None = None) -> bool:
        """Merges the batches in ``rows``; returns False when all were merged before.

        ``batches`` (a one-column DataFrame of batch ids) lists the batches to
        log when some of them contribute no rows, for example a landed file
        whose lines were all set aside.
        """
        from pyspark import StorageLevel

        source = batches if batches is not None else rows.select(self.batch_col)
        batch_ids = source.select(F.col(source.columns[0]).cast("string").alias("batch_id")).distinct()
        log = self.committed_batches()
        if log is not None:
            batch_ids = batch_ids.join(log.select("batch_id"), "batch_id", "left_anti")
            rows = rows.join(batch_ids.withColumnRenamed("batch_id", "_b"),
                             F.col(self.batch_col).cast("string") == F.col("_b"), "left_semi")
        # The pending batch ids are fixed once, before the log grows: the log write
        # at the end must record exactly the batches this merge took. (The rows
        # themselves are cheaper to re-read than to keep.)
        batch_ids = batch_ids.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._merge_pending(rows, batch_ids)
        finally:
            batch_ids.unpersist()

    def _merge_pending(self, rows: DataFrame, batch_ids: DataFrame) -> bool:
        if batch_ids.isEmpty():
            return False
        self.merge_rows(rows)
        self.log_batches(batch_ids)
        return True

    def log_batches(self, batch_ids: DataFrame) -> None:
        """Records batches (column ``batch_id``) as merged."""
        batch_ids.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(self.log_path)

    def merge_rows(self, rows: DataFrame) -> None:
        """Merges rows whichever batch they came from; rows merged before change nothing."""
        if not rows.isEmpty():
            candidates = self._latest(rows)
            if self.has_rows():
                # Only stored versions of keys in this batch matter: a semi-join on the
                # batch's keys (broadcast when the batch is small) narrows the stored
                # table before any aggregation, so a merge costs about a batch, not a table.
                keys = candidates.select(*self.key)
                stored_versions = self.versions()
                touched = stored_versions.join(keys, _null_safe_on(stored_versions, keys, list(self.key)), "left_semi")
                if self.insert_only:
                    stored = touched.select(*self.key).distinct()
                    candidates = candidates.join(stored, _null_safe_on(candidates, stored, list(self.key)),
                                                 "left_anti")
                else:
                    stored = self._latest(touched)
                    old = stored.select(*[stored[k].alias(k) for k in self.key], self._rank(stored).alias("_old"))
                    j = candidates.join(old, _null_safe_on(candidates, old, list(self.key)), "left")
                    newer = F.col("_old").isNull() | (self._rank(candidates) > F.col("_old"))
                    candidates = j.where(newer).select(*[candidates[c] for c in candidates.columns])
            candidates.write.mode("append").parquet(self.rows_path)
