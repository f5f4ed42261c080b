"""Fingerprints of input files, to tell whether a derived table is still current."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the paths and of the length and modification time of every file under them.

    The file listing is read with the ``binaryFile`` source, selecting only
    its metadata columns (no file content is read), and folded in Spark into
    one row: the file count, the latest modification time and an
    order-independent XOR of per-file hashes.
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    def summary(targets: list[str]) -> str:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(targets)
                 .select("path", "length", "modificationTime"))
        row = files.agg(F.count(F.lit(1)).alias("n"), F.max("modificationTime").alias("latest"),
                        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("x")).first()
        return f"{row['n']}|{row['latest']}|{row['x']}"

    ordered = sorted(paths)
    try:
        parts = ["|".join(ordered), summary(ordered)]
    except AnalysisException:
        parts = []
        for p in ordered:
            try:
                parts.append(f"{p}|{summary([p])}")
            except AnalysisException:
                parts.append(f"{p}|missing")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """A table property, or None when the table or the property is absent."""
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row[0] == key:
            return row[1]
    return None


def set_table_property(spark: SparkSession, table: str, key: str, value: str) -> None:
    """Sets one table property (used to record what a table was built from)."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{key}' = '{value}')")
