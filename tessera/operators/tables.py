"""Sinks and catalog management.

Writes replace whole folders or tables so that a rerun gives the same
result. External tables are declared over Parquet folders and refreshed
after every write under them, because Spark caches the file listing of a
table and would otherwise keep serving the old files.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tessera.operators.inputs import set_table_property, table_property

#: Table property with the folder that a managed table's rows were copied from.
SOURCE_PROPERTY = "tessera.source"

#: Jobs of one session that publish at the same time replace tables one after another.
_publishing = threading.Lock()


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replaces a folder with Parquet files (optionally partitioned)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: list[str] | None = None) -> None:
    """Replaces a folder with CSV part files, each with a header line (optionally partitioned).

    Values keep their surrounding spaces; an ordered DataFrame is written in
    order (part files follow the range partitioning of the sort).
    """
    w = (df.write.mode("overwrite")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .option("quote", '"').option("escape", '"'))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path, header=True, sep=sep)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Creates a catalog namespace if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def _database_of(name: str) -> str | None:
    parts = name.split(".")
    return parts[0] if len(parts) > 1 else None


def default_table_location(spark: SparkSession, name: str) -> str:
    """Where the catalog places a managed table of this name."""
    db = _database_of(name) or spark.catalog.currentDatabase()
    table = name.split(".")[-1].lower()
    rows = spark.sql(f"DESCRIBE DATABASE EXTENDED `{db}`").collect()
    location = next(r[1] for r in rows if r[0] == "Location")
    return f"{location.rstrip('/')}/{table}"


def save_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Creates or replaces a managed table with the DataFrame's rows.

    A session whose catalog does not persist (the in-memory catalog) can
    find the table's folder left by an earlier session while the table
    itself is unknown; the rows then replace that folder's contents and the
    table is declared over it again.
    """
    db = _database_of(name)
    if db:
        ensure_database(df.sparkSession, db)
    try:
        df.write.mode("overwrite").format(fmt).saveAsTable(name)
    except Exception as err:
        if "LOCATION_ALREADY_EXISTS" not in str(err):
            raise
        location = default_table_location(df.sparkSession, name)
        df.write.mode("overwrite").format(fmt).option("path", location).saveAsTable(name)


def create_table_as(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Stores a query result as a new table; fails without changes if it exists."""
    db = _database_of(name)
    if db:
        ensure_database(df.sparkSession, db)
    df.write.mode("errorifexists").format(fmt).saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drops a table if it exists; the files of an external table are kept."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """Storage location of a catalog table, or None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")
    return norm(a) == norm(b)


def register_external_table(spark: SparkSession, name: str, path: str,
                            schema: StructType | None = None, fmt: str = "parquet") -> None:
    """Declares a catalog table over a folder, or refreshes it if already declared there.

    A table of that name at another location is re-declared at ``path``
    (dropping an external table leaves its files alone). Safe to rerun.
    """
    db = _database_of(name)
    if db:
        ensure_database(spark, db)
    current = table_location(spark, name)
    if current is not None and not _same_location(current, path):
        drop_table(spark, name)
        current = None
    if current is None:
        try:
            spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
        except AnalysisException:
            if not spark.catalog.tableExists(name):
                raise
    spark.catalog.refreshTable(name)


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Writes the rows to a new folder below ``folder`` and reads them from there.

    No later run writes to that folder, so a DataFrame returned from it
    stays readable however often the table is published again.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_external(df: DataFrame, name: str, path: str) -> DataFrame:
    """Writes a new version below ``path``, points table ``name`` at it and returns the version's rows.

    Older versions stay until an operator removes them, as readers may
    still hold them.
    """
    spark = df.sparkSession
    version = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(version)
    with _publishing:
        register_external_table(spark, name, version, schema=df.schema)
    return spark.read.schema(df.schema).parquet(version)


def publish_bucketed(df: DataFrame, name: str, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Stores a new version below ``path`` in buckets by ``keys``, as table ``name``, and returns its rows.

    Tables with equal keys and number of buckets join on these keys without
    moving rows. Older versions stay, as readers may still hold them.
    """
    spark = df.sparkSession
    db = _database_of(name)
    if db:
        ensure_database(spark, db)
    version = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    with _publishing:
        drop_table(spark, name)
        (df.repartition(buckets, *keys).write.option("path", version).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name))
        return spark.table(name)


def publish_managed(df: DataFrame, name: str) -> DataFrame:
    """Saves a managed table and returns its rows from a version of their own.

    Replacing a managed table deletes its files, so the returned rows don't
    depend on them.
    """
    spark = df.sparkSession
    stored = write_version(df, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published/{name}")
    with _publishing:
        save_table(stored, name)
    return stored


def publish_stored(stored: DataFrame, name: str, path: str) -> None:
    """Saves stored rows as managed table ``name``, unless it already holds those from ``path``."""
    spark = stored.sparkSession
    with _publishing:
        if table_property(spark, name, SOURCE_PROPERTY) != path:
            save_table(stored, name)
            set_table_property(spark, name, SOURCE_PROPERTY, path)


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Runs SQL over DataFrames named by keyword, without global temp views."""
    return spark.sql(query, **frames)
