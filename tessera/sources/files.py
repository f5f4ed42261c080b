"""File and catalog scans.

The CSV readers keep every value as text unless a schema or inference is
asked for: typing is done afterwards by ``tessera.functions`` so that a bad
value becomes NULL in one column instead of failing or shifting a row.
Leading and trailing spaces are preserved because they are part of what
was landed (identifiers such as ' 12' are trimmed only where typed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
}


def scan_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header line; all columns are strings, names kept verbatim."""
    return spark.read.options(**_TEXT_OPTIONS).csv(path, sep=sep, header=True)


def scan_csv_files(spark: SparkSession, folder: str, names: list[str], file_col: str, sep: str = ",") -> DataFrame:
    """CSV files with a header, named ``<file_col>=<name>.csv``, all text; fields may hold line breaks.

    A file is read by one task, since a line break may belong to a field.
    ``file_col`` gets the file's name, NULL if it is empty.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    # Files are many and small: a large buffer for each would cost more than its lines.
    options = _TEXT_OPTIONS | {"multiLine": "true", "recursiveFileLookup": "true", "inputBufferSize": "65536"}
    lines = spark.read.options(**options).schema(schema).csv(folder, sep=sep, header=True)
    # Special characters are encoded in the file's name, and once more in its address.
    encoded = F.regexp_extract(F.url_decode("_metadata.file_name"), r"(?s)^[^=]*=(.*)\.csv$", 1)
    return lines.select(*names, F.nullif(F.url_decode(encoded), F.lit("")).alias(file_col))


def scan_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Tab- (or other) separated text with a header; names such as 'y2019 ' are kept."""
    return scan_csv(spark, path, sep=sep)


def scan_csv_headerless(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV read by position as _c0.._cN strings; a header line is an ordinary row."""
    return spark.read.options(**_TEXT_OPTIONS).csv(path, sep=sep, header=False)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header and column types inferred from the values.

    Inference costs an extra pass over the files; prefer ``scan_csv_typed``
    for production loads.
    """
    return (spark.read.options(**_TEXT_OPTIONS)
            .csv(path, sep=sep, header=True, inferSchema=True))


def scan_csv_typed(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """CSV with a header under an explicit schema; unreadable values become NULL."""
    return (spark.read.options(**_TEXT_OPTIONS).schema(schema)
            .option("mode", "PERMISSIVE").csv(path, sep=sep, header=True))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Full scan of a catalog table."""
    return spark.table(name)


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table addressed by its storage path, in the given format."""
    return spark.read.format(fmt).load(path)


def spread(df: DataFrame) -> DataFrame:
    """Spreads an input that arrives in fewer partitions than the cluster has task slots.

    A landed table held in a few large files (or one Parquet row group)
    scans as a few tasks, and every step up to the first shuffle would run
    on them alone. Such an input (fewer than half as many partitions as
    task slots) is redistributed round-robin over the default parallelism;
    an input that already has enough partitions is returned untouched, so
    large inputs pay no extra shuffle. Filters and
    column pruning still reach the scan below the redistribution.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > target:
        return df
    return df.repartition(target)


def read_landed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<data_dir>/<name>.parquet``, spread over the cluster."""
    return spread(spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet"))
