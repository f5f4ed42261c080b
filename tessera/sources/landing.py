"""Response bodies and CSV lines as files of their own, written by the tasks that hold them."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


_CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "quote": '"', "escape": '"'}


def _uri(folder: str) -> str:
    return folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file:///") else folder


def land_csv_files(lines: DataFrame, names: list[str], file_col: str, folder: str, tasks: int) -> None:
    """Writes the lines of each ``file_col`` to one CSV file with a header below the new folder ``folder``.

    Each of the ``tasks`` keeps its files in a folder of its own, so listing
    them takes few requests however many there are. A task holds a batch of
    lines at a time, not a file. Files appear under their names only once
    they are complete. The list of files lies in ``<folder>/_files``.
    """
    target = _uri(folder)
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(names)
    first = header.getvalue().encode("utf-8")

    def encoded(name: str) -> str:
        """The name with all but letters, digits and a few signs percent-encoded, so that it names one file."""
        return re.sub(r"[^\w.-]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "surrogatepass")), name)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(target)
        task = TaskContext.get()
        base = f"{base}/{task.partitionId()}"
        files.create_dir(base, recursive=True)
        part = f"{base}/_{task.taskAttemptId()}"
        # A file's lines follow each other, perhaps over several batches.
        runs = ((name, [line for _, line in run]) for batch in batches
                for name, run in groupby(zip(batch.column("name").to_pylist(), batch.column("line").to_pylist()), lambda row: row[0]))
        for name, parts in groupby(runs, lambda run: run[0]):
            count = 0
            with files.open_output_stream(part) as out:
                out.write(first)
                for _, some in parts:
                    out.write("".join(f"{line}\n" for line in some).encode("utf-8", "surrogatepass"))
                    count += len(some)
            files.move(part, f"{base}/{file_col}={encoded(name)}.csv")
            yield pa.RecordBatch.from_pydict({"name": [name], "lines": [count]}, pa.schema([("name", pa.string()), ("lines", pa.int64())]))

    rows = lines.select(F.coalesce(file_col, F.lit("")).alias("name"), F.to_csv(F.struct(*names), _CSV_OPTIONS).alias("line"))
    by_file = rows.repartition(tasks, "name").sortWithinPartitions("name")
    by_file.mapInArrow(write, "name string, lines bigint").write.parquet(f"{folder}/_files")


def land_bodies(responses: DataFrame, name_col: str, body_col: str, folder: str) -> DataFrame:
    """Writes each body, unchanged and as UTF-8, to the file ``name_col`` names below ``folder``.

    Gives one row per file with its name and ``bytes``; the files are written
    when the rows are read. A file appears under its name only once it is
    complete, and a task that runs again writes the same files. A null body
    gives an empty file.
    """
    target = _uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(target)
        files.create_dir(base, recursive=True)
        for batch in batches:
            sizes = []
            for name, body in zip(batch.column("name").to_pylist(), batch.column("body")):
                content = (body.as_py() or "").encode("utf-8", "surrogatepass")
                part = f"{base}/_{name}.{id(batch)}"
                with files.open_output_stream(part) as out:
                    out.write(content)
                files.move(part, f"{base}/{name}")
                sizes.append(len(content))
            yield pa.RecordBatch.from_arrays([batch.column("name"), pa.array(sizes, pa.int64())], ["name", "bytes"])

    return responses.select(F.col(name_col).alias("name"), F.col(body_col).alias("body")).mapInArrow(write, "name string, bytes bigint")


def read_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """The landed files: ``name`` and ``body``, one row per file."""
    whole = spark.read.text(folder, wholetext=True)
    return whole.select(F.col("_metadata.file_name").alias("name"), F.col("value").alias("body"))
