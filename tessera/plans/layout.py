"""Where the jobs keep what they publish.

Every job reads its inputs from a data folder given by the caller and keeps
its outputs (external tables, CSV exports, merge targets, stream
checkpoints) under one *lake* folder for that input. The lake lives on the
shared storage the session already names:

1. the session setting ``tessera.lake.dir`` when the deployment sets one;
2. otherwise ``<spark.sql.warehouse.dir>/tessera_lake``.

Below it, a folder per input data folder (a digest of its path) keeps
outputs of different inputs apart, so incremental state built from one
source is never merged into another.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAKE_SETTING = "tessera.lake.dir"


def source_digest(data_dir: str) -> str:
    """Short stable name for an input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class Lake:
    root: str
    digest: str

    @classmethod
    def for_source(cls, spark: SparkSession, data_dir: str) -> Lake:
        base = spark.conf.get(LAKE_SETTING, None)
        if not base:
            base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tessera_lake"
        digest = source_digest(data_dir)
        return cls(root=f"{base.rstrip('/')}/{digest}", digest=digest)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Points ``DataFrame.checkpoint()`` at the shared folder the cluster names.

    The folder is read from the session setting ``spark.checkpoint.dir``.
    Only when the session names none is ``fallback`` used (a folder on the
    same shared storage as the lake); the SparkContext keeps whichever
    folder it already has.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or fallback
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set and no shared fallback folder was given")
    sc.setCheckpointDir(folder)
    return folder
