"""Text handling that several corpus operators share.

Words are hashed for a whole block of texts at once: a polynomial hash of
the block's bytes is summed up once, and any substring's hash is then a
difference of two sums. Hashes depend only on the bytes, so every executor
computes the same ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 1 << 19
WHITESPACE = b" \t\n\r\x0b\x0c"

_BASE = 0x9E3779B97F4A7C17
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(WHITESPACE)] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (BLOCK_BYTES >> 2))
        both = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        if size > 1 << 24:  # an exceptionally long text: use once, don't keep
            return both[0], both[1]
        _powers = both[0], both[1]
    return _powers


class RollingHash:
    """Hashes of substrings of one block of bytes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        power, self._inverse = _powers_up_to(len(data) + 1)
        values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * power[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def of_all(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from every position on."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n])


class Words(NamedTuple):
    """Words of several texts in reading order; ``first[i]:first[i + 1]`` are those of text i.

    ``begin`` and ``end`` are their places in the joined bytes of the texts.
    """

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def encoded(texts: Sequence[str | None]) -> list[bytes]:
    """UTF-8 bytes; a null text counts as empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]


def blocks(texts: Sequence[bytes], limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Runs of texts of about ``limit`` bytes together; a longer text is a run of its own."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if start < len(texts):
        yield slice(start, len(texts))


def text_parts(batch: pa.RecordBatch, *columns: str, most_rows: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Runs of at most ``most_rows`` rows whose texts hold about a block together, with the bytes of each text column.

    Only one run at a time is turned into Python values, however large the batch is.
    """
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(ends):
        before = ends[start] - sizes[start]
        end = max(start + 1, min(start + most_rows, int(np.searchsorted(ends, before + BLOCK_BYTES, "right"))))
        rows = batch.slice(start, end - start)
        yield rows, [encoded(rows.column(c).to_pylist()) for c in columns]
        start = end


def joined(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts with a line end after each, and where each text starts."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return data, np.concatenate([[0], np.cumsum(lengths)])


def hashed_words(texts: Sequence[bytes], fold_case: bool = False) -> Words:
    """Splits texts at ASCII white space and hashes each word."""
    data, starts = joined(texts)
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    begin, end = edge[0::2], edge[1::2]
    hashes = RollingHash(data, fold_case).of(begin, end)
    first = np.searchsorted(begin, starts)
    return Words(hashes, np.repeat(np.arange(len(texts)), np.diff(first)), first, begin, end)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Stores the rows in the session's shared checkpoint folder and reads them from there.

    The folder is the one that ``spark.checkpoint.dir`` names; a session
    without that setting gets one under its warehouse.
    """
    _shared_folder(df)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Cuts the lineage as ``cut_lineage`` does, with the rows stored as compressed columns: smaller for many rows."""
    folder = f"{_shared_folder(df)}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _shared_folder(df: DataFrame) -> str:
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/checkpoints")
    return sc.getCheckpointDir()


def training_sample(rows: DataFrame, size: int) -> DataFrame:
    """About ``size`` rows spread evenly over the table, or all of a smaller one."""
    total = rows.count()
    return rows if total <= size else rows.sample(size / total, seed=11)


def broadcast_if_small(keys: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Marks stored rows of a few numbers each for broadcasting while there are at most ``most_rows``."""
    return F.broadcast(keys) if keys.count() <= most_rows else keys
