"""Packs tokenised texts into sequences of a fixed length.

Every partition keeps a fixed number of open windows. A text's last tokens
go into the window that they fill best; when they fit in none, the fullest
window is topped up with a part of them and emitted. What is still open at
a partition's end is merged with the leftovers of other partitions. The
tail of a merge is cut into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tessera.llm.text import cut_lineage

#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A token that the vocabulary adds to its merges; it's found before a text is split.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
PIECE_FIELDS = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
MERGED_PARTITIONS = 32
CACHED_PIECES = 600_000

_ODD_SPACE = re.compile(r" \s|[^\S ] |^ ")


class CachedTokenizer(dict):
    """Token ids of texts as little-endian 32-bit numbers, with the ids of frequent words kept.

    No token reaches over a space that follows a word, so a text can be
    tokenised in parts that start with a single space. Texts with a space
    beside other white space are tokenised whole.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if len(self) > CACHED_PIECES:
            self.clear()
        ids = self[part] = self._whole(" " + part)
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if END_OF_TEXT in text:
            return np.array([END_OF_TEXT_ID], "<u4").tobytes().join(map(self.encode, text.split(END_OF_TEXT)))
        if _ODD_SPACE.search(text):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """Reads a vocabulary file with one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Packer:
    """The open windows of one partition."""

    def __init__(self, first_id: int, width: int, open_windows: int):
        self.width, self.limit, self.next_id = width, open_windows, first_id
        self.windows: list[list] = []  # [tokens in it, pieces]
        self.full: list[tuple] = []

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, start, ids, total in pieces:
            n = len(ids) // 4
            self.full.append((key, start, n, zlib.crc32(ids), total, self.next_id, offset, None))
            offset += n
        self.next_id += 1

    def add(self, key, ids: bytes, start: int, total: int) -> None:
        """Places the tokens of one text, or a part of them that begins at ``start``."""
        at, n, width = 0, len(ids) // 4, self.width
        while n - at >= width:
            self._emit([(key, start + at, ids[4 * at:4 * (at + width)], total)])
            at += width
        while at < n:
            rest = n - at
            fits = [w for w in self.windows if w[0] + rest <= width]
            if fits:
                window = max(fits, key=lambda w: w[0])
            elif len(self.windows) < self.limit:
                window = [0, []]
                self.windows.append(window)
            else:
                window = max(self.windows, key=lambda w: w[0])
            take = min(rest, width - window[0])
            window[1].append((key, start + at, ids[4 * at:4 * (at + take)], total))
            window[0] += take
            at += take
            if window[0] == width:
                self._emit(window[1])
                self.windows = [w for w in self.windows if w is not window]

    def leftovers(self) -> list[tuple]:
        return [(key, start, len(ids) // 4, zlib.crc32(ids), total, -1, -1, ids)
                for _, pieces in self.windows for key, start, ids, total in pieces]

    def close(self) -> None:
        """Cuts what is open into sequences with a power of two tokens each."""
        pieces = [p for _, own in self.windows for p in own]
        left = sum(len(p[2]) // 4 for p in pieces)
        while left:
            size, sequence = min(self.width, 1 << (left.bit_length() - 1)), []
            left -= size
            while size:
                key, start, ids, total = pieces.pop(0)
                take = min(size, len(ids) // 4)
                sequence.append((key, start, ids[:4 * take], total))
                if 4 * take < len(ids):
                    pieces.insert(0, (key, start + take, ids[4 * take:], total))
                size -= take
            self._emit(sequence)
        self.windows = []


def pack_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
               width: int = 1024, open_windows: int = 32) -> DataFrame:
    """Packs every text, followed by ``end_id``, into sequences of ``width`` tokens.

    Returns one row per piece: the text's key, where the piece starts in the
    text's tokens, its length and the CRC-32 of its ids, the text's number of
    tokens, the sequence and the place in it. Null and empty texts consist
    of ``end_id`` alone. Rows that repeat are packed like any others.
    """
    spark = docs.sparkSession
    schema = StructType([StructField(key, docs.schema[key].dataType), *_parse_datatype_string(PIECE_FIELDS),
                         *_parse_datatype_string("ids binary, merge_group long")])
    placed_schema = StructType(schema.fields[:-2])
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    end = np.array([end_id], "<u4").tobytes()

    def rows(values: list[tuple], kind: pa.DataType, merge_group: int) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*values, strict=True)] or [[] for _ in range(8)]
        kinds = [kind, *[pa.int64()] * 6, pa.binary(), pa.int64()]
        columns.append([merge_group] * len(values))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], schema.names)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        packer = Packer(partition << 32, width, open_windows)
        tokenizer = CachedTokenizer(ranks.value)
        kind = pa.null()
        for batch in batches:
            kind = batch.column(0).type
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = tokenizer.encode(body) + end
                packer.add(doc, ids, 0, len(ids) // 4)
                if len(packer.full) > 20_000:
                    yield rows(packer.full, kind, -1)
                    packer.full = []
        if packer.full or packer.windows:
            yield rows(packer.full + packer.leftovers(), kind, partition // MERGED_PARTITIONS)

    def merged(left: pa.Table) -> pa.Table:
        group = left.column("merge_group")[0].as_py()
        packer = Packer((1 << 62) + (group << 32), width, 1)
        for doc, start, _, _, total, _, _, ids, _ in zip(*[c.to_pylist() for c in left.columns], strict=True):
            packer.add(doc, ids, start, total)
        packer.close()
        done = rows(packer.full, left.column(0).type, group)
        return pa.Table.from_batches([done]).select(placed_schema.names)

    pieces = cut_lineage(docs.select(key, text).mapInArrow(packed, schema))
    placed = pieces.filter(F.col("sequence_id") >= 0).select(*placed_schema.names)
    left = pieces.filter(F.col("sequence_id") < 0)
    return placed.unionByName(left.groupBy("merge_group").applyInArrow(merged, placed_schema))
