"""Ranked search of texts by their words, for a stated set of queries.

The documents of a partition are the columns, and the terms of the queries
the rows, of a grid whose cells hold how much a term adds to a document's
score. The grid is kept as a compressed quadtree: a quarter without any
value is not stored, and every stored one holds its greatest value. A query
follows the quarters of all its terms at once, from the whole range of
documents down to single ones, and always goes on with the ranges of the
greatest possible score. It stops when no range can reach the documents
found so far, so the result is that of scoring every document.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm.text import cut_lineage

#: Runs of ASCII letters and digits and of any characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Distinct terms, summed over queries, that are searched for in one pass over the documents.
PASS_TERMS = 200_000
GRID_DOCUMENTS = 1 << 14
_RANGES = 256
_SCALE = 1_000_000_000
_LENGTH_SHARE = 25  # percent of a document's length that counts


class Query(NamedTuple):
    """A query's rows of the grid, and the weight of each."""

    number: int
    rows: np.ndarray
    weights: np.ndarray


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", query_col: str = "item_id",
           text_col: str = "text", best: int = 20) -> DataFrame:
    """The ``best`` documents of each query with a score above 0: query id, ``rank``, document id and ``score``.

    A term adds its weight, which falls with the number of documents that
    hold it, times a share that rises with its occurrences and falls with
    the document's length. Equal scores rank by ascending id, null first.
    Null texts have no terms. Queries equal in id and text are one; rows
    that repeat a document rank one after the other. Other columns are
    ignored.
    """
    asked = queries.select(F.col(query_col).alias("query"), F.col(text_col).alias("text")).distinct()
    terms = cut_lineage(_query_terms(asked))
    passes = max(1, math.ceil(terms.count() / PASS_TERMS))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = [_one_pass(docs, terms.filter(F.pmod(F.xxhash64("query", "of"), F.lit(passes)) == i), best) for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _terms(text: str | None) -> list[bytes]:
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def _query_terms(asked: DataFrame) -> DataFrame:
    """``query``, ``of`` (tells queries of one id apart), ``term`` and ``times`` for each distinct term of each query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text").to_pylist()):
                terms = _terms(text)
                if terms:
                    yield pa.RecordBatch.from_arrays([batch.column("query").take(pa.array([i] * len(terms))),
                                                      batch.column("of").take(pa.array([i] * len(terms))), pa.array(terms, pa.binary())],
                                                     ["query", "of", "term"])

    kind = asked.schema["query"].dataType.simpleString()
    words = asked.withColumn("of", F.xxhash64("text")).mapInArrow(split, f"query {kind}, of bigint, term binary")
    return words.groupBy("query", "of", "term").agg(F.count("*").alias("times"))


def _one_pass(docs: DataFrame, terms: DataFrame, best: int) -> DataFrame:
    """Searches for a bounded number of queries."""
    asked = terms.toArrow().to_pylist()
    vocabulary = {t: i for i, t in enumerate(sorted({a["term"] for a in asked}))}
    held = cut_lineage(_occurrences(docs, vocabulary))
    totals = held.agg(F.sum(F.when(F.col("n") > 0, 1).otherwise(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, n_terms = totals[0] or 0, totals[1]
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in _document_frequency(held).toLocalIterator():
        frequency[row["term"]] = row["docs"]

    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))  # terms of like frequency share quarters
    names: dict[tuple, list[tuple[int, int]]] = {}
    for a in asked:
        names.setdefault((a["query"], a["of"]), []).append((vocabulary[a["term"]], a["times"]))
    queries = []
    for number, found in enumerate(names.values()):
        at, times = np.array(found, np.int64).T
        queries.append(Query(number, row_of[at], weight[at] * times))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _best_of_partition(batches, queries, row_of, n_docs, n_terms, best)

    kind = docs.schema["id"].dataType.simpleString()
    found = held.filter("n > 0").mapInArrow(find, f"number int, id {kind}, score bigint")
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), F.col("id").asc_nulls_first())
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    listed = docs.sparkSession.createDataFrame([(i, q[0]) for i, q in enumerate(names)],
                                               f"number int, query {terms.schema['query'].dataType.simpleString()}")
    return ranked.join(F.broadcast(listed), "number").select("query", "rank", "id", "score")


def _occurrences(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms ``n``, and which of the vocabulary it holds how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column("text"):
                words = _terms(text.as_py())
                known = np.fromiter((k for k in map(vocabulary.get, words) if k is not None), np.int32)
                which, often = np.unique(known, return_counts=True)
                sizes.append(len(words))
                terms.append(which)
                times.append(often.astype(np.int32))
            ends = pa.array(np.concatenate([[0], np.cumsum([len(t) for t in terms])]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *part]))) for part in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), *lists], ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, terms array<int>, times array<int>")


def _document_frequency(held: DataFrame) -> DataFrame:
    """How many documents hold each term, summed up per partition first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            here = np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(total))
            here[:len(total)] += total
            total = here
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(total[term])], ["term", "docs"])

    return held.select("terms").mapInArrow(count, "term int, docs bigint").groupBy("term").agg(F.sum("docs").alias("docs"))


class Grid(NamedTuple):
    """A quadtree in level order: four entries for each stored quarter.

    ``greatest`` is the greatest value in an entry's part of the grid, or 0
    if it has none, and ``below`` tells where the entry's own four start.
    """

    greatest: np.ndarray
    below: np.ndarray
    levels: int


def build_grid(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, levels: int) -> Grid:
    """The quadtree of a square grid with ``2 ** levels`` rows and columns; no cell is given twice."""
    code = _interleaved(rows) << 1 | _interleaved(columns)
    order = np.argsort(code)
    code, values = code[order], values[order]
    parts, parents = [], np.zeros(1, np.int64)
    for level in range(1, levels + 1):
        quarter = code >> (2 * (levels - level))
        first = np.flatnonzero(np.concatenate([[True], quarter[1:] != quarter[:-1]]))
        stored = quarter[first]
        entries = np.zeros(4 * len(parents), np.int64)
        entries[4 * np.searchsorted(parents, stored >> 2) + (stored & 3)] = np.maximum.reduceat(values, first)
        parts.append(entries)
        parents = stored
    greatest = np.concatenate([*parts, np.zeros(4, np.int64)])
    nothing = len(greatest) - 4
    inner = nothing - len(parts[-1])
    below = np.full(len(greatest), nothing, np.int64)
    filled = greatest[:inner] > 0
    below[:inner] = np.where(filled, 4 * np.cumsum(filled), nothing)
    return Grid(greatest, below, levels)


def _interleaved(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2 ** 31 with a zero bit after each but the last."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


def best_columns(grid: Grid, query: Query, best: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The columns of the greatest weighted sums of at least ``floor``, and the sums; ties go to lower columns."""
    columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.zeros((1, len(query.rows)), np.int64)  # where each term's quarters start, for each open range
    level, place, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, np.iinfo(np.int64).max)
    while len(bound):
        chosen = np.argpartition(-bound, _RANGES)[:_RANGES] if len(bound) > _RANGES else np.arange(len(bound))
        lower = query.rows >> (grid.levels - 1 - level[chosen])[:, None] & 1
        halves = [at[chosen] + 2 * lower + half for half in (0, 1)]
        entry = np.concatenate(halves)
        reach = grid.greatest[entry] @ query.weights
        new_level = np.tile(level[chosen] + 1, 2)
        new_place = np.concatenate([2 * place[chosen], 2 * place[chosen] + 1])
        done = (new_level == grid.levels) & (reach >= floor)
        if done.any():
            columns, sums = np.concatenate([columns, new_place[done]]), np.concatenate([sums, reach[done]])
            order = np.lexsort((columns, -sums))[:best]
            columns, sums = columns[order], sums[order]
            floor = max(floor, sums[-1]) if len(sums) == best else floor
        left = np.ones(len(bound), bool)
        left[chosen] = False
        left &= bound >= floor
        going = (new_level < grid.levels) & (reach >= floor)
        at = np.concatenate([at[left], grid.below[entry[going]]])
        level, place = np.concatenate([level[left], new_level[going]]), np.concatenate([place[left], new_place[going]])
        bound = np.concatenate([bound[left], reach[going]])
    return columns, sums


def _best_of_partition(batches: Iterator[pa.RecordBatch], queries: list[Query], row_of: np.ndarray, n_docs: int, n_terms: int,
                       best: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each query in one partition, found grid by grid."""
    ids, scores = [None] * len(queries), [np.zeros(0, np.int64)] * len(queries)
    for docs in _regrouped(batches, GRID_DOCUMENTS):
        docs = docs.sort_by([("id", "ascending")])
        doc_ids = docs.column("id").combine_chunks()
        nulls_first = np.argsort(doc_ids.is_valid().to_numpy(zero_copy_only=False), kind="stable")
        docs, doc_ids = docs.take(pa.array(nulls_first)), doc_ids.take(pa.array(nulls_first))
        terms, times = (docs.column(c).combine_chunks() for c in ("terms", "times"))
        held = np.diff(terms.offsets.to_numpy())
        if not held.sum():
            continue
        length = docs.column("n").to_numpy()
        norm = 100 - _LENGTH_SHARE + np.array([_LENGTH_SHARE * int(n) * n_docs // n_terms for n in length], np.int64)
        column = np.repeat(np.arange(len(docs)), held)
        often = times.flatten().to_numpy().astype(np.int64)
        share = _SCALE * often // (1000 * often + 12 * norm[column])
        levels = max(1, int(max(len(row_of), len(docs)) - 1).bit_length())
        grid = build_grid(row_of[terms.flatten().to_numpy()], column, share, levels)
        for q in queries:
            so_far = scores[q.number]
            found, sums = best_columns(grid, q, best, max(1, so_far[-1]) if len(so_far) == best else 1)
            if not len(found):
                continue
            new = doc_ids.take(pa.array(found))
            both = new if ids[q.number] is None else pa.concat_arrays([ids[q.number], new])
            sums = np.concatenate([so_far, sums])
            table = pa.table({"id": both, "score": sums, "at": np.arange(len(sums))})
            order = table.sort_by([("score", "descending"), ("id", "ascending")]).column("at").to_numpy()
            scored = sums[order]
            known = both.take(pa.array(order)).is_valid().to_numpy(zero_copy_only=False)
            order = order[np.lexsort((np.arange(len(order)), known, -scored))][:best]
            ids[q.number], scores[q.number] = both.take(pa.array(order)), sums[order]
    for number, (found, score) in enumerate(zip(ids, scores)):
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(score), number, np.int32)), found, pa.array(score)], ["number", "id", "score"])


def _regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``size`` rows."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
    if rows:
        yield pa.Table.from_batches(waiting)
