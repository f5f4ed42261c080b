"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from tessera.llm import jobs, lexical_search
from tessera.llm.lexical_search import Query, best_columns, build_grid, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def by_scoring_all(docs: list, queries: list, best: int = 20) -> list:
    held = [(i, terms(t)) for i, t in docs]
    known = sum(1 for _, t in held if t)
    total = sum(t.total() for _, t in held)
    frequency = Counter(w for _, t in held for w in t)
    out = []
    for query, text in queries:
        scores = []
        for i, doc in held:
            norm = 75 + (25 * doc.total() * known) // total if total else 0
            score = sum(times * math.floor(1000 * math.log((2 * known + 2) / (2 * frequency[w] + 1)))
                        * ((10 ** 9 * doc[w]) // (1000 * doc[w] + 12 * norm)) for w, times in terms(text).items() if w in doc)
            scores.append((-score, i is not None, i or 0, i))
        out += [(query, rank + 1, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:best]) if score < 0]
    return out


def test_whole_table(spark, odd_dir):
    docs, items = ([tuple(r) for r in jobs.read_table(spark, odd_dir, name).select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    result = jobs.benchmark_sources(spark, odd_dir)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in result.collect()) == sorted(by_scoring_all(docs, items))


def test_ties_nulls_and_several_grids_and_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "GRID_DOCUMENTS", 8)
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 3)
    docs = [(i, f"Alpha beta {'ΟΔΟΣ' if i % 3 else 'beta'}") for i in range(40)] + [(None, "alpha ALPHA"), (50, None), (51, ""), (52, " .;"), (53, "gamma " * 500)]
    queries = [(1, "alpha"), (2, "beta, beta ΟΔΟΣ"), (3, None), (4, ""), (5, "unknown"), (6, "gamma-alpha")]
    tables = [spark.createDataFrame([(*r, 3) for r in rows], f"{key} long, text string, score int") for rows, key in ((docs, "doc_id"), (queries, "item_id"))]
    got = [tuple(r) for r in search(*tables, best=7).collect()]
    key = str
    assert sorted(got, key=key) == sorted(by_scoring_all(docs, queries, 7), key=key)


def test_no_documents_or_queries(spark):
    docs, queries = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs, queries).count() == search(docs, some).count() == search(some.withColumnRenamed("item_id", "doc_id"), queries).count() == 0


def test_grid_finds_the_greatest_sums():
    random = np.random.default_rng(1)
    table = np.where(random.random((40, 300)) < 0.2, random.integers(1, 1000, (40, 300)), 0)
    grid = build_grid(*np.nonzero(table), table[np.nonzero(table)], 9)
    for _ in range(20):
        rows = random.choice(40, 6, replace=False)
        weights = random.integers(0, 50, 6)
        sums = weights @ table[rows]
        order = [c for c in np.lexsort((np.arange(300), -sums))[:10] if sums[c] > 0]
        columns, found = best_columns(grid, Query(0, rows, weights), 10)
        assert columns.tolist() == order and found.tolist() == sums[order].tolist()
