"""The corpus manifest against a tree built directly."""

from __future__ import annotations

import hashlib
import zlib

from tessera.llm import jobs
from tessera.llm.manifest import folded, manifest, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(leaves: list[str]) -> list[list[str]]:
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[tuple[str, str]]:
    steps = []
    for level in tree[:-1]:
        run = at - at % 3
        steps.append(("".join(level[run:at]), "".join(level[at + 1:run + 3])))
        at //= 3
    return steps


def test_every_document_of_a_corpus(spark, odd_dir):
    docs = [tuple(r) for r in jobs.read_table(spark, odd_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    groups: dict = {}
    for doc in sorted(docs):
        groups.setdefault(doc[1], []).append(doc)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf_of(*d) for d in groups[s]]) for s in order}
    top = levels([trees[s][-1][0] for s in order])
    expected = {}
    for g, source in enumerate(order):
        for at, (doc_id, *fields, text) in enumerate(groups[source]):
            path = siblings(trees[source], at) + siblings(top, g)
            if text is not None and zlib.crc32(str(doc_id).encode()) % 2 == 0:
                text = text.replace("\n", "")
            found = leaf_of(doc_id, *fields, text)
            for before, after in path:
                found = sha(before + found + after)
            expected[doc_id] = (doc_id, trees[source][0][at], trees[source][-1][0], top[-1][0],
                                sha("".join(a + b for a, b in path)), found, found == top[-1][0])
    result = jobs.document_manifest(spark, odd_dir)
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r) for r in result.collect()} == expected


def test_more_places_than_one_block_and_far_apart_numbers(spark):
    numbers = sorted({i * i * 977 - 10 ** 6 for i in range(2500)} | {-2 ** 62, 2 ** 62})
    rows = spark.createDataFrame([(n, "a", sha(str(n))) for n in numbers], "doc_id long, source string, leaf string")
    tree = levels([sha(str(n)) for n in numbers])
    found = {r.doc_id: r for r in manifest(rows).collect()}
    assert {r.root for r in found.values()} == {tree[-1][0]}
    assert all([tuple(s) for s in found[n].path] == siblings(tree, i) for i, n in enumerate(numbers))


def test_odd_rows_still_lead_to_the_root(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "other"), (None, "a", "y"), (None, "a", "z"), (None, None, None), (2, None, ""), (1, "b", "x")]
    table = spark.createDataFrame([(*r, "kept", 7) for r in rows], "doc_id long, source string, text string, path string, number int")
    leaves = table.withColumn("leaf", row_digest("doc_id", "source", "text"))
    sealed = manifest(leaves).select("doc_id", "source", "text", "number", "root", folded("leaf", "path").alias("reached"))
    got = sealed.collect()
    assert sorted(map(str, [tuple(r)[:3] for r in got])) == sorted(map(str, rows))
    assert {r.number for r in got} == {7}
    assert len({r.root for r in got}) == 1 and all(r.reached == r.root for r in got)


def test_no_rows(spark):
    assert manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
