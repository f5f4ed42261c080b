"""The corpus pipeline on a small invented corpus with one planted case for each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    shared, item = prose(1, 60), prose(2, 40)
    near = prose(3, 300).split()
    texts = {
        0: prose(10, 200), 1: prose(11, 3000), 2: None, 3: "", 4: "too short",
        5: "the same words again and again " * 30,
        6: " ".join(near), 7: " ".join(near), 8: " ".join([*near[:150], "changed", *near[151:]]),
        9: f"{prose(12, 100)} {shared} {prose(13, 100)}", 10: f"{prose(14, 100)} {shared} {prose(15, 100)}",
        11: f"{prose(16, 100)} {item}",
    }
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None if i % 2 else "en", "made-up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, shared


def test_each_stage_removes_its_planted_case(spark, corpus):
    folder, texts, shared = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder))
        assert docs.columns == columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    quality, distinct, unrepeated, clean = left
    assert set(quality) == {0, 1, 6, 7, 8, 9, 10, 11}
    assert set(distinct) == {0, 1, 6, 9, 10, 11}
    assert {i for i in unrepeated if unrepeated[i] != texts[i]} == {9, 10}
    assert shared not in unrepeated[9] and shared not in unrepeated[10]
    assert set(clean) == {0, 1, 6, 9, 10}
    pieces = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length").collect()
    assert {r.doc_id for r in pieces} == set(clean)


def test_empty_corpus_gives_no_sequences(spark, corpus, tmp_path):
    folder, _, _ = corpus
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
