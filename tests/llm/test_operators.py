"""Corpus operators against direct computations, on small invented texts with odd rows among them."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (decontamination, language_id, license_scan, near_duplicates, packing, quality_rules,
                         repeated_text, sequence_model, toxicity, url_filter)
from tessera.llm import text as tx
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, row string, count long"  # two columns that clash with names used inside


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeoiu", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    passage, long = words(1, 60), words(2, 400)
    changed = " ".join("changed" if i == 200 else w for i, w in enumerate(long.split()))
    return [None, "", " \n\t ", "...", "one", "Ünïcode ß end", passage, f"{words(3, 50)} {passage}.", f"{passage} {words(4, 80)}",
            long, long, changed, "again and again and " * 40, f"{words(5, 30)}\n{words(5, 30)}\n\n{words(6, 10)}", words(7, 3000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i if i != 4 else None, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repetition_profile_counts_words_in_repeated_windows(texts):
    found = quality_rules.profile(texts)
    for text, row in zip(texts, found.itertuples(), strict=True):
        own = (text or "").encode().split()
        windows = Counter(tuple(own[i:i + 8]) for i in range(len(own) - 7))
        inside = {j for i in range(len(own) - 7) if windows[tuple(own[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.n_repeat_words) == (len(own), len(inside))
    assert found.kept.tolist()[9:13] == [True, True, True, False]


def test_repeated_windows_match_a_direct_search(docs, texts):
    data = tx.encoded(texts)
    seen = Counter(t[i:i + 200] for t in data for i in range(len(t) - 199))
    expected = []
    for t in data:
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        expected.append((len(t), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    rows = repeated_text.without_repeats(docs).collect()
    assert sorted((r.n_bytes, r.n_removed, bytes(r.text_bytes)) for r in rows) == sorted(expected)


def test_a_passage_in_very_many_texts_is_spread_over_tasks(spark):
    common = words(30, 50)[:230]
    texts = [f"{words(100 + i, 12)} {common} {words(9000 + i, 12)}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = {k: len({j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}) for k, t in enumerate(texts)}
    assert {r.doc_id: r.n_removed for r in repeated_text.without_repeats(docs).collect()} == expected
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = repeated_text.repeated_windows(docs).select("row", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.unset(coalesce)
    assert max(Counter(r.task for r in found).values()) < len(texts) / 2


def test_benchmark_words_whose_lower_case_depends_on_what_follows(spark):
    text = "ΟΔΟΣ.ΑΒΓ " + words(3, 11)
    items = spark.createDataFrame([(1, text)], "item_id long, text string")
    docs = spark.createDataFrame([(7, text), (8, f"{words(4, 9)} {text}")], "doc_id long, text string")
    assert {r.doc_id: (r.n_words, r.n_hit) for r in decontamination.contamination(docs, items).collect()} == {7: (13, 13), 8: (22, 13)}


def test_crowded_grams_and_short_stretches_change_nothing(spark, monkeypatch):
    """Passages of several lengths in changing surroundings, with limits so low that every way of comparing is taken."""
    monkeypatch.setattr(repeated_text, "CROWD", 2)
    monkeypatch.setattr(repeated_text, "_COMPARED_ROWS", 500)
    passages = [words(70 + i, 90)[:150 + 40 * i] for i in range(8)]
    texts = [f"{words(200 + i, 20)} {passages[i % 8][i % 5 * 3:]} {words(5000 + i, 30)} {passages[(i * 3) % 8]}" for i in range(120)]
    docs = spark.createDataFrame([(i, t, "kept", 3.5, i) for i, t in enumerate(texts)], "doc_id long, text string, row string, left double, spans long")
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = {k: len({j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}) for k, t in enumerate(texts)}
    rows = repeated_text.without_repeats(docs).collect()
    assert {r.doc_id: r.n_removed for r in rows} == expected
    assert all((r.row, r.left, r.spans) == ("kept", 3.5, r.doc_id) for r in rows)


def test_phrases_that_share_little_more_than_a_gram_are_ruled_out_without_their_texts():
    common = words(31, 20)[:60]
    texts = [f"{words(300 + i, 60)} {common} {words(7000 + i, 60)}" for i in range(300)]
    passage = words(32, 60)[:200]
    texts += [f"{words(800 + i, 60)}{passage}{words(8000 + i, 60)}" for i in range(2)]
    batch = pa.RecordBatch.from_pydict({"row": list(range(302)), "body": texts})
    phrases = pa.Table.from_batches(repeated_text._phrase_rows(iter([batch]))).sort_by([("gram", "ascending"), ("phrase", "ascending")])
    grams = Counter(phrases.column("gram").to_pylist())
    assert max(grams.values()) > 50
    opened = pa.Table.from_batches(repeated_text._compared(iter(phrases.combine_chunks().to_batches()))).to_pylist()
    ends = {phrases.column("gram")[i].as_py() for i in (0, -1)}  # what comes before and after them isn't known
    assert {r["row"] for r in opened if r["gram"] not in ends} == {300, 301}


def test_near_duplicates_are_grouped(docs):
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups[9] == groups[10] == groups[11] == 9
    assert all(groups[i] == i for i in groups if i not in (10, 11, None))
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2


def test_every_link_among_edited_copies_is_found(spark):
    # Made-up copies of one text, edited so that pairs lie on both sides of the limit.
    stock, rng, copies = words(20, 300).split(), random.Random(21), []
    for _ in range(1000):
        own = list(stock)
        for place in rng.sample(range(5, 295, 6), 5):
            own[place] = f"edit{rng.randrange(12)}"
        copies.append(" ".join(own))
    runs = [set(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in copies]
    number = {s: i for i, s in enumerate(set().union(*runs))}
    holds = np.zeros((len(copies), len(number)), np.float32)
    for row, own in zip(holds, runs, strict=True):
        row[[number[s] for s in own]] = 1
    both, size = holds @ holds.T, holds.sum(axis=1)
    alike = both / (size[:, None] + size - both) >= 0.8
    least = np.arange(len(copies))
    while (lower := np.where(alike, least, len(copies)).min(axis=1)).tolist() != least.tolist():
        least = lower
    assert 10 < len(set(least.tolist())) < 990
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(least.tolist()))


def test_signatures_estimate_weighted_similarity():
    a, b = (" ".join(map(str, range(n))) + " a b c d e f g" * k for n, k in ((300, 6), (260, 9)))
    counts = [Counter(zip(*[t.split()[i:] for i in range(5)], strict=False)) for t in (a, b)]
    true = sum((counts[0] & counts[1]).values()) / sum((counts[0] | counts[1]).values())
    signed = near_duplicates.signatures(tx.hashed_words([a.encode(), b.encode()]), 2, registers=8192)
    assert abs((signed[0] == signed[1]).mean() - true) < 0.03


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_benchmark_windows_are_found(spark, docs, texts):
    items = [(1, " ".join(texts[6].upper().split()[5:30])), (2, "one"), (3, None), (4, "no such words here")]
    found = {r.doc_id: r for r in decontamination.contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    assert len(found) == docs.count()
    assert [(found[i].n_hit, found[i]["items"]) for i in (6, 7, 8, None)] == [(25, ["1"])] * 3 + [(1, ["2"])]
    assert not found[9].contaminated and found[6].contaminated


def test_clean_rows_that_share_a_key_with_a_contaminated_one_stay(spark, texts):
    rows = [(None, texts[6]), (None, texts[9]), (7, texts[6]), (7, texts[9]), (8, None), (8, "")]
    found = decontamination.drop_contaminated(spark.createDataFrame(rows, "doc_id int, text string"),
                                              spark.createDataFrame([(1, texts[6])], "item_id int, text string"))
    assert sorted(found.collect(), key=str) == sorted([(None, texts[9]), (7, texts[9]), (8, None), (8, "")], key=str)


def test_packing_keeps_every_token_once(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        for p in sorted((p for p in pieces if p.doc_id == (i if i != 4 else None)), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    sizes = Counter()
    for p in pieces:
        sizes[p.sequence_id] += p.length
    assert all(n & (n - 1) == 0 and n <= 1024 for n in sizes.values())


def test_added_token_inside_a_text_is_one_token():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    cached = packing.CachedTokenizer(packing.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    for text in ("one <|endoftext|> two", "one<|endoftext|><|endoftext|>\n two ", "<|endoftext|>", "<|endoftext|"):
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = sequence_model.MarkovModel(*(x / x.sum(axis=a, keepdims=True) for x, a in (
        (rng.random(2), 0), (rng.random((2, 2)), 1), (rng.random((3, 2)), 0))))
    symbols = np.array([0, 2, 1, 1, 0])
    direct = sum(model.start[p[0]] * np.prod([model.moves[a, b] for a, b in itertools.pairwise(p)])
                 * np.prod([model.emits[s, z] for s, z in zip(symbols, p, strict=True)]) for p in itertools.product(range(2), repeat=5))
    assert np.isclose(sequence_model.log_likelihood(symbols, np.array([0, 5]), model)[0], np.log(direct))


def test_languages_are_told_apart(spark):
    rows = [(i, " ".join(random.Random(i).choices(stock.split(), k=30)), name) for i in range(120) for name, stock in (
        ("en", "the and with house river open green"), ("de", "der und mit haus fluss offen grün"))]
    labelled = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    model = language_id.train(labelled)
    asked = spark.createDataFrame([("the green river and the house",), ("der grüne fluss und das haus",), ("123 !",), (None,)], "text string")
    found = [r.p for r in asked.select(language_id.predicted_language("text", model).alias("p")).collect()]
    assert [p.lang_pred for p in found] == ["en", "de", "und", "und"]


def test_misspelled_and_reported_terms():
    table, accepts = toxicity.automaton(toxicity.Lexicon(("rotten", "bad"), ("vile",), ("gotten",)))
    # Invented insults: exact, one letter wrong, missing or added, a beginning, a clean look-alike, a short word.
    kinds = {w: toxicity._matches([w.encode()], table, accepts)[3].tolist() for w in
             ("Rotten", "r0tten", "roten", "rottten", "vileness", "gotten", "bed", "rattan")}
    assert kinds == {"Rotten": [2], "r0tten": [1], "roten": [1], "rottten": [1], "vileness": [2], "gotten": [], "bed": [], "rattan": []}
    plain, quoted = toxicity._features([b"you are rotten to me", b'he said "rotten" to me'], table, accepts)[:, 0]
    assert plain > quoted > 0


def test_rules_override_the_address_model(spark):
    labelled = spark.createDataFrame([(f"http://casino-{i}.test/{i}", 1) for i in range(20)] + [(f"http://museum{i}.test/{i}", 0) for i in range(20)],
                                     "url string, blocked int")
    pages = spark.createDataFrame([(1, "http://A.Good.test/x/y?q"), (2, "http://casino-x.test/1"), (3, None), (4, "museum.test"), (5, "http://casino-good.test")],
                                  "page_id int, url string")
    rules = [url_filter.Rule("allow", "test", "/x/"), url_filter.Rule("block", "good.test", "/x/")]
    found = {r.page_id: r for r in url_filter.judge(pages, url_filter.train(labelled), rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.good.test", "/x/y", "good.test/x/", "block")
    assert found[2].verdict == "block" and found[2].rule is None
    assert [(found[i].host, found[i].path) for i in (3, 4, 5)] == [("", ""), ("", ""), ("casino-good.test", "")]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.txt", words(8, 50)), ("a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
             ("a/y.txt", None), ("z.txt", ""), (None, "one"), ("a/own.txt", f"{words(9, 40)}\nLicensed under the Apache License, Version 2.0.")]
    found = {r.path: (r.licence, r.licensed_by) for r in license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found["a/b/c/x.txt"] == ("CC-BY-NC-4.0", "a/b") and found["a/y.txt"] == ("MIT", "a")
    assert found["a/own.txt"] == ("Apache-2.0", "a/own.txt") and found["z.txt"] == found[None] == (None, None)


def test_reserved_rights_and_wrapped_notices_are_found(spark):
    # Made-up files around real notice wordings.
    wrapped = ("# Licensed under the Apache License,\n# Version 2.0 (the \"License\"); you may\n# not use this file except\n"
               "# in compliance with\n# the License.")
    files = [("LICENSE", "Released under the MIT License."), ("a.txt", f"{words(40, 60)}\nAll rights reserved.\n{words(41, 60)}"),
             ("b.py", f"{words(42, 200)}\n{wrapped}\n{words(43, 200)}"), ("c.txt", "All rights reserved.\nLicensed under the BSD 3-Clause License."),
             ("d.txt", words(44, 90))]
    found = {r.path: r.licence for r in license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {"LICENSE": "MIT", "a.txt": license_scan.RESERVED, "b.py": "Apache-2.0", "c.txt": "BSD-3-Clause", "d.txt": "MIT"}


def test_empty_tables_give_empty_results(spark, nothing, docs):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for result in (repeated_text.without_repeats(nothing), near_duplicates.near_duplicate_groups(nothing), packing.pack_texts(nothing, ranks),
                   decontamination.contamination(nothing, benchmark), sequence_model.score_texts(nothing, nothing),
                   nothing.select(quality_rules.quality_profile("text"))):
        assert result.count() == 0
    assert decontamination.contamination(docs, benchmark).count() == docs.count()
    assert language_id.train(nothing.selectExpr("*", "'x' AS lang")) is None


def test_batches_are_read_in_parts_of_bounded_size():
    texts = ["é" * 400_000, None, "", "a", "b" * tx.BLOCK_BYTES, "c"]
    batch = pa.RecordBatch.from_pydict({"n": list(range(6)), "text": texts})
    parts = list(tx.text_parts(batch, "text"))
    assert [rows.column("n").to_pylist() for rows, _ in parts] == [[0], [1, 2, 3], [4], [5]]
    assert [t for _, (data,) in parts for t in data] == tx.encoded(texts)


def test_similarity_is_that_of_the_multisets_of_shingles():
    rng = random.Random(4)
    left = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]
    right = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(60)]

    def counted(text):
        words = text.split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    expected = [sum((counted(a) & counted(b)).values()) / max(1, sum((counted(a) | counted(b)).values())) for a, b in zip(left, right)]
    found = near_duplicates.multiset_similarities(tx.encoded(left), tx.encoded(right))
    assert found == pytest.approx(expected)


def test_rows_repeated_with_key_and_text_are_one_text(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (None, text), (3, "something else that stands alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).select("doc_id", "group_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 1), (1, 1), (2, 1), (None, 1), (3, 3)], key=str)


def test_equal_words_have_one_fingerprint_wherever_they_stand():
    texts = [words(7, 50), *(words(i, 900) for i in range(100, 300)), words(7, 50).upper()]
    batch = pa.RecordBatch.from_pydict({"key": list(range(202)), "row_print": list(range(202)), "text": texts})
    found = [p for part in near_duplicates._bands(iter([batch])) for p in part.column("words_print").to_pylist()]
    assert found[0] == found[-1]
    assert len(set(found)) == 201


def test_texts_without_copies_stay_where_they_are(spark):
    """Dropping near duplicates deals no text anew, except those of rows that are equal in key and text."""
    text = words(40, 60)
    rows = [(1, text), (2, text + " more"), (3, words(41, 60)), (4, " "), (None, words(42, 60))]
    once = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in once.collect()} == {1, 3, 4, None}
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan.split("== Initial Plan ==")[0]
    twice = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows * 2, "doc_id long, text string"))
    assert sorted((r.doc_id for r in twice.collect()), key=str) == [1, 3, 4, 4, None]


def test_texts_are_cut_once_where_a_filter_follows(spark):
    passage = words(50, 60)
    docs = spark.createDataFrame([(i, f"{words(51 + i, 20)} {passage}") for i in range(3)], "doc_id long, text string")
    left = repeated_text.without_repeats(docs).filter("n_removed > 0")
    assert left.count() == 3
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
