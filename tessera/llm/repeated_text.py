"""Removes passages that occur more than once in a corpus, found by a suffix array in two steps.

A passage counts when ``PASSAGE`` bytes of it also start anywhere else. It
would take one suffix per byte to sort them all, so the first step sorts
content-defined phrases instead. Of the 200-byte windows of a text, those
with the same least 16-byte gram form a phrase. Equal windows have their
least gram at the same place and so lie in phrases with an equal gram.
Phrases are range-partitioned by sampled splitters on that gram and sorted
in their partition. Neighbours that are equal throughout are repeats.
A window reaches far to one side of its gram at least, so two phrases share
a window only if they have the gram's surroundings on one side in common.
Phrases that do, or that meet a partition's end, go on.

The second step gets the text of one phrase of each kind and sorts all
suffixes of these phrases that start a window, again partition by
partition: a multikey sort, eight bytes at a time, that goes on with the
suffixes that are still equal.

A gram with very many phrases, such as one at the edge of a passage that
stands in much of the corpus, would fill one partition. Its windows are
compared in bundles of neighbours first, by the bytes that a bundle's
windows have in common, and then one by one where bundles are alike. Both
are dealt by hashes of these bytes, so no task gets the whole gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm import text as tx

PASSAGE = 200
GRAM = 16
#: Most phrases with one gram that are sorted together, about a megabyte of text.
CROWD = 1 << 11
#: Neighbouring windows of a crowded gram that are ruled out together.
BUNDLE = 14
#: Phrases that are compared in memory at once.
_COMPARED_ROWS = 1 << 18
_WINDOWS = PASSAGE - GRAM + 1
#: Every window has so many bytes before its gram, or at least ``PASSAGE - _SIDE`` from the gram's start on.
_SIDE = (PASSAGE - GRAM) // 2
_PHRASE_FIELDS = "gram long, phrase long, row long, at int, first int, last int, before int, after int"


def _phrases(data: list[bytes]) -> tuple[np.ndarray, ...]:
    """Phrases of texts: hash of the gram and of the whole phrase, the text's number, the gram's place, the
    first and last window start, and hashes of the gram with what is before and after it (0: no window reaches so far)."""
    joined, starts = tx.joined(data)
    if len(joined) < PASSAGE + 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 6
    rolling = tx.RollingHash(joined)
    grams = rolling.of_all(GRAM)
    n = len(joined) - PASSAGE
    packed = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    place = (_sliding_min(packed, _WINDOWS)[:n] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(data)), np.diff(starts))[:n]
    inside = np.arange(n) + PASSAGE < starts[text + 1]
    window = np.flatnonzero(inside)
    place, text = place[window], text[window]
    opens = np.ones(len(window), bool)
    opens[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(opens)
    last = np.concatenate([first[1:], [len(window)]]) - 1 if len(first) else first
    at, text, begin, end = place[first], text[first], window[first], window[last]
    phrase = tx.mix(rolling.of(begin, end + PASSAGE) + (at - begin).astype(np.uint64))
    before = _side_hash(rolling, at - _SIDE, at + GRAM, begin <= at - _SIDE)
    after = _side_hash(rolling, at, at + PASSAGE - _SIDE, end >= at - _SIDE)
    origin = starts[text]
    return grams[at], phrase, text, at - origin, begin - origin, end - origin, before, after


def _side_hash(rolling: tx.RollingHash, begin: np.ndarray, end: np.ndarray, reached: np.ndarray) -> np.ndarray:
    found = np.zeros(len(begin), np.int64)
    found[reached] = (rolling.of(begin[reached], end[reached]) >> np.uint64(33)).astype(np.int64) | 1
    return found


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` values in a row, from minima up to and from block borders."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, rows = tx.encoded(batch.column(1).to_pylist()), batch.column(0).to_numpy(zero_copy_only=False)
        for part in tx.blocks(data):
            gram, phrase, text, *places = _phrases(data[part])
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(gram)), pa.array(_signed(phrase)), pa.array(rows[part][text]),
                 *(pa.array(x.astype(np.int32)) for x in places)],
                ["gram", "phrase", "row", "at", "first", "last", "before", "after"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares neighbours of one sorted partition, one stretch after the other.

    ``open`` is false for a repeated phrase, whose windows are all repeats.
    It is true for a phrase whose text has to be compared with others: with
    those that have one side of the gram in common, or, at the ends of a
    stretch, with all that have the gram.
    """
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= _COMPARED_ROWS:
            yield from _compared_stretch(pa.Table.from_batches(waiting))
            waiting, rows = [], 0
    if rows:
        yield from _compared_stretch(pa.Table.from_batches(waiting))


def _compared_stretch(table: pa.Table) -> Iterator[pa.RecordBatch]:
    gram, phrase, row, at, first, last, *sides = (c.to_numpy() for c in table.columns)
    n = len(gram)
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new_phrase = new_gram | np.concatenate([[True], phrase[1:] != phrase[:-1]])
    of_phrase = np.cumsum(new_phrase) - 1
    of_gram = np.cumsum(new_gram) - 1
    repeated = np.bincount(of_phrase)[of_phrase] > 1
    mixed = new_phrase & (np.bincount(of_gram[new_phrase])[of_gram] > 1)
    related = (of_gram == 0) | (of_gram == of_gram[-1])
    for side in sides:
        known = np.flatnonzero(mixed & (side != 0))
        _, kind, counts = np.unique(of_gram[known] << 32 | side[known], return_inverse=True, return_counts=True)
        related[known[counts[kind] > 1]] = True
    for chosen, is_open in ((repeated, False), (related & new_phrase, True)):
        picked = np.flatnonzero(chosen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[picked]) for x in (gram, row, at, first, last)] + [pa.array(np.full(len(picked), is_open))],
            ["gram", "row", "at", "first", "last", "open"])


def _sorted_suffixes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which suffixes share their first ``PASSAGE`` bytes with another one.

    ``words[i]`` are the eight bytes from place i on. Each round sorts the
    suffixes that are still equal by group and the next eight bytes.
    """
    active, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for offset in range(0, PASSAGE, 8):
        value = words[starts[active] + offset]
        order = np.lexsort((value, group))
        active, group, value = active[order], group[order], value[order]
        opens = np.ones(len(active), bool)
        opens[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        group = np.cumsum(opens) - 1
        tied = np.bincount(group)[group] > 1 if len(group) else opens
        active, group = active[tied], group[tied]
    found = np.zeros(len(starts), bool)
    found[active] = True
    return found


def _runs(row: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merges neighbouring window starts of a text into first and last."""
    if not len(row):
        return row, window, window
    opens = np.ones(len(row), bool)
    opens[1:] = (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)
    first = np.flatnonzero(opens)
    last = np.concatenate([first[1:], [len(row)]]) - 1
    return row[first], window[first], window[last]


def _border_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of the phrases of one partition, gram by gram in runs of bounded size."""
    held: list[tuple] = []
    size = 0
    for batch in batches:
        for item in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if held and size > 1 << 20 and item[0] != held[-1][0]:
                yield _sort_phrases(held)
                held, size = [], 0
            held.append(item)
            size += len(item[3])
    if held:
        yield _sort_phrases(held)


def _sort_phrases(held: list[tuple]) -> pa.RecordBatch:
    _, rows, firsts, bodies = zip(*held, strict=True)
    data = np.frombuffer(b"".join(bodies) + bytes(8), np.uint8)
    lengths = np.fromiter(map(len, bodies), np.int64, len(bodies))
    counts = lengths - PASSAGE + 1
    words = np.zeros(len(data) - 8, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | data[i:i + len(words)]
    owner = np.repeat(np.arange(len(bodies)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    found = _sorted_suffixes(words, (np.cumsum(lengths) - lengths)[owner] + inner)
    row, first, last = _runs(np.array(rows, np.int64)[owner[found]], (np.array(firsts, np.int64)[owner] + inner)[found])
    return pa.RecordBatch.from_arrays([pa.array(row), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))],
                                      ["row", "first", "last"])


def _counted_up(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The owner of each item, for owners with that many items, and the item's number within it."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _bundle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of what the windows of each bundle have in common (``same``) and of all they cover (``whole``).

    A bundle holds the windows of a phrase that start ``BUNDLE * bundle``
    bytes before its gram, or up to ``BUNDLE - 1`` more. Equal windows start
    equally far before their gram, so they lie in alike bundles. ``lead`` is
    the last of these starts; ``whole`` is null where the phrase lacks some.
    """
    for batch in batches:
        data = batch.column("body").to_pylist()
        row, at, first = (batch.column(c).to_numpy() for c in ("row", "at", "first"))
        for part in tx.blocks(data):
            joined, starts = tx.joined(data[part])
            before = at[part] - first[part]  # how far before the gram the first window starts
            nearest = (before - (np.diff(starts) - 1 - PASSAGE)) // BUNDLE
            owner, inner = _counted_up(before // BUNDLE - nearest + 1)
            bundle = nearest[owner] + inner
            begin = starts[owner] + before[owner] - BUNDLE * bundle
            rolling = tx.RollingHash(joined)
            full = (begin - BUNDLE + 1 >= starts[owner]) & (begin + PASSAGE < starts[owner + 1])
            common, covered = (tx.mix(rolling.of(*ends) + bundle.astype(np.uint64)) for ends in (
                (begin, begin + PASSAGE - BUNDLE + 1), (np.where(full, begin - BUNDLE + 1, 0), np.where(full, begin + PASSAGE, 0))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(common)), pa.array(_signed(covered), mask=~full), pa.array(row[part][owner]), pa.array(first[part][owner]),
                 pa.array(bundle.astype(np.int32)), pa.array((at[part][owner] - BUNDLE * bundle).astype(np.int32))],
                ["same", "whole", "row", "first", "bundle", "lead"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window of the phrases' bundles, with its text's fingerprint and its start there."""
    for batch in batches:
        data = batch.column("body").to_pylist()
        row, at, first = (batch.column(c).to_numpy() for c in ("row", "at", "first"))
        bundles = batch.column("bundles").to_pylist()
        for part in tx.blocks(data):
            joined, starts = tx.joined(data[part])
            owner, inner = _counted_up(np.diff(starts) - PASSAGE)
            wanted = np.zeros((len(starts) - 1, _WINDOWS // BUNDLE + 1), bool)
            for i, found in enumerate(bundles[part]):
                wanted[i, found] = True
            chosen = wanted[owner, (at[part][owner] - first[part][owner] - inner) // BUNDLE]
            owner, inner = owner[chosen], inner[chosen]
            begin = starts[owner] + inner
            yield pa.RecordBatch.from_arrays(
                [pa.array(_signed(tx.RollingHash(joined).of(begin, begin + PASSAGE))), pa.array(row[part][owner]),
                 pa.array((first[part][owner] + inner).astype(np.int32))], ["same", "row", "first"])


def _cut(text: bytes, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    """What is left of a text without the bytes of its repeated windows, the bytes removed and the runs.

    Each span holds the first window start in its upper and the last one in
    its lower 32 bits.
    """
    kept, at, runs = [], 0, 0
    for span in sorted(spans) if spans is not None else ():
        first, end = span >> 32, (span & 0xFFFFFFFF) + PASSAGE
        if first > at or not runs:
            kept.append(text[at:first])
            runs += 1
        at = max(at, end)
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text) - len(left), runs


def _fingerprint(text: str) -> Column:
    """Tells distinct texts apart, so that rows need no number that a retry could change."""
    return F.xxhash64(text, F.reverse(text))


def repeated_windows(docs: DataFrame, text: str = "text") -> DataFrame:
    """Starts of repeated windows: ``row`` (the text's fingerprint), ``first`` and ``last``, both included."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("body")).filter(F.octet_length("body") >= PASSAGE).withColumn("row", _fingerprint("body"))
    phrases = texts.select("row", "body").mapInArrow(_phrase_rows, _PHRASE_FIELDS)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = tx.written(
        phrases.repartitionByRange(parts, "gram", "phrase", "row", "at").sortWithinPartitions("gram", "phrase")
        .mapInArrow(_compared, "gram long, row long, at int, first int, last int, open boolean"))
    known = compared.filter("not open").select("row", "first", "last")
    opened = compared.filter("open")
    crowded = tx.cut_lineage(opened.groupBy("gram").count().filter(F.col("count") > CROWD).select("gram"))
    crowds = tx.broadcast_if_small(crowded)
    opened_bodies = tx.written(_phrase_bodies(texts, opened))  # stored, so that the texts move only once for them
    border = (opened_bodies.join(crowds, "gram", "left_anti").drop("at").repartitionByRange(parts, "gram")
              .sortWithinPartitions("gram").mapInArrow(_border_repeats, "row long, first int, last int"))
    known = known.unionByName(border)
    if crowded.isEmpty():
        return known
    bodies = opened_bodies.join(crowds, "gram", "left_semi").drop("gram")
    bundles = tx.written(bodies.mapInArrow(_bundle_rows, "same long, whole long, row long, first int, bundle int, lead int"))
    place = F.struct("row", "first")
    repeated = _several(bundles, "whole", F.min(place).alias("kept"))
    known = known.unionByName(bundles.join(repeated, "whole", "left_semi").select("row", (F.col("lead") - BUNDLE + 1).alias("first"), F.col("lead").alias("last")))
    # Bundles that are equal in part, as at the edge of a passage. One of each equal whole ones stays, as others may share its windows.
    alike = bundles.join(_several(bundles, "same"), "same", "left_semi").join(repeated, "whole", "left")
    alike = alike.filter(F.col("kept").isNull() | (F.col("kept") == place))
    alike = alike.groupBy("row", "first").agg(F.collect_set("bundle").alias("bundles"))
    windows = bodies.join(alike, ["row", "first"]).mapInArrow(_window_rows, "same long, row long, first int")
    windows = windows.join(_several(windows, "same"), "same", "left_semi")
    return known.unionByName(windows.select("row", "first", F.col("first").alias("last")))


def _several(rows: DataFrame, key: str, *more: Column) -> DataFrame:
    """The values of ``key`` that more than one row has."""
    counted = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"), *more)
    return tx.broadcast_if_small(tx.cut_lineage(counted.filter("n > 1").drop("n")))


def _phrase_bodies(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The bytes of phrases, cut from their texts."""
    wanted = phrases.groupBy("row").agg(F.collect_set(F.struct("gram", "at", "first", "last")).alias("phrases"))
    return (texts.dropDuplicates(["row"]).join(wanted, "row")
            .select("row", F.encode("body", "utf-8").alias("body"), F.explode("phrases").alias("p"))
            .select("p.gram", "row", "p.at", "p.first", F.substring("body", F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + PASSAGE).alias("body")))


def without_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``text_bytes`` (what is left of the text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A null text has no bytes. Texts under 200 bytes stay whole. Repeats are
    judged on the input: every copy of a passage goes, the first one too.
    Columns of ``docs`` may have any names; those named like a result are
    replaced by it.
    """
    span = F.shiftleft(F.col("first").cast("long"), 32) + F.col("last")
    spans = repeated_windows(docs, text).groupBy("row").agg(F.collect_set(span).alias("spans"))

    @pandas_udf("body binary, n_removed long, n_spans long")
    def left(bodies: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [_cut(b, s) for b, s in zip(tx.encoded(bodies.tolist()), found, strict=True)]
        return pd.DataFrame(rows, columns=["body", "n_removed", "n_spans"])

    kept = [c for c in docs.columns if c not in ("text_bytes", "n_bytes", "n_removed", "n_spans")]
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), _fingerprint(text).alias("row"))
    body = F.col("doc")[text]
    # Not taken as deterministic, it runs once per text even where a filter follows, and a task needs one Python worker.
    joined = whole.join(spans, "row", "left").withColumn("left", left.asNondeterministic()(body, "spans"))
    size = F.coalesce(F.octet_length(body), F.lit(0)).cast("long")
    return joined.select(*[F.col("doc")[c].alias(c) for c in kept], F.col("left.body").alias("text_bytes"), size.alias("n_bytes"),
                         "left.n_removed", "left.n_spans")
