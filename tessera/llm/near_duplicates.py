"""Near-duplicate texts by weighted MinHash over word shingles.

A text is the multiset of its runs of five words. Its signature comes from
a BagMinHash: every shingle owns Poisson processes, one for each dyadic
range of weights, and each of their points falls into one register of the
signature. A register keeps its earliest point that lies below the
shingle's weight, so two texts agree in a register with a probability of
their weighted Jaccard similarity. Points are made in order of time, and
only up to the time when every register is filled.

Texts that agree in a band of registers become candidates. Within a bucket
each text is compared with one hub, the text that meets most others over
all bands, so no bucket expands into all its pairs. Buckets with a text
unlike its hub are divided again, by the rarest shingles of their texts.
Where texts of different groups still share such a shingle, more and more
of them serve as hubs, until every pair is in one group or ruled out.
Candidates are verified by the exact overlap of the multisets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tessera.llm import text as tx
from tessera.llm.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 16
ROWS = 4
FIRST_SLAB = 0.125
SIGNED_AT_ONCE = 256  # a text needs hundreds of points, however short it is

_STEPS = tx.mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(words: tx.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words and the text of each; a shorter text is one shingle."""
    n, sizes = len(words.hashes), np.diff(words.first)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    hashes = sum(padded[i:i + n] * _STEPS[i] for i in range(SHINGLE_WORDS)) if n else words.hashes
    left = words.first[words.text + 1] - np.arange(n)
    whole = left >= SHINGLE_WORDS
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    if len(short):
        at = words.first[short]
        hashes[at] = [np.sum(words.hashes[a:a + s] * _STEPS[:s]) for a, s in zip(at, sizes[short], strict=True)]
        whole[at] = True
    return tx.mix(hashes[whole]), words.text[whole]


def _counted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: a key of text and shingle in order, the shingle, its text and its count."""
    keys = tx.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys, at, counts = np.unique(keys, return_index=True, return_counts=True)
    return keys, hashes[at], text[at], counts


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(words: tx.Words, n_texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures: for each text and register the time of the earliest point (inf: no words)."""
    _, element, text, weight = _counted(*shingles(words))
    found = np.full((n_texts, registers), np.inf)
    total = np.bincount(text, weights=weight, minlength=n_texts)
    horizon = registers * (np.log(registers) + 4) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        chosen = open_texts[text]
        _first_points(element[chosen], text[chosen], weight[chosen], horizon, found)
        open_texts &= (found > horizon[:, None]).any(axis=1)
        found[open_texts] = np.inf
        horizon = np.where(open_texts, 2 * horizon, horizon)
    return found


def _first_points(element: np.ndarray, text: np.ndarray, weight: np.ndarray, horizon: np.ndarray, found: np.ndarray) -> None:
    """Adds the points before the horizon of all processes, one for each weight range [0, 1), [1, 2), [2, 4) and so on.

    Time runs in slabs that double in length. A hash of shingle, range and
    slab gives the number of points in it, and further hashes their places.
    """
    registers = found.shape[1]
    flat, low, width, level = found.reshape(-1), 0, 1, 1
    while len(element):
        source, at, most, begin, length, slab = element, text, weight, 0.0, FIRST_SLAB, 1
        while len(source):
            state = tx.mix(source + tx.mix(np.full(1, 64 * level + slab, np.uint64)))
            counts = np.searchsorted(_poisson_steps(width * length), _uniform(state))
            owner = np.repeat(np.arange(len(source)), counts)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
            points = tx.mix(state[owner] ^ (place.astype(np.uint64) * np.uint64(0xA0761D6478BD642F)))
            time, other = begin + length * _uniform(points), tx.mix(points)
            valid = time <= horizon[at[owner]]
            if level > 1:
                valid &= low + np.floor(_uniform(tx.mix(other)) * width) < most[owner]
            register = (other[valid] % np.uint64(registers)).astype(np.int64)
            np.minimum.at(flat, at[owner[valid]] * registers + register, time[valid])
            begin += length
            length, slab = begin, slab + 1
            later = horizon[at] > begin
            source, at, most = source[later], at[later], most[later]
        low, width, level = low + width, max(1, low + width), level + 1
        more = weight > low
        element, text, weight = element[more], text[more], weight[more]


@cache
def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative probabilities of a Poisson distribution, up to where they reach 1."""
    k = np.arange(1, int(mean + 12 * mean**0.5 + 40))
    terms = np.concatenate([[0.0], np.cumsum(np.log(mean) - np.log(k))]) - mean
    return np.cumsum(np.exp(terms))


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint of the words and the hash of every band, per text; null where there are no words."""
    step = tx.mix(np.arange(7, 7 + ROWS, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for rows, (data,) in tx.text_parts(batch, "text", most_rows=SIGNED_AT_ONCE):
            words = tx.hashed_words(data, fold_case=True)
            n = len(data)
            times = signatures(words, n).view(np.uint64).reshape(n, BANDS, ROWS)
            hashed = tx.mix((times * step).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
            place = np.arange(len(words.hashes)) - words.first[words.text] + 1
            mixed = tx.mix(words.hashes ^ tx.mix(place.astype(np.uint64)))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
            some = np.diff(words.first) > 0
            prints = np.where(some, (sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64), 0)
            bands = [row if has else None for row, has in zip(hashed.view(np.int64), some, strict=True)]
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], pa.array(prints), pa.array(bands, pa.list_(pa.int64()))],
                                             ["key", "row_print", "words_print", "bands"])


def multiset_similarities(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each text on the left and the one beside it."""
    one, two = (_counted(*shingles(tx.hashed_words(x, fold_case=True))) for x in (left, right))
    _, i, j = np.intersect1d(one[0], two[0], assume_unique=True, return_indices=True)
    both = np.bincount(one[2][i], weights=np.minimum(one[3][i], two[3][j]), minlength=len(left))
    size = sum(np.bincount(x[2], weights=x[3], minlength=len(left)) for x in (one, two))
    return both / np.maximum(size - both, 1)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: its key, a fingerprint of the row's text and its group.

    ``words_group`` is equal for rows whose texts are linked by similar
    texts; ``group_id`` is the least key in the group. Texts with the same
    words are similar. A text without words is alone with others like it
    under ``words_group`` 0 and keeps its own key as group.
    """
    grouped = _word_groups(docs, key, text, similarity)
    least = grouped.groupBy("words_group").agg(F.min("key").alias("group_id"))
    alone = F.when(F.col("words_print") == 0, F.col("key")).otherwise(F.col("group_id"))
    return (grouped.join(least, "words_group")
            .select(F.col("key").alias(key), "row_print", "words_group", alone.alias("group_id")))


def _word_groups(docs: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """``key``, ``row_print``, ``words_print`` and ``words_group`` of every row."""
    schema = docs.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    marked = tx.cut_lineage(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("row_print"), F.col(text).alias("text"))
                            .mapInArrow(_bands, f"key {schema}, row_print long, words_print long, bands array<long>"))
    distinct = marked.filter("bands is not null").groupBy("words_print").agg(F.first("bands").alias("bands"))
    buckets = tx.cut_lineage(_shared(distinct.select("words_print", F.explode("bands").alias("band"))))
    bodies = _bodies(buckets.select("words_print").distinct(), docs, marked, key, text)
    links, unlike = _linked(buckets, bodies, similarity)
    missed = tx.cut_lineage(buckets.join(tx.cut_lineage(unlike.select("band").distinct()), "band", "left_semi").select("words_print").distinct())
    rare = tx.cut_lineage(_shared(_rare_shingles(bodies.join(tx.broadcast_if_small(missed), "words_print", "left_semi"), similarity)))
    more, unlike = _linked(rare, bodies, similarity)
    unsettled = rare.join(tx.cut_lineage(unlike.select("band").distinct()), "band", "left_semi")
    groups = _settled(links.unionByName(more), unsettled, bodies, similarity)
    joined = marked.drop("bands").join(groups, "words_print", "left")
    return joined.withColumn("words_group", F.coalesce("words_group", "words_print"))


def _shared(buckets: DataFrame) -> DataFrame:
    """The rows of buckets with two texts or more."""
    several = buckets.groupBy("band").count().filter("count > 1").select("band")
    return buckets.join(several, "band", "left_semi")


def _linked(buckets: DataFrame, bodies: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Compares the texts of each bucket with its hub; returns the similar pairs and the other ones with their bucket."""
    sizes = buckets.groupBy("band").count()
    company = buckets.join(sizes, "band").groupBy("words_print").agg(F.sum("count").alias("company"))
    hubs = (buckets.join(company, "words_print").groupBy("band")
            .agg(F.max(F.struct("company", "words_print"))["words_print"].alias("hub")))
    members = tx.cut_lineage(buckets.join(hubs, "band").filter("words_print != hub"))
    alike = tx.cut_lineage(_similar(tx.cut_lineage(members.select("words_print", "hub").distinct()), bodies, similarity))
    return alike, members.join(alike, ["words_print", "hub"], "left_anti")


def _settled(links: DataFrame, buckets: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """``words_print`` and ``words_group`` of linked texts, after all pairs in the buckets are in one group or ruled out.

    Every text has a level, each held by a sixteenth as many texts as the
    one below. From the highest level on, its texts are compared with those
    of other groups in their buckets and then leave. So a large group comes
    together by few comparisons, and what is left to compare stays small.
    """
    groups = connected_components(links, "words_print", "hub").toDF("words_print", "words_group")
    level = 16 - F.length(F.hex(F.xxhash64("words_print")))
    left = _of_several_groups(buckets.join(groups, "words_print", "left").select(
        "band", "words_print", "place", "size", level.alias("level"), F.coalesce("words_group", "words_print").alias("group")))
    links = groups.toDF("words_print", "hub")
    merged = False
    while (top := left.agg(F.max("level")).first()[0]) is not None:
        hubs = tx.cut_lineage(left.filter(F.col("level") == top).select(
            "band", *(F.col(c).alias(f"hub_{c}") for c in ("words_print", "place", "size", "group"))))
        # The first shingle that two texts share bounds their overlap by what follows it.
        overlap = 1 + F.least(F.col("size") - F.col("place"), F.col("hub_size") - F.col("hub_place"))
        can_reach = overlap * (1 + similarity) >= similarity * (F.col("size") + F.col("hub_size")) - 1e-6
        once = (F.col("level") < top) | (F.col("words_print") < F.col("hub_words_print"))
        pairs = (left.join(tx.broadcast_if_small(hubs), "band").filter((F.col("group") != F.col("hub_group")) & once & can_reach)
                 .select("words_print", F.col("hub_words_print").alias("hub"), "group", "hub_group").distinct())
        alike = tx.cut_lineage(_similar(tx.cut_lineage(pairs), bodies, similarity))
        left = left.filter(F.col("level") < top)
        if not alike.isEmpty():
            links, merged = links.unionByName(alike.select("words_print", "hub")), True
            joint = connected_components(alike, "group", "hub_group").toDF("group", "joint")
            left = left.join(joint, "group", "left").withColumn("group", F.coalesce("joint", "group")).drop("joint")
        left = _of_several_groups(left)
    return connected_components(links, "words_print", "hub").toDF("words_print", "words_group") if merged else groups


def _of_several_groups(buckets: DataFrame) -> DataFrame:
    """The rows of buckets whose texts aren't all in one group."""
    buckets = tx.cut_lineage(buckets)
    mixed = buckets.groupBy("band").agg(F.min("group").alias("a"), F.max("group").alias("b")).filter("a != b").select("band")
    return tx.cut_lineage(buckets.join(tx.broadcast_if_small(tx.cut_lineage(mixed)), "band", "left_semi"))


def _rare_shingles(bodies: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of each text, as many as two similar texts can't all differ in.

    Texts of a large group that aren't alike differ just in their rare
    shingles, so these buckets stay small where bands don't.
    """
    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (data,) in tx.text_parts(batch, "body"):
                _, shingle, text, count = _counted(*shingles(tx.hashed_words(data, fold_case=True)))
                order = np.argsort(text, kind="stable")
                shingle, text, count = shingle[order], text[order], count[order]
                copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                band = tx.mix(np.repeat(shingle, count) + copy.astype(np.uint64)).view(np.int64)
                owner = np.repeat(text, count)
                size = np.bincount(owner, minlength=len(data))
                yield pa.RecordBatch.from_arrays([pa.array(rows.column("words_print").to_numpy()[owner]), pa.array(band), pa.array(size[owner])],
                                                 ["words_print", "band", "size"])

    all_of_them = tx.written(bodies.mapInArrow(elements, "words_print long, band long, size long"))
    # Shingles of one text only are its rarest. They share no bucket, so counting them is enough.
    common = all_of_them.join(all_of_them.groupBy("band").count().filter("count > 1"), "band")
    by_text = Window.partitionBy("words_print")
    alone = F.col("size") - F.count("*").over(by_text)
    ranked = common.withColumn("place", alone + F.row_number().over(by_text.orderBy("count", "band")))
    return ranked.filter(F.col("place") <= F.col("size") - F.ceil(similarity * F.col("size") - 1e-9) + 1).select("words_print", "band", "place", "size")


def _bodies(wanted: DataFrame, docs: DataFrame, marked: DataFrame, key: str, text: str) -> DataFrame:
    """The text of each candidate, stored once for all comparisons.

    The row that gives the text is chosen by numbers alone, so texts aren't
    moved to drop copies, except where rows are equal in key and text.
    """
    rows = marked.join(wanted, "words_print", "left_semi").groupBy("words_print", "row_print", "key").count()
    rows = tx.cut_lineage(rows.groupBy("words_print").agg(F.min(F.struct("row_print", "key", "count")).alias("row"))
                          .select("words_print", "row.*"))
    texts = docs.select(F.xxhash64(text).alias("row_print"), F.col(key).alias("_key"), F.col(text).alias("body"))

    def found(chosen: DataFrame) -> DataFrame:
        same = (texts["row_print"] == chosen["row_print"]) & texts["_key"].eqNullSafe(chosen["key"])
        return texts.join(tx.broadcast_if_small(chosen), same).select("words_print", "body")

    repeated = found(rows.filter("count > 1")).dropDuplicates(["words_print"])
    return tx.written(found(rows.filter("count = 1")).unionByName(repeated))


def _similar(pairs: DataFrame, bodies: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    names = pairs.columns

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, (body, hub_body) in tx.text_parts(batch, "body", "hub_body"):
                yield rows.select(names).filter(pa.array(multiset_similarities(body, hub_body) >= similarity))

    left = bodies.join(tx.broadcast_if_small(pairs), "words_print")
    hubs = bodies.join(tx.broadcast_if_small(tx.cut_lineage(pairs.select(F.col("hub").alias("words_print")).distinct())),
                       "words_print", "left_semi").toDF("hub", "hub_body")
    return left.join(_broadcast_if_short(hubs, "hub_body"), "hub").select(*names, "body", "hub_body").mapInArrow(alike, pairs.schema)


def _broadcast_if_short(texts: DataFrame, column: str, most_bytes: int = 1 << 25) -> DataFrame:
    """Marks texts for broadcasting while they are short together, so that the texts they meet needn't move for each pair."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return F.broadcast(texts) if size <= most_bytes else texts


def keep_one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """Drops near-duplicates: of each group the row with the least key stays, with all its columns.

    Texts without words are all kept, as they have nothing to compare.
    """
    rows = _word_groups(docs, key, text, similarity).filter("words_group != 0").groupBy("words_group", "key", "row_print").count()
    kept = rows.groupBy("words_group").agg(F.min(F.struct("key", "row_print", "count")).alias("kept"))
    chosen = tx.cut_lineage(kept.select(F.col("kept.key").alias("_kept_key"), F.col("kept.row_print").alias("_kept_print"), "kept.count"))
    wordless = ~F.coalesce(F.col(text), F.lit("")).rlike(r"[^ \t\n\r\x0B\f]")
    marked = docs.withColumn("_print", F.xxhash64(text))
    same = (F.col("_print") == F.col("_kept_print")) & F.col(key).eqNullSafe(F.col("_kept_key"))

    def found(some: DataFrame) -> DataFrame:
        return marked.filter(~wordless).join(tx.broadcast_if_small(some), same, "left_semi")

    # Only rows equal in key and text have copies to drop; the other texts needn't move for that.
    repeated = found(chosen.filter("count > 1").drop("count")).dropDuplicates(["_print", key])
    return found(chosen.filter("count = 1").drop("count")).unionByName(repeated).drop("_print").unionByName(docs.filter(wordless))
