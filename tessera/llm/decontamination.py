"""Finds benchmark passages in training texts and drops contaminated documents.

Texts are split into normalised words. Every run of ``WINDOW`` benchmark
words is looked up among the documents' word windows by a hash join, for
which the benchmark's windows are broadcast while they are small. All of it
are DataFrame expressions, so the texts never leave the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window, functions as F

WINDOW = 13
#: Benchmark windows up to this many characters in total are broadcast; more are joined by a shuffle.
BROADCAST_CHARS = 64_000_000
#: A document is contaminated when at least this share of its words is in benchmark windows.
CONTAMINATED_SHARE = 0.05

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column | str) -> Column:
    """Runs of ASCII letters and digits and of all other non-ASCII characters; A-Z in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, _NO_WORD), "")


def _any_case(text: Column | str) -> Column:
    """The text in lower case, with one form of the letter whose lower case depends on what follows."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _starts(size: Column) -> Column:
    """Where the runs of ``size`` words begin; size 0 stands for the text itself and begins once."""
    last = F.size("words") - size
    return (F.when(size == 0, F.array(F.lit(0))).when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0))))
            .otherwise(F.array().cast("array<int>")))


def _run(words: Column | str) -> Column:
    return F.slice(words, F.col("start") + 1, F.col("size"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct word windows of the benchmark with the ids of their items.

    An item with fewer words than a window, but not none, is one window.
    ``print`` is the hash under which documents look a window up; it ignores
    the case of all letters.
    """
    words = benchmark.select(F.col(item).cast("string").alias("item"), normalised_words(text).alias("words"))
    sized = words.withColumn("size", F.least(F.lit(WINDOW), F.size("words"))).filter("size > 0")
    found = sized.withColumn("start", F.explode(_starts(F.col("size"))))
    return (found.select("item", "size", F.concat_ws(" ", _run("words")).alias("gram"))
            .groupBy("gram", "size").agg(F.sort_array(F.collect_set("item")).alias("items"))
            .withColumn("window", F.xxhash64(F.split(_any_case("gram"), " "))))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of ``docs``: words, words inside benchmark windows, the items found and the verdict.

    ``text_print`` is a hash of the row's text, which tells rows with equal keys apart. Null and empty texts have no words and aren't contaminated. Rows that
    repeat are all judged. A benchmark too large to broadcast at once is
    looked up in parts, with one scan of the documents for each.
    """
    windows = benchmark_windows(benchmark)
    sizes = windows.groupBy("size").agg(F.sum(F.length("gram") + 60).alias("chars")).collect()
    parts = 1 + sum(r.chars for r in sizes) // BROADCAST_CHARS
    lengths = [r["size"] for r in sizes]
    found = [_found(docs, windows.filter(F.pmod("window", F.lit(parts)) == part), lengths if part else [0, *lengths], key, text)
             for part in range(parts)]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    by_text = Window.partitionBy(key, "print").orderBy("start", "end")
    before = F.coalesce(F.max("end").over(by_text.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", before))
    judged = (rows.withColumn("fresh", fresh).groupBy(key, "print")
              .agg(F.max("n_words").cast("long").alias("n_words"), F.sum("fresh").cast("long").alias("n_hit"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
                   F.count_if(F.col("end") == 0).cast("int").alias("copies"))
              .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return judged.select(key, F.col("print").alias("text_print"), "n_words", "n_hit", "items", (
        (F.col("n_hit") > 0) & (F.col("n_hit") >= CONTAMINATED_SHARE * F.col("n_words"))).alias("contaminated"))


def _found(docs: DataFrame, windows: DataFrame, sizes: list[int], key: str, text: str) -> DataFrame:
    """A row for each text (size 0) and for each of its windows that the benchmark has.

    Texts are looked up in lower case, which Spark does fast, and each hit
    is then verified in the exact normal form. Both have the same words at
    the same places.
    """
    words = docs.select(F.col(key), F.col(text), F.xxhash64(text).alias("print"), F.array_remove(
        F.split(_any_case(F.coalesce(text, F.lit(""))), _NO_WORD), "").alias("words"))
    placed = (words.withColumn("size", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
              .withColumn("start", F.explode(_starts(F.col("size"))))
              .withColumn("window", F.when(F.col("size") > 0, F.xxhash64(_run("words")))))
    ascii_only = F.octet_length(text) == F.length(text)
    exact = F.when(ascii_only, F.concat_ws(" ", _run("words"))).otherwise(F.concat_ws(" ", _run(normalised_words(text))))
    looked_up = placed.join(F.broadcast(windows.select("window", "gram", "items")), "window", "left")
    return (looked_up.filter((F.col("size") == 0) | (F.col("gram").isNotNull() & (F.col("gram") == exact)))
            .select(key, "print", "start", (F.col("start") + F.col("size")).alias("end"), "items",
                    F.size("words").alias("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts aren't contaminated, with all their columns.

    Rows that share a key, or have none, are kept or dropped each by its own text.
    """
    judged = contamination(docs, benchmark, key, text).filter("contaminated")
    bad = judged.select(F.col(key).alias("_contaminated_key"), F.col("text_print").alias("_contaminated_print")).distinct()
    same = (F.xxhash64(docs[text]) == bad["_contaminated_print"]) & docs[key].eqNullSafe(bad["_contaminated_key"])
    return docs.join(bad, same, "left_anti")
