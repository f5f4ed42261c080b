"""Distinct counts, quantiles, frequent items and reproducible sampling.

All of them combine partial results before the shuffle, so a group holding
a large share of the rows doesn't become one task full of raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_counts(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Per group: the number of distinct non-NULL values (``distinct``), and the row count (``lines``)."""
    pairs = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("lines"))
    return pairs.groupBy(*groups).agg(F.count(value).alias("distinct"), F.sum("lines").alias("lines"))


def quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Count and quantiles of ``value`` per group: of the values that occur, the one nearest in rank.

    Rows are first counted per value, so the ordered pass sees each distinct
    value once. Tied values span a range of ranks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_count"))
    group = Window.partitionBy(*groups)
    ranked = counts.withColumns({"_upto": F.sum("_count").over(group.orderBy(value)), "_n": F.sum("_count").over(group)})

    def nearest(p: float) -> Column:
        rank = F.lit(p) * F.col("_n")
        away = F.greatest(F.col("_upto") - F.col("_count") + 1 - rank, rank - F.col("_upto"), F.lit(0.0))
        return F.min_by(value, F.struct(away, F.col(value)))

    return ranked.groupBy(*groups).agg(F.max("_n").alias("n"), *[nearest(p).alias(n) for p, n in zip(probs, names, strict=True)])


def frequent_items(df: DataFrame, item: str, min_share: float) -> DataFrame:
    """Items (NULL included) holding at least ``min_share`` of all rows, with counts and shares.

    Counts are combined per partition before the shuffle, so only one
    partial count per item and partition moves, whatever the skew.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("est_lines"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    j = counts.join(F.broadcast(total), how="inner")
    return (j.where(F.col("est_lines") >= F.col("_n") * F.lit(min_share))
            .select(item, "est_lines", (F.col("est_lines") / F.col("_n")).alias("share")))


#: Copies of a row are numbered in two steps of at most this many, so that no list of numbers grows long.
COPIES_PER_STEP = 4096


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keeps each row independently with probability ``fraction``; same seed, same rows.

    Identical rows are counted and numbered, and a hash of content, number
    and seed decides on each. The decision never depends on partitioning or
    file order, so a rebuilt table samples the same rows.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    last = F.col("_copies") - 1
    steps = grouped.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / COPIES_PER_STEP))))
    left = last - F.col("_step") * COPIES_PER_STEP
    numbered = steps.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.least(left, F.lit(COPIES_PER_STEP - 1)))))
    drawn = F.xxhash64(F.lit(seed), "_step", "_copy", *df.columns).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    return numbered.where(drawn < fraction).select(*df.columns)
