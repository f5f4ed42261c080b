"""Reshaping and ranking steps: pivot, dense rank, top-k with ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, keys: list[str], pivot_col: str, value_col: str,
              values: list[str]) -> DataFrame:
    """Long to wide: one column per listed pivot value holding the sum of its cells.

    The values are given up front, so Spark needs no extra job to discover
    them and a value absent from the data still yields a (NULL) column.
    Duplicate cells add up; a cell with no non-NULL input is NULL.
    """
    return df.groupBy(*keys).pivot(pivot_col, values).agg(F.sum(value_col))


def dense_rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Gap-free rank within each key group (ties share a rank)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.dense_rank().over(w))


def top_k_with_ties(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    name: str = "rank", dense: bool = True) -> DataFrame:
    """Rows whose rank within their group is at most k; every tie at the cut survives.

    Spark plans the rank filter as a per-group limit before the shuffle
    (``WindowGroupLimit``), so each group sends at most its top rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(w)).where(F.col(name) <= k)


def global_top_k_with_ties(df: DataFrame, score: Column, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked by ``score`` (highest first, NULL scores excluded) with rank <= k.

    rank = 1 + the number of rows with a strictly greater score, so ties share
    a rank and all ties at the cut are kept. No single task sees all rows:
    the k best rows are found with a distributed take-ordered, their distinct
    scores (at most k) are ranked, and every row scoring at least the k-th
    score is joined to that small table.
    """
    scored = df.withColumn("_score", score).where(F.col("_score").isNotNull())
    top = scored.orderBy(F.col("_score").desc()).limit(k).select("_score")
    counts = top.groupBy("_score").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col("_score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        "_score",
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(name),
    )
    cut = top.agg(F.min("_score").alias("_cut"))
    kept = scored.join(F.broadcast(cut), F.col("_score") >= F.col("_cut")).drop("_cut")
    return kept.join(F.broadcast(ranks), "_score").where(F.col(name) <= k).drop("_score")
