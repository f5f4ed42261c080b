"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.llm.text import cut_lineage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (``node``, ``component``) for each linked node; a component is named by its least node.

    Nodes are re-linked to the least node they see, by turns among their
    larger and their smaller neighbours, until every component is a star.
    Each round only takes minima per node, so a node with very many links
    is neither collected nor expanded.
    """
    edges = _ordered(links.select(F.col(left).alias("a"), F.col(right).alias("b")))
    edges = cut_lineage(edges)
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b")
        edges = cut_lineage(_ordered(small))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("a"), "b")
    return edges.union(roots).distinct().toDF("node", "component")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return (edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
