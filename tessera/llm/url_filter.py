"""Allows or blocks web addresses by rules and by a logistic regression.

The regression sees hashed character n-grams of host and path and is
trained on a small table of labelled addresses. A rule that fits an address
overrides it. Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 14
BLOCK_FROM = 0.5


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` and ``path``; both are empty where the address is null or has no ``://``."""
    address = F.coalesce(F.col(url), F.lit(""))
    at = F.instr(address, "://")
    rest = F.when(at > 0, F.substr(address, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return pages.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def _grams() -> Column:
    """Character n-grams of host and path; both ends of the host are marked."""
    marked = F.concat(F.lit("<"), F.col("host"), F.lit(">"), F.col("path"))
    return F.flatten(F.array(*[
        F.when(F.length(marked) >= n,
               F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))),
                           lambda i, n=n: F.substr(marked, i, F.lit(n)))).otherwise(F.array().cast("array<string>"))
        for n in GRAM_SIZES]))


def train(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> PipelineModel:
    """Fits the regression to addresses labelled 1 (block) or 0."""
    rows = with_host_and_path(labelled, url).select(F.col(blocked).cast("double").alias("label"), _grams().alias("grams"))
    return Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=1e-4, maxIter=50),
    ]).fit(rows)


def fitting_rule(rules: list[Rule]) -> Column:
    """Struct of the longest rule that fits host and path and its verdict, or null."""
    def fits(rule: Rule) -> Column:
        host = F.concat(F.lit("."), F.col("host")).endswith("." + rule.host)
        return host & F.col("path").startswith(rule.path)

    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    return F.coalesce(*[
        F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in longest_first], F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge(pages: DataFrame, model: PipelineModel, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: host, path, the rule that decided (or null), the verdict and the model's score."""
    parts = with_host_and_path(pages.select(F.col(key), F.col(url)), url).withColumn("grams", _grams())
    scored = model.transform(parts).withColumn("score", vector_to_array("probability")[1])
    ruled = scored.withColumn("ruling", fitting_rule(rules))
    by_model = F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")
    return ruled.select(key, "host", "path", F.col("ruling.rule").alias("rule"),
                        F.coalesce("ruling.verdict", by_model).alias("verdict"), "score")
