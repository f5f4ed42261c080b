"""Products a customer may want next, learned from who bought what.

Purchases are factored into a few hidden tastes per customer and product
(alternating least squares on implicit feedback), which costs time in
proportion to the purchases; no pairs of products or customers are listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Customers are asked for in groups whose purchases differ by at most this factor.
GROUP_FACTOR = 2


def purchases(lines: DataFrame) -> DataFrame:
    """How many lines each customer has of each product."""
    known = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    return known.groupBy("customer_id", "product_id").agg(F.count("*").cast("float").alias("times"))


def fit_tastes(bought: DataFrame, tastes: int = 16, seed: int = 7) -> ALSModel:
    """Factors of customers and products; more purchases of a product count as more certain, not as a higher rating."""
    als = ALS(rank=tastes, maxIter=10, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed, userCol="customer_id",
              itemCol="product_id", ratingCol="times", checkpointInterval=-1)
    return als.fit(bought)


def recommend_products(bought: DataFrame, model: ALSModel, best: int = 10) -> DataFrame:
    """The ``best`` products of highest score that each customer hasn't bought: ``rank``, ``product_id`` and ``score``.

    A customer of n products is given the best n + ``best`` of all, of which
    at most n are dropped as bought. Customers who have bought nearly
    everything get what is left.
    """
    sizes = bought.groupBy("customer_id").agg(F.count("*").alias("n"))
    most = sizes.agg(F.max("n")).first()[0] or 0
    lists, least, limit = [], 0, GROUP_FACTOR
    while least < most:
        group = sizes.where((F.col("n") > least) & (F.col("n") <= limit)).select("customer_id")
        lists.append(model.recommendForUserSubset(group, min(limit, most) + best))
        least, limit = limit, limit * GROUP_FACTOR
    if not lists:
        return bought.select("customer_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("score")).limit(0)
    listed = reduce(DataFrame.unionByName, lists).select("customer_id", F.inline("recommendations"))
    fresh = listed.join(bought, ["customer_id", "product_id"], "left_anti")
    order = Window.partitionBy("customer_id").orderBy(F.desc("rating"), "product_id")
    ranked = fresh.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("customer_id", "rank", "product_id", F.col("rating").cast("double").alias("score"))
