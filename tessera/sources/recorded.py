"""Services answered from recorded responses, for backfills, audits and trial runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asked_until_usable(requests: DataFrame, log: DataFrame, key: list[str], order: list[str], usable: Column) -> DataFrame:
    """What each request gets from a service that answers from ``log``: the responses up to the first usable one.

    The k-th request for a key gets the key's k-th response in ``order``. A
    key is asked again until an answer is usable or its responses run out,
    so keys without any get none. All columns of the log come back, with
    ``error`` where a response isn't usable. The first usable response of
    each key is found by one aggregation, however often the key was asked.
    """
    answers = log.join(requests.select(*key).distinct(), key, "left_semi").withColumn("usable", F.coalesce(usable, F.lit(False)))
    first = answers.groupBy(*[F.col(k).alias(f"asked_{k}") for k in key]).agg(
        F.min(F.when(F.col("usable"), F.struct(*order))).alias("last_asked"))
    same = reduce(Column.__and__, [F.col(k) == F.col(f"asked_{k}") for k in key])
    received = answers.join(first, same).where(F.col("last_asked").isNull() | (F.struct(*order) <= F.col("last_asked")))
    error = F.when(~F.col("usable"), F.when(F.col("http_status") == 200, "unreadable body").otherwise(
        F.concat(F.lit("status "), F.col("http_status").cast("string"))))
    return received.select(*log.columns, error.alias("error"))
