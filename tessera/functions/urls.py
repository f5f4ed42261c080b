"""Request URLs built from row values, entirely inside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_request_url(base: str, params: dict[str, Column | str]) -> Column:
    """``base?k1=v1&k2=v2`` with every value form-encoded (space as '+').

    Parameter order follows the dict. A NULL value makes the URL NULL, so a
    row without coordinates never turns into a request. Credentials are not
    a parameter on purpose: the fetch function adds them at call time, so
    they never reach a column, a file or a query plan.
    """
    parts = []
    for i, (name, value) in enumerate(params.items()):
        v = F.col(value) if isinstance(value, str) else value
        prefix = ("?" if i == 0 else "&") + name + "="
        parts += [F.lit(prefix), F.url_encode(v)]
    return F.concat(F.lit(base), *parts)
