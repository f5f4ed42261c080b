"""Attaching values from a Python lookup, called once per distinct key.

For data that only a Python function can produce (a client library, a
model, a remote service), calling it inside a row-at-a-time UDF repeats the
call for every row that shares a key and runs it inside the larger query.
``lookup_by_key`` calls it once per distinct key instead, in Arrow batches
on the executors, and joins the answers back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def lookup_by_key(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: StructType | str) -> DataFrame:
    """Adds the columns of ``schema`` to every row of ``df`` from ``fn`` over its distinct keys.

    ``fn`` receives a pandas DataFrame of distinct key rows and returns one
    row per input row with the ``schema`` columns (in input order). Rows
    whose key is NULL, or whose lookup returns NULLs, keep their row with
    NULL values (a left join). Store the looked-up table first when the
    function is expensive or not repeatable: Spark may run a task again.
    """
    value_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    distinct = df.select(*keys).where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)).distinct()
    out_schema = StructType(list(distinct.schema.fields) + list(value_schema.fields))
    names = [f.name for f in value_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = fn(pdf[keys].reset_index(drop=True))
            yield pd.concat([pdf[keys].reset_index(drop=True), values[names].reset_index(drop=True)], axis=1)

    found = distinct.mapInPandas(run, out_schema)
    cond = [df[k].eqNullSafe(found[k]) for k in keys]
    joined = df.join(found, cond, "left")
    return joined.select(*[df[c] for c in df.columns], *[found[n] for n in names])
