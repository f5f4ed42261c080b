"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_lines_raw", "user_payloads", "weather_payloads", "weather_history", "population_raw", "country_lookup",
          "admission_extracts", "equipment_slices"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("", None)
    return ("s", str(v))


def _key(row):
    return tuple((k, "" if x is None else repr(x)) for k, x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n" and a[1] is not None and b[1] is not None:
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9, ordered: bool = False) -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        same = len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
        assert same, f"row {i} differs:\n spark     {a}\n reference {b}"


def compare_with_sql(df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    spark_rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    duck_rows = con.execute(sql).fetchall()
    assert_same_rows(spark_rows, duck_rows, rel=rel, ordered=ordered)
