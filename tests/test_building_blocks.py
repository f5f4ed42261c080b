"""Generic building blocks: payload parsers, array unpacking, distinct-key lookups, SQL over frames."""

from __future__ import annotations

import pandas as pd

from tessera.functions import unpack_array
from tessera.operators.lookup import lookup_by_key
from tessera.operators.reshape import dense_rank_within, global_top_k_with_ties, pivot_sum
from tessera.operators.tables import sql_over_views
from tessera.sources import parse_csv_payloads, parse_json_payloads
from pyspark.sql import functions as F


def test_parse_csv_payloads(spark):
    # Made-up bodies: two extracts with headers, CRLF endings and a final newline.
    df = spark.createDataFrame([(1, "a,b\r\n1,2\r\n\r\n3,\"x,y\"\r\n"), (2, "a,b\n5,6")], "id long, body string")
    rows = parse_csv_payloads(df, "body", ["a", "b"], keep=["id"]).collect()
    assert [(r.id, r.line_no, r.a, r.b) for r in rows] == [(1, 2, "1", "2"), (1, 4, "3", "x,y"), (2, 2, "5", "6")]


def test_parse_json_payloads(spark):
    # Made-up bodies: a valid array, a cut-off array, an object and an empty array.
    df = spark.createDataFrame([(1, '[{"id": 1}, {"id": 2}]'), (2, '[{"id": 3}'), (3, '{"id": 4}'), (4, "[]")],
                               "p long, body string")
    rows = parse_json_payloads(df, "body", "id long", keep=["p"]).collect()
    assert [(r.p, r.element_no, r.value.id) for r in rows] == [(1, 0, 1), (1, 1, 2)]


def test_unpack_array(spark):
    df = spark.createDataFrame([(["1013", "265.5", "40"],), (["1"],)], "a array<string>")
    rows = unpack_array(df, "a", ["pressure", "temp", "humidity", "wind"]).collect()
    assert (rows[0].pressure, rows[0].temp, rows[0].wind) == ("1013", "265.5", None)
    assert rows[1].temp is None


def test_lookup_called_once_per_distinct_key(spark):
    df = spark.createDataFrame([("1", "2"), ("1", "2"), ("3", None), ("5", "6")], "lat string, lng string")

    def fake_service(keys: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"calls": [1] * len(keys), "temp": [float(a) * 10 for a in keys["lat"]]})

    out = lookup_by_key(df, ["lat", "lng"], fake_service, "calls int, temp double").collect()
    got = sorted((r.lat, r.lng, r.calls, r.temp) for r in out)
    assert got == [("1", "2", 1, 10.0), ("1", "2", 1, 10.0), ("3", None, None, None), ("5", "6", 1, 50.0)]


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string")
    got = sql_over_views(spark, "SELECT v FROM {a} WHERE k = 2", a=a).collect()
    assert [r.v for r in got] == ["y"]


def test_pivot_sum_and_ranks(spark):
    df = spark.createDataFrame([("AT", "Y0_14", 1.5), ("AT", "Y0_14", 2.0), ("BE", "Y15_24", 3.0)],
                               "code string, grp string, v double")
    rows = {r.code: r for r in pivot_sum(df, ["code"], "grp", "v", ["Y0_14", "Y15_24", "Y80_MAX"]).collect()}
    assert rows["AT"].Y0_14 == 3.5 and rows["AT"].Y15_24 is None and rows["BE"].Y80_MAX is None
    r = dense_rank_within(spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 3.0)], "c int, q double"), ["c"],
                          [F.col("q").desc()])
    assert sorted(x["rank"] for x in r.collect()) == [1, 1, 2]


def test_global_top_k_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([9, 8, 8, 7, 7, 7, 1, None])], "id int, s int")
    got = sorted((r.id, r.rank) for r in global_top_k_with_ties(df, F.col("s"), 4).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 4), (4, 4), (5, 4)]
