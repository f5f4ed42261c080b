"""Typed reading of text: edge cases, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions import (build_request_url, calendar_parts, parse_flagged_decimal, parse_iso_date,
                               parse_order_date, split_part_at, strip_pattern, text_to_decimal, text_to_int,
                               text_to_number, utc_date)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old)


def _one(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_ids(session):
    got = _one(session, [" 7 ", "abc", "3.7", "12.0", "12.", "", None, "99999999999", " 1"], text_to_int)
    assert got == [7, None, None, 12, 12, None, None, None, 1]


def test_prices_round_half_up(session):
    got = _one(session, ["12.34005", " 12.34", "$12.34", "abc", "", None, "1e3"], lambda c: text_to_decimal(c, 13, 4))
    assert got == [Decimal("12.3401"), Decimal("12.3400"), None, None, None, None, None]
    assert _one(session, ["1.005"], lambda c: text_to_decimal(c, 4, 2)) == [Decimal("1.01")]


def test_quantities(session):
    got = _one(session, ["3", " 3.5", "n/a", "", None], text_to_number)
    assert [None if g is None else float(g) for g in got] == [3.0, 3.5, None, None, None]


def test_flagged_cells(session):
    got = _one(session, ["15.6 ", "15.6 p", "15.6 bp", ": ", "15.6 P", "100.0", "", "99.99 e"], parse_flagged_decimal)
    assert got == [Decimal("15.60")] * 3 + [None] * 4 + [Decimal("99.99")]


def test_order_dates(session):
    got = _one(session, ["2023-1-5", "2023-01-05 10:00:00", "2023-01-05T10:00", "15/01/2023", "2023-02-30", "",
                         None, "2023-01-05x"], parse_order_date)
    d = dt.date(2023, 1, 5)
    assert got == [d, d, d, None, None, None, None, None]


def test_iso_dates(session):
    assert _one(session, ["2022-03-14", "14/03/2022", "2022-3-14", ""], parse_iso_date) == [
        dt.date(2022, 3, 14), None, None, None]


def test_keys_and_patterns(session):
    assert _one(session, ["PC_Y0_14,AT", "PC_Y0_14", "a,b,c"], lambda c: split_part_at(c, ",", 1)) == ["AT", None, "b"]
    assert _one(session, ["PC_Y0_14,PC_X"], lambda c: strip_pattern(c, "PC_")) == ["Y0_14,X"]


def test_utc_date_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP'2024-01-01 02:00:00 UTC' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 11, 30),), (None,)], "d date")
    rows = calendar_parts(df, "d").collect()
    assert (rows[0].Month, rows[0].Quarter, rows[0].Year) == (11, 4, 2023)
    assert (rows[1].Month, rows[1].Quarter, rows[1].Year) == (None, None, None)


def test_request_url(spark):
    df = spark.createDataFrame([("-9.1180", "105 E"), (None, "1")], "lat string, lng string")
    urls = [r[0] for r in df.select(build_request_url("https://w.invalid/x", {"lat": "lat", "lon": "lng"})).collect()]
    assert urls == ["https://w.invalid/x?lat=-9.1180&lon=105+E", None]
