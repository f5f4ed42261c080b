"""Admissions jobs against a brute-force Python reading of the same extracts."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from collections import defaultdict

import pandas as pd
import pytest

from tessera.plans import admissions as A
from tessera.plans import admissions_jobs as J
from tests.compare import assert_same_rows

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _lines(body):
    for i, raw in enumerate(body.split("\n"), start=1):
        yield i, raw[:-1] if raw.endswith("\r") else raw


def _fields(line):
    row = next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True))
    return row


def _date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _value(text):
    return float(text) if text is not None and DEC.match(text) else None


def brute_force_lines(extracts: pd.DataFrame):
    out = []
    for ex in extracts.itertuples():
        for no, line in _lines(ex.body):
            if no == 1 or line == "":
                continue
            f = _fields(line)
            vals = [(f[i] if i < len(f) and f[i] != "" else None) for i in range(7)]
            out.append((ex.extract_id, ex.fetched_at, no, line, len(f), vals))
    return out


@pytest.fixture(scope="module")
def extracts(sf001):
    return pd.read_parquet(os.path.join(sf001, "admission_extracts.parquet"))


@pytest.fixture(scope="module")
def lines(extracts):
    return brute_force_lines(extracts)


def test_csv_parse(spark, sf001, lines):
    expected = [(e, n, *v) for e, _, n, _, _, v in lines]
    assert_same_rows([tuple(r) for r in J.admissions_csv_parse(spark, sf001).collect()], expected)


def test_positional_rows(spark, sf001, extracts):
    expected = []
    for ex in extracts.itertuples():
        for no, line in _lines(ex.body):
            if line == "":
                continue
            f = _fields(line)
            expected.append((ex.extract_id, no, *[(f[i] if i < len(f) and f[i] != "" else None) for i in range(7)]))
    assert_same_rows([tuple(r) for r in J.admissions_positional_rows(spark, sf001).collect()], expected)


def test_ingest_and_rejects(spark, sf001, lines):
    typed = [(v[0], v[1], _date(v[2]), v[3], _value(v[4]), v[5], v[6]) for *_, v in lines]
    assert_same_rows([tuple(r) for r in J.hospital_admissions_ingest(spark, sf001).collect()], typed)
    rejects = []
    for e, _, n, line, count, v in lines:
        bad_date = v[2] is not None and _date(v[2]) is None
        bad_value = v[4] is not None and _value(v[4]) is None
        if count != 7 or bad_date or bad_value:
            rejects.append((e, n, line, bad_date, bad_value))
    assert_same_rows([tuple(r) for r in J.admissions_rejected_rows(spark, sf001).collect()], rejects)


def _current(sf001, lines):
    lookup = pd.read_parquet(os.path.join(sf001, "country_lookup.parquet"))
    names = {}
    for name in sorted(lookup.country.dropna()):
        names.setdefault(name.lower(), name)
    best = {}
    for e, fetched, n, _, _, v in lines:
        d = _date(v[2])
        if d is None:
            continue
        country = v[0].strip(" ") if v[0] is not None else None
        if country is not None:
            country = names.get(country.lower(), country)
        key = (country, v[1], d, v[5])
        order = (fetched, e, n)
        if key not in best or order > best[key][0]:
            best[key] = (order, (v[3], _value(v[4]), v[6], fetched))
    return {k: val for k, (_, val) in best.items()}


def test_incremental_upsert_matches_latest_revision(spark, sf001, lines):
    current = _current(sf001, lines)
    expected = [(*k, *v) for k, v in current.items()]
    got = J.admissions_incremental_upsert(spark, sf001)
    assert_same_rows([tuple(r) for r in got.collect()], expected)
    again = J.admissions_incremental_upsert(spark, sf001)
    assert_same_rows([tuple(r) for r in again.collect()], expected)


def test_merging_in_batches_and_any_order_gives_same_table(spark, sf001, scratch):
    extracts = spark.read.parquet(os.path.join(sf001, "admission_extracts.parquet"))
    countries = spark.read.parquet(os.path.join(sf001, "country_lookup.parquet"))
    ids = sorted(r[0] for r in extracts.select("extract_id").collect())
    store = J.admissions_store(spark, os.path.join(scratch, "admissions-batches"))
    rows = A.canonical_countries(A.typed_lines(extracts).where("date is not null"), countries)
    rows = rows.select(*A.KEY, "year_week", "value", "url", "fetched_at", "extract_id", "line_no")
    for part in (ids[len(ids) // 2:], ids[: len(ids) // 2], ids):
        store.merge(rows.where(rows.extract_id.isin(part)))
    got = store.current().select(*A.KEY, "year_week", "value", "url", "fetched_at")
    expected = A.current_values(extracts, countries)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.select(got.columns).collect()])


def test_daily_occupancy_and_derived(spark, sf001, lines):
    current = _current(sf001, lines)
    totals = defaultdict(lambda: [0.0, 0, 0])
    for (c, ind, d, src), (yw, val, url, f) in current.items():
        if ind in A.DAILY_INDICATORS:
            t = totals[(c, ind, d)]
            t[1] += 1
            if val is not None:
                t[0] += val
                t[2] += 1
    expected = [(*k, (v[0] if v[2] else None), v[1]) for k, v in totals.items()]
    daily = J.admissions_daily_occupancy_by_country(spark, sf001)
    assert_same_rows([tuple(r) for r in daily.collect()], expected)
    rolling = {(r[0], r[1], r[2]): r for r in J.admissions_rolling_7day(spark, sf001).collect()}
    for (c, ind, d), v in list(totals.items())[:200]:
        window = [totals[(c, ind, d - dt.timedelta(days=i))] for i in range(7)
                  if (c, ind, d - dt.timedelta(days=i)) in totals]
        vals = [w[0] for w in window if w[2]]
        r = rolling[(c, ind, d)]
        assert r["days"] == len(vals)
        if vals:
            assert abs(r["avg_7d"] - sum(vals) / len(vals)) < 1e-9


def test_reporting_gaps(spark, sf001, lines):
    current = _current(sf001, lines)
    series = defaultdict(set)
    for (c, ind, d, src) in current:
        if ind in A.DAILY_INDICATORS:
            series[(src, c, ind)].add(d)
    expected = []
    for (src, c, ind), days in series.items():
        d, last = min(days), max(days)
        while d < last:
            if d not in days:
                expected.append((src, c, ind, d))
            d += dt.timedelta(days=1)
    assert_same_rows([tuple(r) for r in J.admissions_reporting_gaps(spark, sf001).collect()], expected)


def test_quoted_fields_and_line_ends(spark):
    # A made-up extract: CRLF endings, a quoted name with a comma and doubled quotes,
    # a blank line, an unreadable value and date, a short line, and a final newline.
    body = ('country,indicator,date,year_week,value,source,url\r\n'
            '"Isles of Queny, The",Daily bed occupancy,2022-03-14,2022-W11,12,feed,u\r\n'
            '\r\n'
            '" QUOTED ""X""",Daily bed occupancy,14/03/2022,2022-W11,NA,feed,u\r\n'
            'Short,line\r\n')
    ex = spark.createDataFrame([(7, dt.datetime(2024, 1, 1), body)], "extract_id long, fetched_at timestamp, body string")
    rows = A.csv_rows(ex).collect()
    assert [r.line_no for r in rows] == [2, 4, 5]
    assert rows[0].country == "Isles of Queny, The" and rows[1].country == ' QUOTED "X"'
    assert rows[2].indicator == "line" and rows[2].date is None
    rej = {r.line_no: (r.bad_date, r.bad_value) for r in A.rejected(ex).collect()}
    assert rej == {4: (True, True), 5: (False, False)}


def test_feed_latency(spark, sf001, lines):
    first = {}
    for e, fetched, n, _, _, v in lines:
        d = _date(v[2])
        if d is None:
            continue
        key = (v[0], v[1], d, v[5])
        first[key] = min(first.get(key, fetched), fetched)
    per = defaultdict(list)
    for (c, ind, d, src), f in first.items():
        per[(src, ind)].append((f.date() - d).days)
    got = {(r.source, r.indicator): r for r in J.admissions_feed_latency(spark, sf001).collect()}
    assert set(got) == set(per)
    for k, days in per.items():
        r = got[k]
        days.sort()
        assert r["values"] == len(days) and r.max_days == max(days)
        assert abs(r.mean_days - sum(days) / len(days)) < 1e-9
        assert days[0] <= r.p50_days <= days[-1]
        below = sum(1 for x in days if x < r.p50_days)
        upto = sum(1 for x in days if x <= r.p50_days)
        assert below - 1 - 0.01 * len(days) <= 0.5 * len(days) <= upto + 1 + 0.01 * len(days)


def test_inferred_types(spark):
    from tessera.plans.admissions import infer_types

    # Made-up text rows: clean numbers and dates, one dirty date column, one empty column.
    rows = spark.createDataFrame([("1", "2022-01-03", "2.5", "14/03/2022", None, "10000000000"),
                                  ("2", "2022-01-04", "3", "2022-01-04", None, "5")],
                                 "a string, b string, c string, d string, e string, f string")
    typed = infer_types(rows, ["a", "b", "c", "d", "e", "f"])
    assert dict(typed.dtypes) == {"a": "int", "b": "date", "c": "double", "d": "string", "e": "string",
                                  "f": "bigint"}
    assert typed.first().c == 2.5
    got = dict(J.admissions_inferred_schema(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01").dtypes)
    assert got["extract_id"] == "bigint" and got["line_no"] == "int"


def test_occupancy_forecast_continues_each_series(spark, sf001):
    daily = J.admissions_daily_occupancy_by_country(spark, sf001)
    last = {(r.country, r.indicator): r.d for r in
            daily.where("total is not null").groupBy("country", "indicator").agg({"date": "max"})
            .withColumnRenamed("max(date)", "d").collect()}
    rows = J.admissions_forecast(spark, sf001).collect()
    per = defaultdict(list)
    for r in rows:
        per[(r.country, r.indicator)].append(r)
    assert set(per) == set(last)
    for key, fc in per.items():
        days = sorted(r.date for r in fc)
        assert days == [last[key] + dt.timedelta(days=i) for i in range(1, 15)]
        assert all(r.forecast >= 0 for r in fc)
