"""Files landed by the jobs hold what was delivered, and the jobs load what the files hold."""

from __future__ import annotations

import csv
import io
import os
from datetime import date, datetime

import pytest

from tessera.plans import sales as S
from tessera.plans import sales_files
from tessera.plans.admissions_download import TABLE, load_downloads
from tessera.plans.layout import Lake

# Made up for the test: text that a careless CSV writer or reader would change.
HARD_TEXT = ['3,5', ' 2 ', 'say "3"', 'two\nlines', 'cr\r\nlf', 'back\\slash', '""', "#4", "-"]


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"), "test")


def raw_lines(spark, rows):
    return spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, quantity string, price string, "
                                       "order_date string, source_file string")


def test_sales_files_keep_every_character(spark, lake):
    rows = [(f"SO,{i}", "1", " 2", text, "1.5", "2024-01-02", "in/a b.csv" if i % 2 else "in/c=d.csv") for i, text in enumerate(HARD_TEXT)]
    folder = sales_files.land_sales_files(raw_lines(spark, rows), lake.path("files"))
    assert sorted(map(tuple, sales_files.read_sales_files(spark, folder).collect())) == sorted(rows)
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".csv")]
    assert len(files) == 2
    for path in files:
        with open(path, newline="") as f:
            assert next(csv.reader(f)) == S.LINE_COLUMNS


def test_sales_files_of_any_name_lie_in_few_folders(spark, lake):
    names = [None, "_a", ".b", "a b+c%2Fd", "é/*?", "=x.csv", *map(str, range(60))]
    rows = [("o", "1", "2", "3", "1", "2024-01-02", name) for name in names]
    folder = sales_files.land_sales_files(raw_lines(spark, rows), lake.path("files"))
    assert sorted(map(tuple, sales_files.read_sales_files(spark, folder).collect()), key=str) == sorted(rows, key=str)
    holding = [[f for f in files if f.endswith(".csv")] for _, _, files in os.walk(folder)]
    assert sum(map(len, holding)) == len(names)
    assert len([h for h in holding if h]) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


ROWS = [("a", " 1 ", "2", "3", "1.50", "2024-02-01 10:00", "x"), ("a", " 1 ", "2", "3", "1.50", "2024-02-01 10:00", "x"),
        ("b", "n/a", "P1", "2.5", "$3", "2024-1-5", "x"), ("c", None, "4", "", "2", "05/04/2023", "x"), ("d", "7", "7", "n/a", "abc", None, "y")]


def test_log_of_each_sales_file(spark, lake):
    folder = sales_files.land_sales_files(raw_lines(spark, ROWS), lake.path("files"))
    log = sales_files.load_sales_files(spark, folder, lake)
    assert sorted(map(tuple, log.collect())) == [("x", 4, 2, date(2024, 1, 5), date(2024, 2, 1), 9.0), ("y", 1, 1, None, None, None)]
    assert spark.table(S.LINES_TABLE).count() == len(ROWS)


def test_landed_files_are_read_once_for_table_and_log(spark, lake, monkeypatch):
    folder = sales_files.land_sales_files(raw_lines(spark, ROWS), lake.path("files"))
    publish = S.publish_clean_sales

    def publish_and_empty_files(lines, lake):
        publish(lines, lake)
        for at, _, names in os.walk(folder):
            for name in names:
                if name.endswith(".csv"):
                    open(os.path.join(at, name), "w").close()

    monkeypatch.setattr(S, "publish_clean_sales", publish_and_empty_files)
    log = sales_files.load_sales_files(spark, folder, lake)
    assert sorted((r.source_file, r.lines) for r in log.collect()) == [("x", 4), ("y", 1)]


def test_unfit_lines_are_set_aside_as_landed(spark, lake):
    folder = sales_files.land_sales_files(raw_lines(spark, ROWS), lake.path("files"))
    unfit = sales_files.set_aside_unfit_lines(spark, folder, lake)
    assert sorted(map(tuple, unfit.collect())) == [
        ("x", "b", "n/a", "P1", "2.5", "$3", "2024-1-5", ["customer_id", "product_id", "price"]),
        ("x", "c", None, "4", None, "2", "05/04/2023", ["order_date"]),
        ("y", "d", "7", "7", "n/a", "abc", None, ["quantity", "price"])]
    fit = spark.table(sales_files.TYPED_TABLE)
    assert [tuple(r) for r in fit.select("order_id", "customer_id", "quantity", "order_date").collect()] == [("a", 1, 3.0, date(2024, 2, 1))] * 2


HEADER = "country,indicator,date,year_week,value,source,url"
EXTRACTS = [
    (1, "u/1", datetime(2024, 1, 2), f'{HEADER}\r\n"Korea, South",beds,2024-01-01,2024-W01,5,s,u\r\nPeru,beds,14/03/2022,,NA,s,u\r\n'),
    (2, "u/2", datetime(2024, 1, 1), f'{HEADER}\n\nPeru,beds,2023-05-01,,1,s,u\nPeru,beds,2023-05-01,,1,s,u'),
    (3, "u/3", datetime(2024, 1, 3), f'{HEADER}\nPeru,beds,2023-05-01,,1,s,u\n"Korea, South",beds,2024-01-01,2024-W01,5,s,u\nPeru,é,2023-05-02,,2,s,u\n'),
    (4, "u/4", datetime(2024, 1, 4), HEADER)]


def test_downloads_are_landed_unchanged_and_logged(spark, lake):
    extracts = spark.createDataFrame(EXTRACTS, "extract_id long, source_url string, fetched_at timestamp, body string")
    log = load_downloads(extracts, lake)
    assert sorted(map(tuple, log.collect())) == [
        (1, "u/1", 2, 1, 2, date(2024, 1, 1), date(2024, 1, 1)), (2, "u/2", 2, 0, 1, date(2023, 5, 1), date(2023, 5, 1)),
        (3, "u/3", 3, 0, 1, date(2023, 5, 1), date(2024, 1, 1)), (4, "u/4", 0, 0, 0, None, None)]
    landed = {}
    for at, _, names in os.walk(lake.path("admissions", "downloads")):
        for name in names:
            with open(os.path.join(at, name), newline="") as f:
                landed[name] = f.read()
    assert landed == {f"extract_{i}.csv": body for i, _, _, body in EXTRACTS}
    lines = sum(len([r for r in csv.reader(io.StringIO(body)) if r]) - 1 for *_, body in EXTRACTS)
    assert spark.table(TABLE).count() == lines
