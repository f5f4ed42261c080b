"""Text that is easily read wrong, with the expected values written out."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_order_date, quantity_times_price
from tessera.plans import admissions, weather
from tessera.plans import sales as S
from tessera.streaming.jobs import ingest_order_lines


def one(spark, value, kind: str, column):
    return spark.createDataFrame([(value,)], f"v {kind}").select(column).first()[0]


def test_weather_numbers_stay_as_written(spark):
    body = '{"name": "4.10: \\"5.0\\", 6", "main": {"pressure": 1013.0, "humidity": 4.10, "temp": 2.9e2}, "wind": {"speed": -0.50}}'
    row = spark.createDataFrame([(1, "1", "2", datetime(2024, 1, 1), 200, body)],
                                "request_id long, lat string, lng string, requested_at timestamp, http_status int, body string")
    found = weather.weather_observations(row).first()
    assert (found.Pressure, found.humidity, found.Wind_speed, float(found.Temperature)) == ("1013.0", "4.10", "-0.50", 290.0)


def test_a_line_break_may_follow_a_date(spark):
    assert one(spark, "2023-04-05 10:00\nmore", "string", parse_order_date("v")) == date(2023, 4, 5)


def test_quantities_are_not_rounded_before_the_product(spark):
    price = F.lit("2.5000").cast("decimal(13,4)")
    assert one(spark, " 0.000000000004 ", "string", quantity_times_price("v", price)) == 1e-11
    assert one(spark, "3.5", "string", quantity_times_price("v", price)) == 8.75
    assert one(spark, "n/a", "string", quantity_times_price("v", price)) is None


def test_latest_values_of_an_unnamed_country(spark):
    current = spark.createDataFrame([(None, "beds", date(2024, 1, 1), 1.0), (None, "beds", date(2024, 1, 2), 2.0), (None, "beds", date(2024, 1, 2), 3.0)],
                                    "country string, indicator string, date date, value double")
    assert [tuple(r) for r in admissions.latest_per_country(current).collect()] == [(None, "beds", date(2024, 1, 2), 5.0, 2)]


def test_population_with_a_trailing_line_break_is_not_a_number(spark):
    countries = spark.createDataFrame([("A", "10\n"), ("B", "10")], "country string, population string")
    daily = spark.createDataFrame([(c, "beds", date(2024, 1, 1), 1.0) for c in "AB"], "country string, indicator string, date date, total double")
    assert {r.country: r.population for r in admissions.per_million(daily, countries).collect()} == {"A": None, "B": 10}


def test_lines_landed_within_one_millisecond_are_two_deliveries(spark, tmp_path):
    landed = datetime(2024, 1, 1, 12, 0, 0, 100, tzinfo=timezone.utc)
    rows = [("o", "1", "2", "3", "4", "2024-01-01", "f", t) for t in (landed, landed, landed + timedelta(microseconds=1))]
    source = str(tmp_path / "lines.parquet")
    pd.DataFrame(rows, columns=S.RAW_COLUMNS).astype({"landed_at": "datetime64[us, UTC]"}).to_parquet(source)
    assert ingest_order_lines(spark, source, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).count() == 2
