"""Jobs over recorded services, day folders, buckets by customer, and recommendations."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest

from tessera.plans import customer_load, recommendations, sales_profiles
from tessera.plans.equipment_archive import SliceArchive, archive_by_year
from tessera.plans.layout import Lake


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"), "test")


def users(*ids: int) -> str:
    place = {1: ("1.0", "2"), 2: ("1.0", "2"), 3: ("5", "5"), 4: ("", "2"), 5: ("9", "9")}
    return json.dumps([{"id": i, "name": f"n{i}", "address": {"geo": dict(zip(("lat", "lng"), place[i]))}} for i in ids])


def test_each_key_is_asked_until_an_answer_is_usable(spark, lake):
    pages = [(1, "p1", 1, 503, ""), (2, "p1", 2, 200, users(1)[:-3]), (3, "p1", 3, 200, users(1, 2, 4)), (4, "p1", 4, 200, users(5)),
             (5, "p2", 1, 200, users(3, 5)), (6, "p3", 1, 500, "{}")]
    answers = [(9, "1.0", "2", 2, 200, '{"main": {"temp": 2.9e2, "humidity": 7.10}}'), (8, "1.0", "2", 1, 429, "{}"), (7, "1.0", "2", 3, 200, "{}"),
               (6, "5", "5", 1, 429, ""), (5, "5", "5", 2, 200, "[]"), (4, "7", "7", 1, 200, "{}")]
    def day(n):
        return datetime(2024, 1, n)
    payloads = spark.createDataFrame([(i, u, day(d), s, b) for i, u, d, s, b in pages],
                                     "payload_id long, request_url string, fetched_at timestamp, http_status int, body string")
    history = spark.createDataFrame([(i, a, b, day(d), s, t) for i, a, b, d, s, t in answers],
                                    "observation_id long, lat string, lng string, observed_at timestamp, http_status int, body string")
    out = customer_load.load_customers_with_weather(payloads.select("request_url"), customer_load.recorded_customer_api(payloads),
                                                    customer_load.recorded_weather_service(history), lake)
    got = {r.id: (r.humidity, r.Temperature and float(r.Temperature), r.weather_requests) for r in out.collect()}
    assert got == {1: ("7.10", 290.0, 2), 2: ("7.10", 290.0, 2), 3: (None, None, 2), 4: (None, None, 0), 5: (None, None, 0)}
    landed = spark.read.option("recursiveFileLookup", "true").parquet(lake.path("customer_load", "pages"))
    assert sorted((r.payload_id, r.error) for r in landed.collect()) == [
        (1, "status 503"), (2, "unreadable body"), (3, None), (5, None), (6, "status 500")]


SLICES = [(1, date(2021, 5, 1), 2.0, 2021), (1, date(2021, 5, 1), 2.0, 2021), (2, date(2021, 5, 1), None, 2022), (3, date(2022, 1, 1), None, 2022),
          (4, None, 1.0, 2021), (5, None, 1.5, 2022), (1, date(2021, 5, 1), 2.0, 2022)]


def test_archive_by_day(spark, tmp_path):
    slices = spark.createDataFrame([(i, d, h, datetime(y, 6, 1)) for i, d, h, y in SLICES],
                                   "slice_id long, eventDate date, duration_hours double, loaded_at timestamp")
    archive = SliceArchive(spark, str(tmp_path / "archive"))
    expected = {(date(2021, 5, 1), 2, 2.0, 2, 2022), (date(2022, 1, 1), 1, None, 1, 2022), (None, 2, 2.5, 2, 2022)}
    for _ in range(2):
        archive_by_year(slices, archive)
        assert set(map(tuple, archive.days().collect())) == expected
    window = archive.between(date(2021, 1, 1), date(2021, 12, 31))
    assert window.count() == 2
    assert {f.split("eventDate=")[1][:10] for f in [r[0] for r in window.select("_metadata.file_path").collect()]} == {"2021-05-01"}
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(eventDate" in plan


def test_lines_take_the_profile_of_their_day_and_stay_in_their_buckets(spark, lake):
    lines = spark.createDataFrame([(f"o{i}", 1, 2, "2", 1.5, d) for i, d in enumerate(["2024-01-01", "2024-01-05", "2024-01-09", "bad", None])] +
                                  [("x", 3, 2, "1", 1.0, "2024-01-01"), ("y", None, 2, "1", 1.0, "2024-01-01")],
                                  "order_id string, customer_id int, product_id int, quantity string, price double, order_date string")
    lines = lines.withColumn("price", lines.price.cast("decimal(13,4)"))
    versions = [(1, datetime(2024, 1, 3, 23), "first"), (1, datetime(2024, 1, 5, 1), "second"), (1, datetime(2024, 1, 5, 20), None), (2, datetime(2024, 1, 1), "z")]
    history = spark.createDataFrame([(i, t, n, f"{n}@x", None, k, 0) for k, (i, t, n) in enumerate(versions)],
                                    "id long, valid_from timestamp, name string, email string, city string, payload_id long, element_no int")
    stored = sales_profiles.store_lines_by_customer(lines, lake), sales_profiles.store_profiles_by_customer(history, lake)
    joined = sales_profiles.lines_with_profile(*stored)
    assert {r.order_id: r.name for r in joined.collect()} == {"o0": "first", "o1": None, "o2": None, "o3": "first", "o4": "first"}
    settings = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in settings:
        spark.conf.set(name, "-1")
    try:
        plan = sales_profiles.lines_with_profile(*stored)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_recommendations_beat_popularity_on_held_out_purchases(spark):
    """Made-up customers of three tastes, with half of the products of each taste bought; one purchase each is held out."""
    random = np.random.default_rng(4)
    bought, held_out = [], {}
    for customer in range(240):
        own = 20 * (customer % 3) + random.choice(20, 10, replace=False)
        held_out[customer] = int(own[0])
        bought += [(customer, int(p), 1.0) for p in own[1:]]
    bought += [(999, p, 1.0) for p in range(60)]
    table = spark.createDataFrame(bought, "customer_id int, product_id int, times float")
    rows = recommendations.recommend_products(table, recommendations.fit_tastes(table, tastes=6)).collect()
    known = {(c, p) for c, p, _ in bought}
    assert not any((r.customer_id, r.product_id) in known for r in rows)
    assert set(Counter(r.customer_id for r in rows).values()) == {10} and {r.customer_id for r in rows} == set(held_out)
    popular = [p for p, _ in Counter(p for _, p, _ in bought).most_common()]
    by_popularity = sum(p in [q for q in popular if (c, q) not in known][:10] for c, p in held_out.items())
    assert sum(held_out[r.customer_id] == r.product_id for r in rows) > 2 * by_popularity


def test_no_purchases(spark):
    assert recommendations.purchases(spark.createDataFrame([(None, 1)], "customer_id int, product_id int")).count() == 0


def test_customers_are_not_given_far_longer_lists_than_they_need(spark):
    bought = spark.createDataFrame([(n, p, 1.0) for n in (1, 3, 9, 20) for p in range(n)], "customer_id int, product_id int, times float")
    asked = {}

    class Model:
        def recommendForUserSubset(self, group, length):
            asked.update({r.customer_id: length for r in group.collect()})
            return spark.createDataFrame([], "customer_id int, recommendations array<struct<product_id: int, rating: float>>")

    recommendations.recommend_products(bought, Model(), best=10).collect()
    assert sorted(asked) == [1, 3, 9, 20] and all(n + 10 <= length <= 2 * n + 10 for n, length in asked.items())
