"""Edge cases of the sales, customer, weather, population and snapshot steps on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal


from tessera.plans import customers as cust
from tessera.plans import equipment as E
from tessera.plans import population as P
from tessera.plans import sales as S
from tessera.plans import sales_reports as R
from tessera.plans import weather as wx

TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def _dataset(spark, rows):
    cols = ("order_id string, customer_id int, product_id int, quantity string, price decimal(13,4), "
            "order_date string, name string, Temperature decimal(10,4)")
    return spark.createDataFrame(rows, cols)


def test_top_products_keep_ties(spark):
    ds = _dataset(spark, [("o1", 1, 10, "5", Decimal("1"), "2023-01-01", "a", None),
                          ("o2", 1, 11, "5", Decimal("1"), "2023-01-01", "a", None),
                          ("o3", 1, 12, "3", Decimal("1"), "2023-01-01", "a", None),
                          ("o4", 2, 10, "n/a", Decimal("1"), "2023-01-01", "b", None)])
    top = sorted(tuple(r) for r in R.top_products_per_customer(R.quantity_per_customer_product(ds)).collect())
    assert top == [(1, 10, 5.0), (1, 11, 5.0), (2, 10, None)]


def test_temperature_threshold_is_strict(spark):
    ds = _dataset(spark, [("o1", 1, 1, "1", Decimal("10"), "2023-02-01", "a", Decimal("265")),
                          ("o2", 1, 1, "1", Decimal("20"), "2023-02-01", "a", Decimal("265.0001")),
                          ("o3", 1, 1, "1", Decimal("40"), "2023-02-01", "a", None)])
    got = [tuple(r) for r in R.quarterly_sales_above_temperature(ds).collect()]
    assert got == [(1, 2023, 20.0)]


def test_unreadable_dates_form_their_own_group(spark):
    ds = _dataset(spark, [("o1", 1, 1, "2", Decimal("2.5"), "15/01/2023", "a", None),
                          ("o2", 1, 1, "3", Decimal("2.5"), "2023-1-5", "a", None)])
    got = sorted((r.Month is None, r.Total_Sale_per_month) for r in R.total_sales_by_month(ds).collect())
    assert got == [(False, 7.5), (True, 5.0)]


def test_join_drops_null_and_unknown_keys_and_doubles_duplicated_dimension_keys(spark):
    lines = spark.createDataFrame([("o1", None, 1, "1", Decimal("1"), "2023-01-01"),
                                   ("o2", 7, 1, "1", Decimal("1"), "2023-01-01"),
                                   ("o3", 1, 1, "2", Decimal("1.5"), "2023-01-01")],
                                  "order_id string, customer_id int, product_id int, quantity string, "
                                  "price decimal(13,4), order_date string")
    enriched = spark.createDataFrame(
        [(1, "a", None, None, None, None, None, None, None, None, None),
         (1, "a2", None, None, None, None, None, None, None, None, None)],
        "id bigint, name string, username string, email string, city string, lat string, lng string, "
        "humidity string, Temperature decimal(10,4), Pressure string, Wind_speed string")
    out = S.sales_dataset(lines, enriched).collect()
    assert sorted((r.order_id, r.name, r.sale_amount) for r in out) == [("o3", "a", 3.0), ("o3", "a2", 3.0)]


def test_user_without_address_keeps_its_row(spark):
    # Made-up payload: one user without address, one with geo, one element without id, a cut-off page.
    body = json.dumps([{"id": 1, "name": "A", "username": "a", "email": "a@x"},
                       {"id": 2, "name": "B", "address": {"city": "C", "geo": {"lat": "1.5", "lng": "-2"}}},
                       {"name": "no id"}])
    payloads = spark.createDataFrame([(1, "u", TS, 200, body), (2, "u", TS, 200, body[:-5]),
                                      (3, "u", TS, 503, "")],
                                     "payload_id long, request_url string, fetched_at timestamp, "
                                     "http_status int, body string")
    elements = cust.user_elements(payloads).collect()
    assert [(r.element_no, r.id, r.city) for r in elements] == [(0, 1, None), (1, 2, "C"), (2, None, None)]
    dim = {r.id: r for r in cust.customer_dimension(payloads).collect()}
    assert set(dim) == {1, 2} and dim[1].lat is None and dim[2].lng == "-2"


def test_shared_coordinates_one_lookup_and_failed_responses(spark):
    customers = spark.createDataFrame([(1, "1.5", "2"), (2, "1.5", "2"), (3, None, "2"), (4, "9", "9"), (5, "", "")],
                                      "id long, lat string, lng string")
    ok = json.dumps({"main": {"temp": 265.12345, "pressure": 1000, "humidity": 5}, "wind": {"speed": 4.1}})
    # Made-up responses: an old good one, a newer cut-off one (ignored) and an error for another point.
    responses = spark.createDataFrame(
        [(1, "1.5", "2", TS, 200, ok), (2, "1.5", "2", TS + dt.timedelta(hours=1), 200, ok[:10]),
         (3, "9", "9", TS, 500, "")],
        "request_id long, lat string, lng string, requested_at timestamp, http_status int, body string")
    obs = wx.weather_observations(responses)
    assert obs.count() == 1
    enriched = {r.id: r for r in wx.enrich_customers(customers, obs).collect()}
    assert enriched[1].Temperature == enriched[2].Temperature == Decimal("265.1235")
    assert enriched[1].Pressure == "1000" and enriched[1].Wind_speed == "4.1"
    assert enriched[3].Temperature is None and enriched[4].Temperature is None and enriched[5].humidity is None
    reasons = {r.id: r.reason for r in wx.customers_without_weather(wx.enrich_customers(customers, obs), obs).collect()}
    assert reasons == {3: "no_coordinate", 4: "no_observation", 5: "no_coordinate"}
    urls = wx.request_urls(customers, "https://w.invalid/x").collect()
    assert sorted((r.lat, r.customers) for r in urls) == [("1.5", 2), ("9", 1)]


def test_only_two_letter_codes_are_pivoted(spark):
    raw = spark.createDataFrame([("PC_Y0_14,AT", "1.0"), ("PC_Y0_14,AGG24", "2.0"), ("PC_Y0_14", "3.0")],
                                "indic_geo string, y2019 string")
    assert [r.country_code for r in P.pivot_by_code(P.population_cells(raw)).collect()] == ["AT"]


def test_snapshot_keeps_both_bounds_only(spark):
    days = [dt.date(2021, 9, 30), dt.date(2021, 10, 1), dt.date(2023, 12, 31), dt.date(2024, 1, 1), None]
    rows = [(i, 1, d, TS, TS, "RUNNING", 1.0, "S", TS) for i, d in enumerate(days)]
    df = spark.createDataFrame(rows, "slice_id long, equipment_id long, eventDate date, slice_start timestamp, "
                                     "slice_end timestamp, state string, duration_hours double, site string, "
                                     "loaded_at timestamp")
    snap = E.snapshot_date_range(df, "eventDate", "2021-10-01", "2023-12-31", "equipment.bounds_test")
    assert sorted(r.eventDate for r in snap.collect()) == [dt.date(2021, 10, 1), dt.date(2023, 12, 31)]


def test_overlaps_touching_spans_do_not_count(spark):
    def t(hours):
        return TS + dt.timedelta(hours=hours)

    rows = [(1, 1, t(0), t(2)), (2, 1, t(2), t(3)), (3, 1, t(1), t(2.5)), (4, 2, t(0), t(30)), (5, 2, t(29), t(31)),
            (3, 1, t(1), t(2.5))]
    df = spark.createDataFrame([(i, e, None, s, x, "RUNNING", None, "S", TS) for i, e, s, x in rows],
                               "slice_id long, equipment_id long, eventDate date, slice_start timestamp, "
                               "slice_end timestamp, state string, duration_hours double, site string, "
                               "loaded_at timestamp")
    got = {r.equipment_id: (r.overlapping_pairs, round(r.overlap_hours, 6)) for r in E.slice_overlaps(df).collect()}
    assert got == {1: (2, 1.5), 2: (1, 1.0)}


def test_email_conflicts_ignore_case_and_spaces_only(spark):
    # Made-up customers: three ids share one address written differently, one email is unique.
    customers = spark.createDataFrame([(3, " Ann@X.org"), (1, "ann@x.org "), (2, "ANN@X.ORG"), (4, "bob@x.org"),
                                       (5, None), (1, "ann@x.org ")], "id long, email string")
    got = [tuple(r) for r in cust.email_conflicts(customers).collect()]
    assert got == [("ann@x.org", 3, [1, 2, 3])]


def test_lookup_codes_compare_exactly(spark):
    lookup = spark.createDataFrame([("Haø", "HA"), ("Haø (former)", "HA"), ("Kazusathi", "ka"), ("Other", "KA"),
                                    ("Thimokubel", "TH "), ("Thi", "TH"), ("None", None), ("None2", None)],
                                   "country string, country_code_2_digit string")
    got = [tuple(r) for r in P.duplicate_lookup_codes(lookup).collect()]
    assert got == [("HA", 2, ["Haø", "Haø (former)"])]


def test_refresh_schedule_marks_missing_and_stale(spark):
    customers = spark.createDataFrame([(1, "1", "1"), (2, "1", "1"), (3, "2", "2"), (4, "3", "3"), (5, None, "3")],
                                      "id long, lat string, lng string")
    obs = spark.createDataFrame([("1", "1", TS - dt.timedelta(days=31)), ("2", "2", TS - dt.timedelta(days=29))],
                                "lat string, lng string, observed_at timestamp")
    got = sorted(tuple(r) for r in wx.refresh_schedule(customers, obs, TS, 30).collect())
    assert got == [("1", "1", "stale", TS - dt.timedelta(days=31), 2), ("3", "3", "missing", None, 1)]
