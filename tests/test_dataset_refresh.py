"""The fact table kept by builds equals one built afresh, and each build writes only what changed."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from tessera.plans import customers as cust
from tessera.plans import dataset_refresh
from tessera.plans import sales as S
from tessera.plans import weather as wx
from tessera.plans.dataset_refresh import Inputs, SalesFacts


def at(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def line(order: str, customer: str | None, day: int, quantity: str = "2") -> tuple:
    return order, customer, "7", quantity, "1.50", "2024-01-01", "f.csv", at(day)


def page(number: int, day: int, *users: tuple[int, str, str]) -> tuple:
    body = [{"id": i, "name": name, "address": {"city": "X", "geo": {"lat": lat, "lng": "0"}}} for i, name, lat in users]
    return number, "u", at(day), 200, json.dumps(body)


def weather(number: int, lat: str, day: int, humidity: str) -> tuple:
    return number, lat, "0", at(day), 200, f'{{"main": {{"temp": 280.5, "humidity": {humidity}}}}}'


LINES = [line("a", "1", 1), line("a", "1", 1), line("b", " 2", 1), line("c", "3", 2), line("none", None, 2), line("d", "1", 5), line("e", "9", 5)]
PAYLOADS = [page(1, 1, (1, "Ann", "5"), (2, "Bo", "6")), page(2, 4, (1, "Ann", "5"), (3, "Cy", "6")), page(3, 6, (3, "Cy B", "6"))]
RESPONSES = [weather(1, "5", 1, "4.10"), weather(2, "6", 1, "50"), weather(3, "6", 4, "50"), weather(4, "5", 7, "60")]


@pytest.fixture
def inputs(spark) -> Inputs:
    return Inputs(
        spark.createDataFrame(LINES, "order_id string, customer_id string, product_id string, quantity string, price string, "
                                     "order_date string, source_file string, landed_at timestamp"),
        spark.createDataFrame(PAYLOADS, "payload_id long, request_url string, fetched_at timestamp, http_status int, body string"),
        spark.createDataFrame(RESPONSES, "request_id long, lat string, lng string, requested_at timestamp, http_status int, body string"))


def afresh(inputs: Inputs) -> list:
    enriched = wx.enrich_customers(cust.customer_dimension(inputs.payloads), wx.weather_observations(inputs.responses))
    return sorted(map(str, map(tuple, S.sales_dataset(S.type_order_lines(inputs.lines), enriched).collect())))


def stored(facts: SalesFacts) -> tuple[list, dict]:
    rows = facts.current().collect()
    return sorted(str(tuple(r)[:-1]) for r in rows), {r.order_id: r.build_no for r in rows}


def micros(day: int) -> int:
    return int(at(day).timestamp() * 1_000_000)


def test_each_build_equals_a_fresh_one_and_tells_who_changed(spark, inputs, tmp_path):
    facts = SalesFacts(spark, str(tmp_path / "facts"))
    assert facts.current() is None
    expected = {1: {"a": 1, "b": 1}, 2: {"a": 1, "b": 1}, 4: {"a": 1, "b": 1, "c": 3}, 7: {"a": 4, "b": 1, "c": 4, "d": 4}}
    for day, builds in expected.items():
        assert facts.refresh(inputs, at(day))
        rows, seen = stored(facts)
        assert rows == afresh(inputs.between(None, micros(day)))
        assert seen == builds
    # The same observation again, and the unchanged customer 1, rewrote nothing in the third build.
    assert spark.read.parquet(f"{facts.builds()[2].folder}/rows").count() == 1


def test_nothing_new_changes_nothing(spark, inputs, tmp_path):
    facts = SalesFacts(spark, str(tmp_path / "facts"))
    assert facts.refresh(inputs)
    before = stored(facts)
    assert not facts.refresh(inputs) and not facts.refresh(inputs, at(3)) and not facts.refresh(inputs, at(20))
    assert stored(facts) == before and len(facts.builds()) == 1


def test_a_build_that_stopped_half_way_is_made_again(spark, inputs, tmp_path, monkeypatch):
    facts = SalesFacts(spark, str(tmp_path / "facts"))
    facts.refresh(inputs, at(4))
    with monkeypatch.context() as broken:
        def fail(*_):
            raise RuntimeError("stopped")
        broken.setattr(dataset_refresh.S, "sales_dataset", fail)
        with pytest.raises(RuntimeError):
            facts.refresh(inputs)
    assert stored(facts)[0] == afresh(inputs.between(None, micros(4)))
    facts.refresh(inputs)
    assert stored(facts) == (afresh(inputs), {"a": 2, "b": 1, "c": 2, "d": 2})


def test_compacted_builds_read_and_go_on_as_before(spark, inputs, tmp_path):
    facts = SalesFacts(spark, str(tmp_path / "facts"))
    for day in (1, 4):
        facts.refresh(inputs, at(day))
    before, held = stored(facts), facts.current()
    facts.compact()
    assert stored(facts) == before and len(facts.builds()) == 1
    facts.refresh(inputs)
    assert stored(facts) == (afresh(inputs), {"a": 3, "b": 1, "c": 3, "d": 3})
    assert held.count() == len(before[0])
