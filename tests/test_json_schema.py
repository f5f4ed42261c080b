"""Schema inference over JSON objects against Python's reading of them."""

from __future__ import annotations

import json
from collections import defaultdict

from tessera.plans import sales_jobs
from tessera.sources.json_schema import field_summary, parsed_objects, type_name


def fields(value: dict, above: tuple = ()):
    for name, inner in value.items():
        yield (*above, name), inner
        if isinstance(inner, dict):
            yield from fields(inner, (*above, name))


def type_of(values: list) -> str:
    kinds = {type(v) for v in values}
    whole = kinds == {int} and all(-2 ** 63 <= v < 2 ** 63 for v in values)
    if whole:
        return "bigint"
    if kinds and kinds <= {int, float}:
        return "double"
    return {frozenset({bool}): "boolean", frozenset({dict}): "struct", frozenset({list}): "array"}.get(frozenset(kinds), "string")


def by_python(objects: list[dict]) -> set:
    seen = defaultdict(list)
    for o in objects:
        for path, value in fields(o):
            seen[path].append(value)
    return {(".".join(p), type_of([v for v in vs if v is not None]), sum(v is not None for v in vs), sum(v is None for v in vs)) for p, vs in seen.items()}


def summary_rows(summary) -> set:
    return {(".".join(r.path), r.type, r.filled, r.nulls) for r in summary.select("path", type_name("kinds").alias("type"), "filled", "nulls").collect()}


ODD = ['{"a":1,"b":{"c":1.50,"d":null},"A":"x"}', '{"a":12345678901234567890,"b":"text","e":[{"z":1}],"f":true,"g":{}}',
       '{"a":4.0,"b":{"c":1e2,"é f":1}}', "{}", '{"n":9223372036854775807,"o":-3,"p":{"q":{"r":{"s":"deep"}}}}', '{"o":"3"}']


def test_mixed_missing_and_nested_fields(spark):
    rows = spark.createDataFrame([(t,) for t in [*ODD, "[1]", "7", "cut off {", None]], "body string")
    summary = field_summary(rows, "body")
    assert summary_rows(summary) == by_python([json.loads(t) for t in ODD])
    user = rows.select(parsed_objects("body", summary).alias("o")).select("o.*")
    assert {"A", "a_2"} <= set(user.columns)  # names that differ only in case
    first = user.first()
    assert (first["A"], first["a_2"], json.loads(first["b"])) == ("x", 1.0, {"c": 1.5, "d": None})


def test_nothing_to_infer(spark):
    rows = spark.createDataFrame([], "body string")
    assert field_summary(rows, "body").count() == 0


def test_users_of_the_customer_api(spark, odd_dir):
    objects = []
    for status, body in spark.read.parquet(f"{odd_dir}/user_payloads.parquet").select("http_status", "body").collect():
        try:
            page = json.loads(body) if status == 200 else None
        except ValueError:
            continue
        objects += [o for o in page if isinstance(o, dict)] if isinstance(page, list) else []
    result = sales_jobs.user_payload_schema(spark, odd_dir)
    assert set(map(tuple, result.collect())) == by_python(objects)
    users = spark.table("sales.users")
    assert users.count() == len(objects)
    assert sorted(r[0] for r in users.select("user.address.city").collect() if r[0]) == sorted(
        c for o in objects if (c := (o.get("address") or {}).get("city")))
