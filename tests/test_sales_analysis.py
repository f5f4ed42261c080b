"""Sketches, sampling, trends and forecasts over the sales fact table."""

from __future__ import annotations

import pytest

from tessera.plans import sales_jobs as J
from tessera.plans import sales_reference_sql as Q
from tests.compare import compare_with_sql, duck


@pytest.fixture(scope="module")
def dataset(sf001):
    con = duck(sf001)
    return con.execute(Q.WITH_ALL + "SELECT customer_id, product_id, CAST(qty AS DOUBLE) AS q, Year, Month FROM ds"
                       ).fetchdf()


def test_distinct_customers_estimate(spark, sf001, dataset):
    got = {(r.Year, r.Month): r for r in J.approx_distinct_customers_by_month(spark, sf001).collect()}
    known = dataset[dataset.Year.notna()]
    exact = known.groupby(["Year", "Month"]).agg(customers=("customer_id", "nunique"), lines=("customer_id", "size"))
    assert len(got) == len(exact)
    for (y, m), row in exact.iterrows():
        r = got[(int(y), int(m))]
        assert r.lines == row.lines
        if row.customers < 100:
            assert r.customers == row.customers
        assert abs(r.customers - row.customers) <= 0.05 * row.customers


def test_quantity_quantiles_rank_error(spark, sf001, dataset):
    got = {r.product_id: r for r in J.approx_quantity_quantiles_by_product(spark, sf001).collect()}
    d = dataset[dataset.q.notna()]
    groups = list(d.groupby(d.product_id.fillna(-1)))
    assert len(got) == len(groups)
    for pid, g in groups:
        vals = g.q.to_numpy()
        n = len(vals)
        r = got[None if pid == -1 else int(pid)]
        assert r.n == n
        for p, v in ((0.5, r.q50), (0.9, r.q90)):
            ranks = range((vals < v).sum() + 1, (vals <= v).sum() + 1)
            assert any(abs(rank - p * n) <= 0.01 * n + 1 for rank in ranks)


def test_heavy_hitters(spark, sf001, dataset):
    got = {r.product_id: r for r in J.approx_heavy_hitter_products(spark, sf001).collect()}
    n = len(dataset)
    counts = dataset.product_id.fillna(-1).value_counts()
    must = {(None if k == -1 else int(k)) for k, c in counts.items() if c >= 0.01 * n}
    banned = {(None if k == -1 else int(k)) for k, c in counts.items() if c < 0.009 * n}
    assert must <= set(got) and not (banned & set(got))
    for pid, r in got.items():
        exact = counts[-1 if pid is None else pid]
        assert abs(r.est_lines - exact) <= 0.001 * n
        assert abs(r.share - r.est_lines / n) < 1e-12


def test_sample_is_reproducible_and_real(spark, sf001):
    a = sorted(tuple(r) for r in J.sales_sample_by_month(spark, sf001, seed=7).collect())
    b = sorted(tuple(r) for r in J.sales_sample_by_month(spark, sf001, seed=7).collect())
    c = sorted(tuple(r) for r in J.sales_sample_by_month(spark, sf001, seed=8).collect())
    assert a == b and a != c
    ds = spark.table("sales.dataset").select("order_id", "customer_id", "product_id", "order_date", "sale_amount")
    real = {tuple(r) for r in ds.collect()}
    assert all(r[:5] in real for r in a)
    assert 0.005 * ds.count() < len(a) < 0.015 * ds.count()


def test_repeated_rows_are_drawn_independently(spark):
    from tessera.operators.sketches import bernoulli_sample

    # Made-up rows: one line repeated 20000 times and 20000 distinct lines.
    rep = spark.range(20000).selectExpr("'same' AS k")
    uniq = spark.range(20000).selectExpr("CAST(id AS STRING) AS k")
    picked = bernoulli_sample(rep.unionByName(uniq), 0.05, 3)
    n_rep = picked.where("k = 'same'").count()
    n_uniq = picked.where("k <> 'same'").count()
    assert 700 < n_rep < 1300 and 700 < n_uniq < 1300


def test_trend_matches_reference_sql(spark, sf001):
    compare_with_sql(J.product_sales_trend(spark, sf001), sf001, Q.PRODUCT_SALES_TREND_SQL, rel=1e-6)


def test_forecast_continues_each_history(spark, sf001):
    f = J.monthly_sales_forecast(spark, sf001)
    rows = f.collect()
    assert rows and all(r.forecast_sale >= 0 and 1 <= r.Month <= 12 for r in rows)
    per_product = {}
    for r in rows:
        per_product.setdefault(r.product_id, []).append((r.Year, r.Month))
    assert all(len(v) == 3 for v in per_product.values())


def test_retry_schedule_replays_attempts_in_order(spark, sf001):
    import json
    import os

    import pandas as pd

    got = {(r.lat, r.lng): r for r in J.weather_lookup_retry(spark, sf001, max_rounds=3).collect()}
    w = pd.read_parquet(os.path.join(sf001, "weather_payloads.parquet")).sort_values(["requested_at", "request_id"])

    def usable(status, body):
        if status != 200:
            return False
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    history = {}
    for r in w.itertuples():
        history.setdefault((r.lat, r.lng), []).append(usable(r.http_status, r.body))
    coords = [(r.lat, r.lng) for r in J.weather_request_urls(spark, sf001).collect()]
    assert set(got) == set(coords)
    for c in coords:
        tries = history.get(c, [])[:3]
        resolved = next((i + 1 for i, ok in enumerate(tries) if ok), None)
        r = got[c]
        assert r.resolved_round == resolved
        assert r.attempts == (resolved if resolved else len(tries))
        assert r.usable == (resolved is not None)


def test_whole_run_publishes_every_report(spark, sf001):
    counts = {r.table: r.rows for r in J.sales_analytics_run(spark, sf001).collect()}
    assert counts["sales.dataset"] == J.joined_row_count(spark, sf001).first().row_count
    assert counts["sales.sales_per_customer"] == spark.table("sales.sales_per_customer").count() > 0
    assert counts["sales.top_selling_pro_percustomer"] > 0 and len(counts) == 14


def test_very_large_groups_of_copies_keep_their_share(spark):
    from tessera.operators.sketches import bernoulli_sample

    # Made-up rows: one line repeated very often.
    n = 250_000
    rep = spark.range(n).selectExpr("'same' AS k")
    kept = bernoulli_sample(rep, 0.01, 11)
    count = kept.count()
    assert abs(count - 0.01 * n) < 6 * (0.01 * n) ** 0.5
    assert bernoulli_sample(rep, 0.01, 11).count() == count
