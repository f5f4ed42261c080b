"""Results stay readable while the jobs that published them run again."""

from __future__ import annotations

import pyarrow.parquet as pq

from tessera.plans import sales_jobs


def test_held_results_survive_later_runs(spark, sf001):
    jobs = [sales_jobs.clean_sales_load, sales_jobs.customer_dimension, sales_jobs.sales_dataset_build,
            sales_jobs.joined_row_count, sales_jobs.sales_per_customer, sales_jobs.avg_quantity_per_product,
            sales_jobs.top_products_per_customer, sales_jobs.month_over_month_growth, sales_jobs.sales_analytics_run]
    held = [job(spark, sf001) for job in jobs]
    again = [job(spark, sf001).count() for job in jobs]
    assert [result.count() for result in held] == again
    assert all(again)


def test_held_results_survive_new_input(spark, sf001, tmp_path):
    """Half of the landed rows first, then all: what was read from the first half stays."""
    from tessera.plans import customers, weather
    from tessera.streaming import jobs as streams

    payloads = spark.read.parquet(f"{sf001}/user_payloads.parquet")
    responses = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    extracts = pq.read_table(f"{sf001}/admission_extracts.parquet")
    landed = tmp_path / "landed"
    landed.mkdir()
    pq.write_table(pq.read_table(f"{sf001}/country_lookup.parquet"), landed / "country_lookup.parquet")
    places = weather.distinct_coordinates(customers.customer_dimension(payloads))

    def all_jobs(part: int) -> list:
        pq.write_table(extracts.slice(0, len(extracts) * part // 2), landed / f"admission_extracts_{part}.parquet")
        some = payloads.where(f"payload_id % 2 < {part}")
        countries = spark.read.parquet(str(landed / "country_lookup.parquet"))
        return [customers.merge_payload_history(spark, some, str(tmp_path / "history")),
                weather.retry_lookups(spark, places, weather.replay_rounds(responses), part, str(tmp_path / "retry")),
                streams.admissions_daily_totals(spark, f"{landed}/admission_extracts_*.parquet", countries, *[
                    str(tmp_path / name) for name in ("store", "totals", "checkpoint")])]

    held = all_jobs(1)
    before = [sorted(map(str, result.collect())) for result in held]
    after = [sorted(map(str, result.collect())) for result in all_jobs(2)]
    assert [sorted(map(str, result.collect())) for result in held] == before
    assert all(new != old for new, old in zip(after, before))
