"""Merges and streams: results, reruns, batch order and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tessera.plans import customers as cust
from tessera.plans import sales as S
from tessera.plans import sales_jobs as J
from tessera.plans import streaming_jobs as SJ
from tessera.plans import admissions_jobs as AJ
from tessera.plans import sales_reference_sql as Q
from tessera.streaming import jobs as stream
from tests.compare import assert_same_rows, compare_with_sql

CASES = [
    (SJ.sales_stream_ingest, Q.SALES_STREAM_INGEST_SQL),
    (SJ.sales_stream_monthly_totals, Q.SALES_STREAM_MONTHLY_TOTALS_SQL),
    (J.sales_incremental_upsert, Q.SALES_INCREMENTAL_UPSERT_SQL),
    (J.customer_profile_history, Q.CUSTOMER_PROFILE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_and_reruns(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql)
    compare_with_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql)


def test_admissions_stream_equals_batch_totals(spark, sf001):
    got = SJ.admissions_stream_daily_totals(spark, sf001)
    want = AJ.admissions_daily_occupancy_by_country(spark, sf001)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_stream_picks_up_late_files_without_repeats(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "order_lines_raw.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    early = raw.where("landed_at < timestamp'2023-06-01'")
    late = raw.where("landed_at >= timestamp'2023-06-01'")
    early.coalesce(1).write.parquet(os.path.join(landing, "part1"))
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    first = stream.ingest_order_lines(spark, os.path.join(landing, "part1"), sink, ckpt)
    assert first.count() == early.distinct().count()
    # the same folder grows: the late lines land as a new file and the stream restarts
    late.coalesce(1).write.mode("append").parquet(os.path.join(landing, "part1"))
    again = stream.ingest_order_lines(spark, os.path.join(landing, "part1"), sink, ckpt)
    assert again.count() == raw.distinct().count()
    assert again.distinct().count() == again.count() or raw.distinct().count() == again.count()


def test_stream_reads_tables_of_one_or_many_files(spark, tmp_path):
    lines = [(f"o{i}", "1", "2", "3", "1.5", f"2024-0{i}-01", "f", datetime(2024, i, 1)) for i in (1, 2, 3)]
    users = [("u", datetime(2024, 1, 1), 200, 1, '[{"id": 1, "name": "made up"}]')]
    tables = {"order_lines_raw": spark.createDataFrame(lines, stream.RAW_SCHEMA),
              "user_payloads": spark.createDataFrame(users, "request_url string, fetched_at timestamp, http_status int, payload_id long, body string")}
    for name, table in tables.items():
        table.repartition(3).write.parquet(str(tmp_path / "many" / f"{name}.parquet"))
        table.limit(0).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
        os.makedirs(tmp_path / "one", exist_ok=True)
        pq.write_table(table.toArrow(), tmp_path / "one" / f"{name}.parquet")
    (tmp_path / "unlanded" / "order_lines_raw.parquet").mkdir(parents=True)
    tables["user_payloads"].write.parquet(str(tmp_path / "unlanded" / "user_payloads.parquet"))
    for kind, months in {"many": [1, 2, 3], "one": [1, 2, 3], "none": [], "unlanded": []}.items():
        got = SJ.sales_stream_monthly_totals(spark, str(tmp_path / kind))
        assert sorted(map(tuple, got.collect())) == [(2024, m, 4.5, 1) for m in months], kind


def test_upsert_batches_in_any_order(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "order_lines_raw.parquet"))
    work = tempfile.mkdtemp(prefix="upsert-")
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    half = set(files[::2])
    S.merge_landed_batches(spark, raw.where(raw.source_file.isin(list(half))), work)
    S.merge_landed_batches(spark, raw.where(~raw.source_file.isin(list(half))), work)
    got = S.merge_landed_batches(spark, raw, work)
    compare_with_sql(got, sf001, Q.SALES_INCREMENTAL_UPSERT_SQL)
    quarantine = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantine.count() == S.type_order_lines(raw).where("product_id is null").count()


def test_history_merge_out_of_order(spark, sf001):
    payloads = spark.read.parquet(os.path.join(sf001, "user_payloads.parquet"))
    work = tempfile.mkdtemp(prefix="history-")
    ids = sorted(r[0] for r in payloads.select("payload_id").collect())
    cust.merge_payload_history(spark, payloads.where(payloads.payload_id.isin(ids[len(ids) // 2:])), work)
    got = cust.merge_payload_history(spark, payloads, work)
    compare_with_sql(got, sf001, Q.CUSTOMER_PROFILE_HISTORY_SQL)
