"""Admissions jobs against their reference SQL (sf0.01 and the odd-row tables)."""

from __future__ import annotations

import pytest

from tessera.plans import admissions_jobs as J
from tessera.plans import admissions_reference_sql as Q
from tessera.plans import streaming_jobs as SJ
from tests.compare import compare_with_sql

CASES = [
    (J.admissions_csv_parse, Q.ADMISSIONS_CSV_PARSE_SQL),
    (J.admissions_positional_rows, Q.ADMISSIONS_POSITIONAL_ROWS_SQL),
    (J.hospital_admissions_ingest, Q.HOSPITAL_ADMISSIONS_INGEST_SQL),
    (J.admissions_rejected_rows, Q.ADMISSIONS_REJECTED_ROWS_SQL),
    (J.admissions_incremental_upsert, Q.ADMISSIONS_INCREMENTAL_UPSERT_SQL),
    (J.admissions_daily_occupancy_by_country, Q.ADMISSIONS_DAILY_OCCUPANCY_SQL),
    (J.admissions_rolling_7day, Q.ADMISSIONS_ROLLING_7DAY_SQL),
    (J.admissions_latest_per_country, Q.ADMISSIONS_LATEST_PER_COUNTRY_SQL),
    (J.admissions_per_million, Q.ADMISSIONS_PER_MILLION_SQL),
    (J.admissions_reporting_gaps, Q.ADMISSIONS_REPORTING_GAPS_SQL),
    (J.admissions_weekly_rates, Q.ADMISSIONS_WEEKLY_RATES_SQL),
    (SJ.admissions_stream_daily_totals, Q.ADMISSIONS_DAILY_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql, rel=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-9)
