"""Equipment jobs against reference SQL, and the quantile rank guarantee."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tessera.plans import equipment as E
from tessera.plans import equipment_jobs as J
from tessera.plans import equipment_reference_sql as Q
from tests.compare import compare_with_sql

CASES = [
    (J.equipment_daily_state_hours, Q.EQUIPMENT_DAILY_STATE_HOURS_SQL),
    (J.equipment_late_loads, Q.EQUIPMENT_LATE_LOADS_SQL),
    (J.equipment_monthly_utilization, Q.EQUIPMENT_MONTHLY_UTILIZATION_SQL),
    (J.equipment_state_transitions, Q.EQUIPMENT_STATE_TRANSITIONS_SQL),
    (J.equipment_slice_overlaps, Q.EQUIPMENT_SLICE_OVERLAPS_SQL),
    (J.equipment_coverage_spans, Q.EQUIPMENT_COVERAGE_SPANS_SQL),
    (J.equipment_slice_snapshot, Q.EQUIPMENT_SLICE_SNAPSHOT_SQL),
    (J.equipment_slice_merge, Q.EQUIPMENT_SLICE_MERGE_SQL),
    (J.equipment_site_daily_utilization, Q.EQUIPMENT_SITE_DAILY_UTILIZATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    compare_with_sql(job(spark, sf001), sf001, sql, rel=1e-7)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql, rel=1e-7)


def test_merge_is_idempotent_and_order_free(spark, sf001, scratch):
    slices = spark.read.parquet(os.path.join(sf001, "equipment_slices.parquet"))
    store = E.slice_store(spark, os.path.join(scratch, "slices-merge"))
    late = slices.where("loaded_at >= timestamp'2023-01-01'")
    early = slices.where("loaded_at < timestamp'2023-01-01'")
    E.merge_slices(store, late)
    E.merge_slices(store, early)
    again = E.merge_slices(store, slices)
    assert again.count() == slices.select("slice_id").distinct().count()
    assert again.select("slice_id").distinct().count() == again.count()


def test_snapshot_refuses_existing_table(spark, sf001):
    slices = spark.read.parquet(os.path.join(sf001, "equipment_slices.parquet"))
    E.snapshot_date_range(slices, "eventDate", "2022-01-01", "2022-01-31", "equipment.snapshot_test")
    with pytest.raises(Exception):
        E.snapshot_date_range(slices, "eventDate", "2022-01-01", "2022-01-31", "equipment.snapshot_test")


def test_duration_quantiles_rank_error(spark, sf001):
    got = {r.state: r for r in J.approx_slice_duration_quantiles(spark, sf001).collect()}
    df = pd.read_parquet(os.path.join(sf001, "equipment_slices.parquet")).drop_duplicates("slice_id")
    df = df[df.duration_hours.notna()].assign(state=lambda d: d.state.str.strip(" ").str.upper())
    for state, g in df.groupby("state"):
        vals = g.duration_hours.to_numpy()
        n = len(vals)
        r = got[state]
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            rank = (vals <= v).sum()
            assert abs(rank - p * n) <= 0.01 * n + 1
