"""Rows that land late are kept, and jobs stopped between two steps catch up."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tessera.plans import admissions_jobs, customers, equipment, sales
from tessera.streaming import jobs
from tests.compare import assert_same_rows


def test_order_lines_that_land_later_in_the_same_file_are_merged(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/order_lines_raw.parquet")
    morning = raw.where(F.hour("landed_at") < 12)
    steps, once = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    sales.merge_landed_batches(spark, morning, steps).count()
    in_steps = sales.merge_landed_batches(spark, raw, steps)
    at_once = sales.merge_landed_batches(spark, raw, once)
    assert in_steps.exceptAll(at_once).isEmpty() and in_steps.count() == at_once.count()
    set_aside = [spark.read.parquet(f"{path}/quarantine").count() for path in (steps, once)]
    assert set_aside[0] == set_aside[1] > 0


def test_slices_loaded_later_on_the_same_day_are_merged(spark, sf001, scratch):
    slices = spark.read.parquet(f"{sf001}/equipment_slices.parquet")
    store = equipment.slice_store(spark, os.path.join(scratch, uuid.uuid4().hex))
    equipment.merge_slices(store, slices.where(F.hour("loaded_at") < 12)).count()
    merged = equipment.merge_slices(store, slices)
    assert merged.count() == slices.select("slice_id").distinct().count()


def test_stream_keeps_lines_that_land_out_of_order(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/order_lines_raw.parquet")
    work = os.path.join(scratch, uuid.uuid4().hex)
    cut = F.lit("2023-01-01").cast("timestamp")
    for part in (raw.where(F.col("landed_at") >= cut), raw.where(F.col("landed_at") < cut), raw):
        part.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        lines = jobs.ingest_order_lines(spark, f"{work}/landing", f"{work}/sink", f"{work}/checkpoint")
    assert lines.count() == raw.distinct().count()
    # The same lines under a new checkpoint are a replay: nothing may be added.
    again = jobs.ingest_order_lines(spark, f"{work}/landing", f"{work}/sink", f"{work}/checkpoint-2")
    assert again.count() == raw.distinct().count()


def test_history_is_published_after_a_stop_between_merge_and_publication(spark, sf001, scratch, monkeypatch):
    payloads = spark.read.parquet(f"{sf001}/user_payloads.parquet")
    stopped, whole = (os.path.join(scratch, uuid.uuid4().hex) for _ in range(2))
    half = payloads.where("payload_id % 2 = 0")
    customers.merge_payload_history(spark, half, stopped).count()

    def stop(versions):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(customers, "profile_history", stop)
        customers.merge_payload_history(spark, payloads, stopped)
    resumed = customers.merge_payload_history(spark, payloads, stopped)
    assert_same_rows([tuple(r) for r in resumed.collect()],
                     [tuple(r) for r in customers.merge_payload_history(spark, payloads, whole).collect()])


def test_admissions_totals_after_a_stop_and_without_dated_lines(spark, sf001, scratch, monkeypatch):
    extracts = spark.read.parquet(f"{sf001}/admission_extracts.parquet")
    countries = spark.read.parquet(f"{sf001}/country_lookup.parquet")
    work = os.path.join(scratch, uuid.uuid4().hex)

    def run():
        return jobs.admissions_daily_totals(spark, f"{work}/landing", countries, f"{work}/store", f"{work}/out", f"{work}/checkpoint")

    # Made-up extract that holds only a header line.
    extracts.limit(1).withColumn("body", F.lit("country,indicator\n")).coalesce(1).write.parquet(f"{work}/landing")
    assert run().isEmpty()
    extracts.coalesce(1).write.mode("append").parquet(f"{work}/landing")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(jobs, "republish_months", stop)
        run()
    want = admissions_jobs.admissions_daily_occupancy_by_country(spark, sf001)
    assert_same_rows([tuple(r) for r in run().collect()], [tuple(r) for r in want.collect()])
