"""Runnable equipment jobs: each takes a session and the folder of landed tables."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.tables import publish_external
from tessera.plans import equipment as E
from tessera.plans.equipment_archive import SliceArchive, archive_by_year
from tessera.plans.layout import Lake
from tessera.sources.files import scan_path, spread

SNAPSHOT_LO = "2021-10-01"
SNAPSHOT_HI = "2023-12-31"


def _slices(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(scan_path(spark, f"{data_dir.rstrip('/')}/equipment_slices.parquet", "parquet"))


def equipment_daily_state_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours per machine, day and state."""
    return E.daily_state_hours(_slices(spark, data_dir))


def equipment_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slices loaded more than a week after their event day, per machine and loading month."""
    return E.late_loads(_slices(spark, data_dir))


def equipment_monthly_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of recorded hours spent running, per machine and month."""
    return E.monthly_utilization(_slices(spark, data_dir))


def equipment_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of state-to-state moves per machine, slices in start order."""
    return E.state_transitions(_slices(spark, data_dir))


def equipment_slice_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine, pairs of overlapping slices and their shared hours."""
    return E.slice_overlaps(_slices(spark, data_dir))


def equipment_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken stretches of recorded time per machine and the gaps between them."""
    return E.coverage_spans(_slices(spark, data_dir))


def approx_slice_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 95th percentile of slice duration per state."""
    return E.duration_quantiles(_slices(spark, data_dir))


def equipment_slice_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every slice load into the deduplicated slice table; reruns add nothing."""
    store = E.slice_store(spark, Lake.for_source(spark, data_dir).path("equipment", "slices"))
    return E.merge_slices(store, _slices(spark, data_dir))


def equipment_slice_snapshot(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Snapshot of the slices of a fixed event-date window as a new catalog table.

    Fails without changes when ``table`` exists. By default every snapshot
    gets a new name.
    """
    table = table or f"equipment.slice_snapshot_{uuid.uuid4().hex}"
    return E.snapshot_date_range(_slices(spark, data_dir), "eventDate", SNAPSHOT_LO, SNAPSHOT_HI, table)


def equipment_site_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running share of recorded hours per site and day, with the machines seen."""
    return E.site_daily_utilization(_slices(spark, data_dir))


def equipment_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the slices by event day, one load per year of arrival; one row per day of the archive.

    The days of the snapshot window are published as a table of their own.
    """
    lake = Lake.for_source(spark, data_dir)
    archive = SliceArchive(spark, lake.path("equipment", "archive"))
    archive_by_year(_slices(spark, data_dir), archive)
    window = archive.between(date.fromisoformat(SNAPSHOT_LO), date.fromisoformat(SNAPSHOT_HI))
    publish_external(window, "equipment.archive_window", lake.path("equipment", "archive_window"))
    return archive.days()
