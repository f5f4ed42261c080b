"""The sales fact table kept up to date: each build touches only what its new inputs change.

Everything a build stores goes into a folder of its own, and one row in the
build log makes that folder count. A build that stops half-way leaves no log
row, so the next run starts it afresh and gives the same table. The folder
holds what the build added:

* ``customers`` and ``observations``: versions newer than the stored ones;
* ``profiles``: customers with weather that are new or differ in any of their columns;
* ``waiting``: new lines whose customer no payload describes yet;
* ``rows``: fact rows of new lines, and of all lines of the customers in ``profiles``.

A row counts as long as no later build holds its customer in ``profiles``,
so the build that wrote a current row is the one that last changed it.
Landed rows are taken by the time they arrived: a build reads those after
the last build's time up to its own, a range that reaches the file scan.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import customers as cust
from tessera.plans import sales as S
from tessera.plans import weather as wx

LOG_SCHEMA = "build_no int, covers_from int, until_micros bigint, folder string"
CUSTOMER_ORDER = ["fetched_at", "payload_id", "element_no"]
PROFILE = S.CUSTOMER_COLUMNS


@dataclass(frozen=True)
class Inputs:
    """The landed tables with the time at which each row arrived, in microseconds since 1970 where given as a number."""

    lines: DataFrame
    payloads: DataFrame
    responses: DataFrame

    def between(self, after: int | None, until: int | None) -> Inputs:
        def arrived(rows: DataFrame, column: str) -> DataFrame:
            if after is not None:
                rows = rows.where(F.col(column) > F.timestamp_micros(F.lit(after)))
            return rows.where(F.col(column) <= F.timestamp_micros(F.lit(until))) if until is not None else rows

        return Inputs(arrived(self.lines, "landed_at"), arrived(self.payloads, "fetched_at"),
                      arrived(self.responses, "requested_at"))

    def latest(self) -> int | None:
        times = [rows.agg(F.unix_micros(F.max(column))).first()[0] for rows, column in
                 ((self.lines, "landed_at"), (self.payloads, "fetched_at"), (self.responses, "requested_at"))]
        return max((t for t in times if t is not None), default=None)


class SalesFacts:
    """The stored fact table below ``path``; see the module documentation."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def builds(self) -> list:
        """The log rows that count, oldest first: one per build, or per run of builds made one by ``compact``."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/log").collect()
        except AnalysisException:
            return []
        wider = [r for r in log if r.covers_from < r.build_no]
        live = [r for r in log if not any(w.covers_from <= r.covers_from and r.build_no <= w.build_no and w != r for w in wider)]
        return sorted(live, key=lambda r: r.build_no)

    def _stored(self, part: str, builds: list | None = None) -> DataFrame | None:
        found = self.builds() if builds is None else builds
        return self.spark.read.parquet(*[f"{b.folder}/{part}" for b in found]) if found else None

    def refresh(self, inputs: Inputs, until: datetime | None = None) -> bool:
        """Adds what arrived up to ``until`` (all, if None); False if no row has arrived since the last build."""
        builds = self.builds()
        after = builds[-1].until_micros if builds else None
        until = None if until is None else round(until.timestamp() * 1_000_000)
        if after is not None and until is not None and until <= after:
            return False
        new = inputs.between(after, until)
        latest = new.latest()
        if latest is None:
            return False
        build_no = builds[-1].build_no + 1 if builds else 1
        folder = f"{self.path}/builds/{build_no:06d}-{uuid.uuid4().hex}"
        self._build(new, builds, build_no, folder)
        self._log(build_no, build_no, latest if until is None else until, folder)
        return True

    def _log(self, build_no: int, covers_from: int, until_micros: int, folder: str) -> None:
        row = self.spark.createDataFrame([(build_no, covers_from, until_micros, folder)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/log")

    def _build(self, new: Inputs, builds: list, build_no: int, folder: str) -> None:
        customers = self._newer(cust.user_versions(new.payloads), "customers", ["id"], CUSTOMER_ORDER, builds, folder)
        observed = wx.observation_versions(new.responses)
        observations = self._newer(observed, "observations", ["lat", "lng"], ["requested_at", "request_id"], builds, folder)

        known = _latest(_with(self._stored("customers", builds), customers), ["id"], CUSTOMER_ORDER)
        weather = _latest(_with(self._stored("observations", builds), observations), ["lat", "lng"], ["requested_at", "request_id"])
        places = observations.select("lat", "lng").distinct()
        touched = customers.select("id").union(known.join(places, ["lat", "lng"], "left_semi").select("id")).distinct()
        enriched = wx.enrich_customers(known.join(touched, "id", "left_semi").select(*cust.DIMENSION_COLUMNS), weather)
        changed = enriched.select("id", *PROFILE)
        before = self._profiles(builds)
        if before is not None:
            changed = changed.join(before.drop("build_no"), _equal(changed, before, ["id", *PROFILE]), "left_anti")
        changed.withColumn("build_no", F.lit(build_no)).write.parquet(f"{folder}/profiles")
        changed = self.spark.read.parquet(f"{folder}/profiles").drop("build_no")

        lines = S.type_order_lines(new.lines)
        again = lines.limit(0)
        if builds:
            # Stored rows of changed customers, and the lines that have waited for those described for the first time.
            first = changed.join(before, "id", "left_anti")
            for rows, ids in ((self.current(builds), changed), (self._stored("waiting", builds), first)):
                again = again.unionByName(rows.select(*S.LINE_COLUMNS).join(ids.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
        profiles = _latest(_with(before, changed.withColumn("build_no", F.lit(build_no))), ["id"], ["build_no"])
        facts = S.sales_dataset(lines, profiles).unionByName(S.sales_dataset(again, changed))
        facts.withColumn("build_no", F.lit(build_no)).write.parquet(f"{folder}/rows")
        unknown = lines.where("customer_id is not null").join(profiles.select(F.col("id").alias("customer_id")), "customer_id", "left_anti")
        unknown.select(*S.LINE_COLUMNS).write.parquet(f"{folder}/waiting")

    def _newer(self, versions: DataFrame, part: str, key: list[str], order: list[str], builds: list, folder: str) -> DataFrame:
        """Stores the latest version of each key that is newer than the stored one."""
        latest = _latest(versions, key, order)
        stored = self._stored(part, builds)
        if stored is not None:
            old = _latest(stored, key, order).select(*[F.col(k).alias(f"old_{k}") for k in key], F.struct(*order).alias("old"))
            same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in key])
            joined = latest.join(old, same, "left").where(F.col("old").isNull() | (F.struct(*order) > F.col("old")))
            latest = joined.select(*latest.columns)
        latest.write.parquet(f"{folder}/{part}")
        return self.spark.read.parquet(f"{folder}/{part}")

    def _profiles(self, builds: list) -> DataFrame | None:
        """Each customer with weather as last changed, with the build that changed it."""
        stored = self._stored("profiles", builds)
        return None if stored is None else _latest(stored, ["id"], ["build_no"])

    def current(self, builds: list | None = None) -> DataFrame | None:
        """The fact table with ``build_no``, the build that added each row or last changed it; None before the first build."""
        builds = self.builds() if builds is None else builds
        rows = self._stored("rows", builds)
        if rows is None:
            return None
        changed = self._stored("profiles", builds).groupBy(F.col("id").alias("changed_id")).agg(F.max("build_no").alias("changed_in"))
        live = rows.join(changed, F.col("customer_id") == F.col("changed_id")).where("build_no >= changed_in")
        return live.select(*S.LINE_COLUMNS, *PROFILE, "sale_amount", "build_no")

    def compact(self) -> None:
        """Stores the current state of all builds as one, so that readers no longer pass over replaced rows."""
        builds = self.builds()
        if len(builds) < 2:
            return
        folder = f"{self.path}/builds/{builds[-1].build_no:06d}-{uuid.uuid4().hex}"
        self.current(builds).write.parquet(f"{folder}/rows")
        self._profiles(builds).write.parquet(f"{folder}/profiles")
        _latest(self._stored("customers", builds), ["id"], CUSTOMER_ORDER).write.parquet(f"{folder}/customers")
        _latest(self._stored("observations", builds), ["lat", "lng"], ["requested_at", "request_id"]).write.parquet(f"{folder}/observations")
        known = self._profiles(builds).select(F.col("id").alias("customer_id"))
        self._stored("waiting", builds).join(known, "customer_id", "left_anti").select(*S.LINE_COLUMNS).write.parquet(f"{folder}/waiting")
        self._log(builds[-1].build_no, builds[0].covers_from, builds[-1].until_micros, folder)


def _with(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    return new if stored is None else stored.unionByName(new)


def _latest(versions: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The version of each key that is greatest in ``order``."""
    rest = [c for c in versions.columns if c not in key and c not in order]
    newest = versions.groupBy(*key).agg(F.max(F.struct(*order, *rest)).alias("newest"))
    return newest.select(*key, *[F.col(f"newest.`{c}`").alias(c) for c in [*order, *rest]]).select(*versions.columns)


def _equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])
