"""Sinks, catalog tables and file sources: round trips and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.operators.tables import (create_table_as, drop_table, publish_external, register_external_table, table_location,
                                      save_table, write_csv, write_parquet)
from tessera.sources.files import scan_csv, scan_csv_headerless, scan_csv_inferred, scan_csv_typed, scan_delimited


def test_external_table_sees_new_files_after_refresh(spark):
    path = tempfile.mkdtemp(prefix="ext-")
    empty = spark.createDataFrame([], "a int, b string")
    write_parquet(empty, path)
    register_external_table(spark, "t.ext", path, schema=empty.schema)
    assert spark.table("t.ext").count() == 0
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, " y ")], "a int, b string")
    got = publish_external(rows, "t.ext", path)
    assert sorted(tuple(r) for r in got.collect()) == [(1, "x"), (2, None), (3, " y ")]
    again = publish_external(rows, "t.ext", path)
    assert again.count() == 3


def test_drop_keeps_external_files_and_register_again(spark):
    path = tempfile.mkdtemp(prefix="ext2-")
    rows = spark.createDataFrame([(1,), (2,)], "a int")
    publish_external(rows, "t.ext2", path)
    path = table_location(spark, "t.ext2")
    drop_table(spark, "t.ext2")
    drop_table(spark, "t.ext2")
    register_external_table(spark, "t.ext2", path, schema=rows.schema)
    assert spark.table("t.ext2").count() == 2


def test_create_table_as_refuses_existing(spark):
    rows = spark.createDataFrame([(1,)], "a int")
    create_table_as(rows, "t.ctas")
    with pytest.raises(Exception):
        create_table_as(rows, "t.ctas")
    assert spark.table("t.ctas").count() == 1


def test_save_table_replaces(spark):
    save_table(spark.createDataFrame([(1,), (2,)], "a int"), "t.managed")
    save_table(spark.createDataFrame([(3,)], "a int"), "t.managed")
    assert [r.a for r in spark.table("t.managed").collect()] == [3]


def test_csv_round_trip_keeps_text(spark):
    work = tempfile.mkdtemp(prefix="csv-")
    rows = spark.createDataFrame([(" 12", "a, b", '"q"', None), ("n/a", "", "x", "1")],
                                 "id string, name string, quoted string, n string")
    write_csv(rows, os.path.join(work, "out"))
    back = scan_csv(spark, os.path.join(work, "out"))
    assert back.columns == ["id", "name", "quoted", "n"]
    got = sorted(tuple(r) for r in back.collect())
    assert (" 12", "a, b", '"q"', None) in got
    typed = scan_csv_typed(spark, os.path.join(work, "out"), "id string, name string, quoted string, n int")
    assert sorted(r.n for r in typed.collect() if r.n is not None) == [1]
    headerless = scan_csv_headerless(spark, os.path.join(work, "out"))
    parts = [f for f in os.listdir(os.path.join(work, "out")) if f.endswith(".csv")]
    assert headerless.where("_c0 = 'id'").count() == len(parts)
    inferred = scan_csv_inferred(spark, os.path.join(work, "out"))
    assert dict(inferred.dtypes)["n"] == "int"


def test_tsv_header_names_are_verbatim(spark):
    work = tempfile.mkdtemp(prefix="tsv-")
    path = os.path.join(work, "pop.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("indic_de,geo\\time\t2019 \nPC_Y0_14,AT\t15.6 p\n")
    df = scan_delimited(spark, path)
    assert df.columns == ["indic_de,geo\\time", "2019 "]
    from tessera.plans.population import population_cells

    cells = population_cells(df, key_col="indic_de,geo\\time").collect()
    assert cells[0].country_code == "AT" and float(cells[0].percentage_2019) == 15.6


def test_lake_keeps_inputs_apart_and_follows_the_setting(spark):
    from tessera.plans.layout import LAKE_SETTING, Lake

    a = Lake.for_source(spark, "/data/a")
    b = Lake.for_source(spark, "/data/b/")
    assert a.root != b.root and Lake.for_source(spark, "/data/b").root == b.root
    assert a.root.startswith(spark.conf.get("spark.sql.warehouse.dir").rstrip("/"))
    spark.conf.set(LAKE_SETTING, "/shared/lake")
    try:
        assert Lake.for_source(spark, "/data/a").root.startswith("/shared/lake/")
    finally:
        spark.conf.unset(LAKE_SETTING)


def test_spread_leaves_wide_inputs_alone(spark):
    from tessera.sources.files import spread

    slots = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(100).repartition(slots)
    assert spread(narrow).rdd.getNumPartitions() == slots
    assert spread(wide) is wide
