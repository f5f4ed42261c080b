"""Population jobs against their reference SQL, plus edge cases of the cleaning rules."""

from __future__ import annotations

import pytest

from tessera.plans import population as P
from tessera.plans import population_reference_sql as Q
from tessera.plans.admissions_jobs import hospital_load_by_age_structure
from tessera.plans.admissions_reference_sql import HOSPITAL_LOAD_BY_AGE_STRUCTURE_SQL
from tests.compare import compare_with_sql

CASES = [
    (P.population_cells_clean_job, Q.POPULATION_CELLS_CLEAN_SQL, False),
    (P.population_pivot_by_code_job, Q.POPULATION_PIVOT_BY_CODE_SQL, True),
    (P.population_by_age_job, Q.POPULATION_BY_AGE_SQL, True),
    (P.population_codes_unmatched_job, Q.POPULATION_CODES_UNMATCHED_SQL, False),
    (P.country_lookup_duplicate_codes_job, Q.COUNTRY_LOOKUP_DUPLICATE_CODES_SQL, False),
    (P.population_share_totals_job, Q.POPULATION_SHARE_TOTALS_SQL, False),
    (P.population_year_trend_job, Q.POPULATION_YEAR_TREND_SQL, False),
    (P.population_regions_by_age_job, Q.POPULATION_REGIONS_BY_AGE_SQL, False),
    (hospital_load_by_age_structure, HOSPITAL_LOAD_BY_AGE_STRUCTURE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    compare_with_sql(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    compare_with_sql(job(spark, odd_dir), odd_dir, sql, ordered=ordered)


def test_cleaning_edge_cases(spark):
    rows = [("PC_Y0_14,AT", "15.6 "), ("PC_Y0_14,AT", "15.6 p"), ("PC_Y15_24,AT", "15.6 bp"),
            ("PC_Y25_49,AT", ": "), ("PC_Y50_64,AT", "15.6 P"), ("PC_Y65_79,AT", "100.0 "),
            ("PC_Y80_MAX,AT", ""), ("PC_Y0_14", "1.0"), ("PC_Y0_14,", "2.0"), ("PC_Y0_14,AGG24", "3.0")]
    raw = spark.createDataFrame(rows, "indic_geo string, y2019 string")
    cells = [tuple(r) for r in P.population_cells(raw).collect()]
    pct = [None if r[3] is None else float(r[3]) for r in cells]
    assert pct == [15.6, 15.6, 15.6, None, None, None, None, 1.0, 2.0, 3.0]
    assert [r[2] for r in cells][-3:] == [None, "", "AGG24"]
    pivot = P.pivot_by_code(P.population_cells(raw)).collect()
    assert len(pivot) == 1 and pivot[0]["country_code"] == "AT"
    assert float(pivot[0]["Y0_14"]) == 31.2 and pivot[0]["Y25_49"] is None


def test_every_indicator_becomes_a_column(spark):
    rows = [("PC_Y0_14,AT", "15.6 "), ("OLDDEP_RT,AT", "30.1 p"), ("OLDDEP_RT,AT11", "29.0"), ("OLDDEP_RT", "1.0"), ("PC_Y0_14,", "2.0")]
    wide = P.indicators_wide(P.population_cells(spark.createDataFrame(rows, "indic_geo string, y2019 string")))
    assert set(wide.columns) == {"geo_code", "PC_Y0_14", "OLDDEP_RT"}
    found = {r.geo_code: (r.PC_Y0_14, r.OLDDEP_RT) for r in wide.collect()}
    assert {k: tuple(v and float(v) for v in r) for k, r in found.items()} == {"AT": (15.6, 30.1), "AT11": (None, 29.0)}


def test_regions_beside_their_country(spark, tmp_path):
    raw = spark.createDataFrame([("PC_Y0_14,AT", "14.0 "), ("PC_Y0_14,AT11", "12.5 p"), ("PC_Y0_14,AT11", "1.0 "),
                                 ("PC_Y15_24,AT11", ": "), ("OTHER,at12", "3.0"), ("PC_Y0_14,XX1", "9.0")], "indic_geo string, y2019 string")
    countries = spark.createDataFrame([("Austria", "AT"), ("Austria again", "AT"), ("Nowhere", None)], "country string, country_code_2_digit string")
    population, lookup = P.land_statistics_files(raw, countries, str(tmp_path))
    landed = P.scan_delimited(spark, population)
    assert landed.columns == ["indic_de,geo\\time", "2019 "]
    found = P.regions_by_age(P.population_cells(landed, P.FILE_KEY), P.scan_csv(spark, lookup)).collect()
    assert {r.region_code for r in found} == {"AT11"} and len(found) == 12
    values = {(r.country, r.age_group): tuple(None if v is None else float(v) for v in r[3:]) for r in found}
    assert values["Austria", "Y0_14"] == values["Austria again", "Y0_14"] == (13.5, 14.0, -0.5)
    assert values["Austria", "Y15_24"] == (None, None, None)
