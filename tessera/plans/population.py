"""Population by age group: clean a wide statistical table, pivot it, join countries.

The landed table has one row per ``<indicator>,<geo code>`` key and one text
column per year, with values such as '15.6 ', '15.6 p' (flagged) or ': '
(missing). The job keeps the six age-group shares of one year for two-letter
country codes, pivots them to one row per code and joins the country lookup.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_flagged_decimal, split_part_at, strip_pattern
from tessera.operators.reshape import pivot_sum
from tessera.operators.tables import write_csv
from tessera.plans.layout import Lake
from tessera.sources.files import read_landed_table, scan_csv, scan_delimited

# The six age groups published, as they appear in the indicator after 'PC_' is removed.
AGE_GROUPS = ["Y0_14", "Y15_24", "Y25_49", "Y50_64", "Y65_79", "Y80_MAX"]
# Output column for each age group, in the same order.
AGE_COLUMNS = ["age_group_0_14", "age_group_15_24", "age_group_25_49", "age_group_50_64",
               "age_group_65_79", "age_group_80_max"]
# Header of the key column in the statistical office's own files.
FILE_KEY = "indic_de,geo\\time"
LOOKUP_COLUMNS = ["country", "country_code_2_digit", "country_code_3_digit", "population"]


def year_column(df: DataFrame, year: int) -> str:
    """The column holding a year, matched after trimming its header ('y2019', '2019 ')."""
    for name in df.columns:
        if name.strip() in (str(year), f"y{year}"):
            return name
    raise ValueError(f"no column for year {year} in {df.columns}")


def population_cells(raw: DataFrame, key_col: str = "indic_geo", year: int = 2019) -> DataFrame:
    """One row per raw row: key, age group, country code and the cleaned share of the year."""
    key = F.col(f"`{key_col}`")
    cell = F.col(f"`{year_column(raw, year)}`")
    return raw.select(
        key.alias("raw_key"),
        strip_pattern(F.substring_index(key, ",", 1), "PC_").alias("age_group"),
        split_part_at(key, ",", 1).alias("country_code"),
        parse_flagged_decimal(cell, 4, 2).alias(f"percentage_{year}"),
    )


def pivot_by_code(cells: DataFrame, year: int = 2019) -> DataFrame:
    """Two-letter codes only, one row per code, one summed column per age group."""
    two_letter = cells.where(F.length("country_code") == 2)
    return pivot_sum(two_letter, ["country_code"], "age_group", f"percentage_{year}", AGE_GROUPS)


def population_by_age(cells: DataFrame, countries: DataFrame, year: int = 2019) -> DataFrame:
    """Pivoted shares joined to the lookup by exact two-letter code, ordered by country.

    The lookup is a country dimension (a few hundred rows at most); adaptive
    execution broadcasts it when its runtime size is under the threshold.
    """
    pivoted = pivot_by_code(cells, year)
    joined = pivoted.join(countries, pivoted["country_code"] == countries["country_code_2_digit"], "inner")
    cols = [countries[c] for c in LOOKUP_COLUMNS]
    ages = [pivoted[g].alias(a) for g, a in zip(AGE_GROUPS, AGE_COLUMNS)]
    return joined.select(*cols, *ages).orderBy("country")


def unmatched_codes(cells: DataFrame, countries: DataFrame) -> DataFrame:
    """Two-letter codes the lookup does not match exactly, with the raw rows each drops."""
    two_letter = cells.where(F.length("country_code") == 2)
    codes = countries.select(F.col("country_code_2_digit").alias("country_code"))
    missing = two_letter.join(codes, "country_code", "left_anti")
    return missing.groupBy("country_code").agg(F.count(F.lit(1)).alias("rows_dropped"))


def duplicate_lookup_codes(countries: DataFrame) -> DataFrame:
    """Two-letter codes held by more than one lookup row, with the country names."""
    grouped = (countries.where(F.col("country_code_2_digit").isNotNull())
               .groupBy("country_code_2_digit")
               .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("country")).alias("countries")))
    return grouped.where(F.col("rows") > 1)


def share_totals(by_age: DataFrame) -> DataFrame:
    """Per published country: the sum of its age-group shares and a plausibility flag."""
    present = sum(F.col(c).isNotNull().cast("int") for c in AGE_COLUMNS)
    summed = sum(F.coalesce(F.col(c), F.lit(0)) for c in AGE_COLUMNS)
    total = F.when(present > 0, summed)
    out = by_age.select("country", total.cast("decimal(17,2)").alias("share_total"),
                        present.cast("int").alias("groups_present"))
    plausible = (F.col("groups_present") == 6) & F.col("share_total").between(99.0, 101.0)
    return out.withColumn("plausible", F.coalesce(plausible, F.lit(False)))


def year_trend(raw: DataFrame, countries: DataFrame, years: range = range(2010, 2021), key_col: str = "indic_geo") -> DataFrame:
    """Per published country, age group and year: the share and its change since the first readable year."""
    key = F.col(f"`{key_col}`")
    cells = raw.select(
        strip_pattern(F.substring_index(key, ",", 1), "PC_").alias("age_group"), split_part_at(key, ",", 1).alias("country_code"),
        *[parse_flagged_decimal(F.col(f"`{year_column(raw, y)}`"), 4, 2).alias(str(y)) for y in years])
    wide = (cells.where(F.length("country_code") == 2).groupBy("country_code").pivot("age_group", AGE_GROUPS)
            .agg(*[F.sum(str(y)).alias(str(y)) for y in years]))
    shares = F.explode(F.array(*[
        F.struct(F.lit(g).alias("age_group"), F.lit(y).alias("year"), F.col(f"{g}_{y}").alias("share")) for g in AGE_GROUPS for y in years]))
    whole = (Window.partitionBy("country_code", "age_group").orderBy("year")
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    long = wide.select("country_code", shares.alias("s")).select("country_code", "s.*")
    changed = long.withColumn("change", F.col("share") - F.first("share", ignorenulls=True).over(whole))
    return (changed.join(countries, F.col("country_code") == F.col("country_code_2_digit"))
            .select("country", "age_group", "year", "share", "change"))


def indicators_wide(cells: DataFrame, year: int = 2019) -> DataFrame:
    """One row per geo code and one column for each indicator that occurs, with the year's value."""
    coded = cells.where(F.col("country_code") != "").withColumn("indicator", F.substring_index("raw_key", ",", 1))
    return coded.groupBy(F.col("country_code").alias("geo_code")).pivot("indicator").agg(F.sum(f"percentage_{year}"))


def regions_by_age(cells: DataFrame, countries: DataFrame, year: int = 2019) -> DataFrame:
    """Per country, region and age group: the region's share, its country's and the difference.

    A region is a geo code of more than two characters, and belongs to the
    countries listed under its first two. It has a row for each of the six
    age groups, with nulls where values are missing.
    """
    shares = pivot_sum(cells, ["country_code"], "age_group", f"percentage_{year}", AGE_GROUPS)
    regions = shares.where(F.length("country_code") > 2).withColumnRenamed("country_code", "region_code")
    national = shares.select(F.col("country_code").alias("_code"), *[F.col(g).alias(f"country_{g}") for g in AGE_GROUPS])
    named = countries.select("country", F.col("country_code_2_digit").alias("_listed"))
    home = F.substring("region_code", 1, 2)
    both = regions.join(named, home == F.col("_listed")).join(national, home == F.col("_code"), "left")
    groups = F.explode(F.array(*[
        F.struct(F.lit(g).alias("age_group"), F.col(g).alias("share"), F.col(f"country_{g}").alias("country_share")) for g in AGE_GROUPS]))
    return both.select("country", "region_code", groups.alias("g")).select(
        "country", "region_code", "g.*", (F.col("g.share") - F.col("g.country_share")).alias("difference"))


def land_statistics_files(raw: DataFrame, countries: DataFrame, folder: str) -> tuple[str, str]:
    """Writes the population table as the tab-separated file it is published as, and the lookup as CSV; gives their paths."""
    headers = {"indic_geo": FILE_KEY} | {c: f"{c[1:]} " for c in raw.columns if c.startswith("y") and c[1:].isdigit()}
    write_csv(raw.withColumnsRenamed(headers), f"{folder}/population.tsv", sep="\t")
    write_csv(countries, f"{folder}/country_lookup.csv")
    return f"{folder}/population.tsv", f"{folder}/country_lookup.csv"


def hospital_load_by_age(by_age: DataFrame, per_million: DataFrame) -> DataFrame:
    """Each published country's share of people over 65 beside its peak daily bed and intensive-care load.

    Of several days with the same peak the earliest is named.
    """
    def peak(indicator: str) -> Column:
        load = F.struct("per_million", (-F.unix_date("date")).alias("before"))
        return F.max(F.when((F.col("indicator") == indicator) & F.col("per_million").isNotNull(), load))

    peaks = per_million.groupBy(F.col("country").alias("_country")).agg(
        peak("Daily bed occupancy").alias("beds"), peak("Daily intensive care occupancy").alias("icu"))
    return by_age.join(peaks, F.col("country") == F.col("_country"), "left").select(
        "country", (F.col("age_group_65_79") + F.col("age_group_80_max")).alias("share_65_plus"),
        F.col("beds.per_million").alias("peak_beds_per_million"), F.date_from_unix_date(-F.col("beds.before")).alias("peak_beds_date"),
        F.col("icu.per_million").alias("peak_icu_per_million"), F.date_from_unix_date(-F.col("icu.before")).alias("peak_icu_date"))


# --- runnable jobs ---------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_landed_table(spark, data_dir, "population_raw"),
            read_landed_table(spark, data_dir, "country_lookup"))


def population_cells_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every population row split into age group and country code, with its cleaned 2019 share."""
    raw, _ = _inputs(spark, data_dir)
    return population_cells(raw)


def population_pivot_by_code_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 age-group shares pivoted to one row per two-letter code, ordered by code."""
    raw, _ = _inputs(spark, data_dir)
    return pivot_by_code(population_cells(raw)).orderBy("country_code")


def population_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the population-by-age table as CSV with a header and returns it."""
    raw, countries = _inputs(spark, data_dir)
    result = population_by_age(population_cells(raw), countries)
    write_csv(result, Lake.for_source(spark, data_dir).path("population", "population_by_age"))
    return result


def population_codes_unmatched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-letter population codes the country lookup does not match, with the rows dropped."""
    raw, countries = _inputs(spark, data_dir)
    return unmatched_codes(population_cells(raw), countries)


def country_lookup_duplicate_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-letter codes held by more than one country lookup row."""
    _, countries = _inputs(spark, data_dir)
    return duplicate_lookup_codes(countries)


def population_share_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published country, the sum of its age-group shares and whether it is close to 100."""
    raw, countries = _inputs(spark, data_dir)
    return share_totals(population_by_age(population_cells(raw), countries))


def population_year_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six age-group shares of every published country from 2010 to 2020."""
    return year_trend(*_inputs(spark, data_dir))


def population_indicators_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2019 values of every indicator in the table as columns, one row per geo code."""
    raw, _ = _inputs(spark, data_dir)
    return indicators_wide(population_cells(raw))


def population_regions_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each region's 2019 age structure departs from its country's, read from the published files."""
    folder = Lake.for_source(spark, data_dir).path("population", "files", uuid.uuid4().hex)
    population, lookup = land_statistics_files(*_inputs(spark, data_dir), folder)
    return regions_by_age(population_cells(scan_delimited(spark, population), FILE_KEY), scan_csv(spark, lookup))
