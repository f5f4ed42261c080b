"""Reference SQL (DuckDB dialect) for the population results; used by the tests."""

CELLS = r"""
cells AS (
  SELECT indic_geo AS raw_key,
    replace(split_part(indic_geo, ',', 1), 'PC_', '') AS age_group,
    CASE WHEN strpos(indic_geo, ',') > 0 THEN string_split(indic_geo, ',')[2] END AS country_code,
    CASE WHEN regexp_matches(trim(regexp_replace(y2019, '[a-z]', '', 'g')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(regexp_replace(y2019, '[a-z]', '', 'g')) AS DECIMAL(4,2)) END AS percentage_2019
  FROM population_raw)"""

PIVOT = r"""
pivoted AS (
  SELECT country_code,
    sum(percentage_2019) FILTER (WHERE age_group = 'Y0_14') AS Y0_14,
    sum(percentage_2019) FILTER (WHERE age_group = 'Y15_24') AS Y15_24,
    sum(percentage_2019) FILTER (WHERE age_group = 'Y25_49') AS Y25_49,
    sum(percentage_2019) FILTER (WHERE age_group = 'Y50_64') AS Y50_64,
    sum(percentage_2019) FILTER (WHERE age_group = 'Y65_79') AS Y65_79,
    sum(percentage_2019) FILTER (WHERE age_group = 'Y80_MAX') AS Y80_MAX
  FROM cells WHERE length(country_code) = 2 GROUP BY country_code)"""

BY_AGE = r"""
by_age AS (
  SELECT c.country, c.country_code_2_digit, c.country_code_3_digit, c.population,
    CAST(p.Y0_14 AS DECIMAL(14,2)) AS age_group_0_14, CAST(p.Y15_24 AS DECIMAL(14,2)) AS age_group_15_24,
    CAST(p.Y25_49 AS DECIMAL(14,2)) AS age_group_25_49, CAST(p.Y50_64 AS DECIMAL(14,2)) AS age_group_50_64,
    CAST(p.Y65_79 AS DECIMAL(14,2)) AS age_group_65_79, CAST(p.Y80_MAX AS DECIMAL(14,2)) AS age_group_80_max
  FROM pivoted p JOIN country_lookup c ON p.country_code = c.country_code_2_digit)"""

POPULATION_CELLS_CLEAN_SQL = "WITH" + CELLS + "\nSELECT * FROM cells"

POPULATION_PIVOT_BY_CODE_SQL = "WITH" + CELLS + "," + PIVOT + "\nSELECT * FROM pivoted ORDER BY country_code"

POPULATION_BY_AGE_SQL = ("WITH" + CELLS + "," + PIVOT + "," + BY_AGE
                         + "\nSELECT * FROM by_age ORDER BY country COLLATE \"C\"")

POPULATION_CODES_UNMATCHED_SQL = "WITH" + CELLS + r"""
SELECT country_code, count(*) AS rows_dropped FROM cells
WHERE length(country_code) = 2
  AND country_code NOT IN (SELECT country_code_2_digit FROM country_lookup WHERE country_code_2_digit IS NOT NULL)
GROUP BY country_code"""

COUNTRY_LOOKUP_DUPLICATE_CODES_SQL = r"""SELECT country_code_2_digit, count(*) AS rows,
  list_sort(list(country)) AS countries
FROM country_lookup WHERE country_code_2_digit IS NOT NULL
GROUP BY country_code_2_digit HAVING count(*) > 1"""

POPULATION_SHARE_TOTALS_SQL = "WITH" + CELLS + "," + PIVOT + "," + BY_AGE + r"""
, t AS (
  SELECT country,
    (CASE WHEN age_group_0_14 IS NULL THEN 0 ELSE 1 END + CASE WHEN age_group_15_24 IS NULL THEN 0 ELSE 1 END
     + CASE WHEN age_group_25_49 IS NULL THEN 0 ELSE 1 END + CASE WHEN age_group_50_64 IS NULL THEN 0 ELSE 1 END
     + CASE WHEN age_group_65_79 IS NULL THEN 0 ELSE 1 END + CASE WHEN age_group_80_max IS NULL THEN 0 ELSE 1 END)
      AS groups_present,
    coalesce(age_group_0_14, 0) + coalesce(age_group_15_24, 0) + coalesce(age_group_25_49, 0)
      + coalesce(age_group_50_64, 0) + coalesce(age_group_65_79, 0) + coalesce(age_group_80_max, 0) AS s
  FROM by_age)
SELECT country, CAST(CASE WHEN groups_present > 0 THEN s END AS DECIMAL(17,2)) AS share_total,
  CAST(groups_present AS INTEGER) AS groups_present,
  coalesce(groups_present = 6 AND s BETWEEN 99.0 AND 101.0, false) AS plausible
FROM t"""

# One year of the trend: the published table of that year, with one row per age group.
_ONE_YEAR = "SELECT * FROM (WITH" + CELLS + "," + PIVOT + "," + BY_AGE + """
SELECT country, country_code_2_digit AS code, 2019 AS year, unnest(['Y0_14', 'Y15_24', 'Y25_49', 'Y50_64', 'Y65_79', 'Y80_MAX']) AS age_group,
  unnest([age_group_0_14, age_group_15_24, age_group_25_49, age_group_50_64, age_group_65_79, age_group_80_max]) AS share
FROM by_age)"""

POPULATION_YEAR_TREND_SQL = ("WITH t AS (" + " UNION ALL ".join(_ONE_YEAR.replace("2019", str(y)) for y in range(2010, 2021)) + """)
SELECT country, age_group, year, share, share - (
  SELECT min_by(b.share, b.year) FROM t b
  WHERE b.country = t.country AND b.code = t.code AND b.age_group = t.age_group AND b.share IS NOT NULL) AS change
FROM t""")

POPULATION_REGIONS_BY_AGE_SQL = f"""
WITH {CELLS},
shares AS (SELECT country_code, age_group, sum(percentage_2019) AS share FROM cells GROUP BY country_code, age_group),
regions AS (SELECT DISTINCT country_code AS region_code FROM cells WHERE length(country_code) > 2),
age_groups AS (SELECT unnest(['Y0_14', 'Y15_24', 'Y25_49', 'Y50_64', 'Y65_79', 'Y80_MAX']) AS age_group)
SELECT l.country, r.region_code, g.age_group, s.share, c.share AS country_share, s.share - c.share AS difference
FROM regions r
JOIN country_lookup l ON l.country_code_2_digit = left(r.region_code, 2)
CROSS JOIN age_groups g
LEFT JOIN shares s ON s.country_code = r.region_code AND s.age_group = g.age_group
LEFT JOIN shares c ON c.country_code = left(r.region_code, 2) AND c.age_group = g.age_group"""
