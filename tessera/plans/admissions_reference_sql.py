"""Reference SQL (DuckDB dialect) for the admissions results; used by the tests.

A CSV line is split with a regular expression over ``line || ','``: each
field is a double-quoted run (doubled quotes inside) or a run of non-commas,
followed by its comma. Enclosing quotes are then removed and doubled quotes
become one.
"""

from tessera.plans.population_reference_sql import POPULATION_BY_AGE_SQL

LINES = r"""
bodies AS (
  SELECT extract_id, fetched_at, string_split(body, chr(10)) AS parts FROM admission_extracts),
all_lines AS (
  SELECT extract_id, fetched_at, CAST(generate_subscripts(parts, 1) AS INTEGER) AS line_no,
         unnest(parts) AS raw FROM bodies),
numbered AS (
  SELECT extract_id, fetched_at, line_no, regexp_replace(raw, '\r$', '') AS line FROM all_lines),
split AS (
  SELECT extract_id, fetched_at, line_no, line,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS raw_fields
  FROM numbered WHERE line <> ''),
fields AS (
  SELECT extract_id, fetched_at, line_no, line, len(raw_fields) AS field_count,
         list_transform(raw_fields, lambda f: CASE
             WHEN f = '' OR f = '""' THEN NULL
             WHEN f LIKE '"%"' THEN replace(f[2:len(f) - 1], '""', '"')
             ELSE f END) AS v
  FROM split)"""

DATA = LINES + r""",
data AS (
  SELECT extract_id, fetched_at, line_no, line, field_count,
         v[1] AS country, v[2] AS indicator, v[3] AS date_text, v[4] AS year_week, v[5] AS value_text,
         v[6] AS source, v[7] AS url,
         CASE WHEN regexp_matches(v[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(v[3] AS DATE) END AS date,
         CASE WHEN regexp_matches(v[5], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(v[5] AS DOUBLE) END
           AS value
  FROM fields WHERE line_no > 1)"""

CURRENT = DATA + r""",
names AS (SELECT lower(country) AS lc, min(country) AS name FROM country_lookup WHERE country IS NOT NULL GROUP BY 1),
canon AS (
  SELECT d.*, coalesce(n.name, trim(d.country)) AS ccountry
  FROM data d LEFT JOIN names n ON lower(trim(d.country)) = n.lc WHERE d.date IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ccountry, indicator, date, source
                               ORDER BY fetched_at DESC, extract_id DESC, line_no DESC) AS rn FROM canon),
current AS (
  SELECT ccountry AS country, indicator, date, source, year_week, value, url, fetched_at FROM ranked WHERE rn = 1),
daily AS (
  SELECT country, indicator, date, sum(value) AS total, count(*) AS sources FROM current
  WHERE indicator IN ('Daily bed occupancy', 'Daily intensive care occupancy') GROUP BY 1, 2, 3)"""

ADMISSIONS_CSV_PARSE_SQL = "WITH" + DATA + """
SELECT extract_id, line_no, country, indicator, date_text AS date, year_week, value_text AS value, source, url
FROM data"""

ADMISSIONS_POSITIONAL_ROWS_SQL = "WITH" + LINES + """
SELECT extract_id, line_no, v[1] AS _c0, v[2] AS _c1, v[3] AS _c2, v[4] AS _c3, v[5] AS _c4, v[6] AS _c5, v[7] AS _c6
FROM fields"""

HOSPITAL_ADMISSIONS_INGEST_SQL = "WITH" + DATA + """
SELECT country, indicator, date, year_week, value, source, url FROM data"""

ADMISSIONS_REJECTED_ROWS_SQL = "WITH" + DATA + """
, marked AS (
  SELECT extract_id, line_no, line, date_text IS NOT NULL AND date IS NULL AS bad_date,
         value_text IS NOT NULL AND value IS NULL AS bad_value, field_count FROM data)
SELECT extract_id, line_no, line, bad_date, bad_value FROM marked
WHERE field_count <> 7 OR bad_date OR bad_value"""

ADMISSIONS_INCREMENTAL_UPSERT_SQL = "WITH" + CURRENT + """
SELECT country, indicator, date, source, year_week, value, url, fetched_at FROM current"""

ADMISSIONS_DAILY_OCCUPANCY_SQL = "WITH" + CURRENT + """
SELECT * FROM daily"""

ADMISSIONS_ROLLING_7DAY_SQL = "WITH" + CURRENT + """
SELECT country, indicator, date, total,
  avg(total) OVER w AS avg_7d, count(total) OVER w AS days
FROM daily WINDOW w AS (PARTITION BY country, indicator ORDER BY date
  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

ADMISSIONS_LATEST_PER_COUNTRY_SQL = "WITH" + CURRENT + """
, known AS (SELECT * FROM current WHERE value IS NOT NULL),
last AS (SELECT country, indicator, max(date) AS latest_date FROM known GROUP BY 1, 2)
SELECT k.country, k.indicator, l.latest_date, sum(k.value) AS value_total, count(*) AS sources
FROM known k JOIN last l ON k.country IS NOT DISTINCT FROM l.country AND k.indicator IS NOT DISTINCT FROM l.indicator
  AND k.date = l.latest_date
GROUP BY 1, 2, 3"""

ADMISSIONS_PER_MILLION_SQL = "WITH" + CURRENT + """
, pop AS (SELECT country, CASE WHEN regexp_matches(population, '^[0-9]+$') THEN TRY_CAST(population AS BIGINT) END
            AS population FROM country_lookup)
SELECT d.country, d.indicator, d.date, d.total, p.population,
  CASE WHEN p.population <> 0 THEN d.total / p.population * 1000000 END AS per_million
FROM daily d JOIN pop p ON d.country = p.country"""

ADMISSIONS_REPORTING_GAPS_SQL = "WITH" + CURRENT + """
, days AS (SELECT DISTINCT source, country, indicator, date FROM current
           WHERE indicator IN ('Daily bed occupancy', 'Daily intensive care occupancy')),
nxt AS (SELECT *, lead(date) OVER (PARTITION BY source, country, indicator ORDER BY date) AS next_date FROM days)
SELECT source, country, indicator, CAST(unnest(generate_series(date + 1, next_date - 1, INTERVAL 1 DAY)) AS DATE)
  AS missing_date
FROM nxt WHERE next_date - date > 1"""

ADMISSIONS_WEEKLY_RATES_SQL = "WITH" + CURRENT + """
SELECT country, indicator, year_week, avg(value) AS mean_rate, count(*) AS sources FROM current
WHERE indicator IN ('Weekly new admissions per 100k', 'Weekly new intensive care admissions per 100k')
GROUP BY 1, 2, 3"""

HOSPITAL_LOAD_BY_AGE_STRUCTURE_SQL = "WITH per_million AS (" + ADMISSIONS_PER_MILLION_SQL + "), by_age AS (" + POPULATION_BY_AGE_SQL + """),
ranked AS (
  SELECT country, indicator, per_million, date, row_number() OVER (PARTITION BY country, indicator ORDER BY per_million DESC, date) AS rn
  FROM per_million WHERE per_million IS NOT NULL)
SELECT a.country, age_group_65_79 + age_group_80_max AS share_65_plus, b.per_million AS peak_beds_per_million,
  b.date AS peak_beds_date, i.per_million AS peak_icu_per_million, i.date AS peak_icu_date
FROM by_age a
LEFT JOIN ranked b ON b.country = a.country AND b.rn = 1 AND b.indicator = 'Daily bed occupancy'
LEFT JOIN ranked i ON i.country = a.country AND i.rn = 1 AND i.indicator = 'Daily intensive care occupancy'"""
