"""Reference SQL (DuckDB dialect) stating what the sales results contain.

These queries restate each result's definition over the landed tables,
registered as views under their table names. The test suite runs them in
DuckDB and compares with the Spark jobs; they are a specification, not an
execution path.
"""

# Typed order lines: ids must be whole numbers (optionally '.0'), price a plain decimal.
TYPED_LINES = r"""
typed_lines AS (
  SELECT order_id,
    CASE WHEN regexp_matches(trim(customer_id), '^[+-]?[0-9]+(\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(customer_id), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_id,
    CASE WHEN regexp_matches(trim(product_id), '^[+-]?[0-9]+(\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(product_id), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS product_id,
    quantity,
    CASE WHEN regexp_matches(trim(price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
         THEN TRY_CAST(trim(price) AS DECIMAL(13,4)) END AS price,
    order_date,
    customer_id AS raw_customer_id
  FROM order_lines_raw)"""

# Latest version of each user id from usable customer payloads.
CUSTOMERS = r"""
user_arrays AS (
  SELECT payload_id, fetched_at, json_extract(body, '$[*]') AS arr
  FROM user_payloads
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END),
user_elements AS (
  SELECT payload_id, fetched_at, unnest(arr) AS el, generate_subscripts(arr, 1) - 1 AS element_no
  FROM user_arrays),
user_versions AS (
  SELECT CAST(json_extract(el, '$.id') AS BIGINT) AS id,
         json_extract_string(el, '$.name') AS name,
         json_extract_string(el, '$.username') AS username,
         json_extract_string(el, '$.email') AS email,
         json_extract_string(el, '$.address.city') AS city,
         json_extract_string(el, '$.address.geo.lat') AS lat,
         json_extract_string(el, '$.address.geo.lng') AS lng,
         fetched_at, payload_id, element_no
  FROM user_elements
  WHERE json_type(el, '$.id') IN ('UBIGINT', 'BIGINT')),
customers AS (
  SELECT id, name, username, email, city, lat, lng FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, payload_id DESC,
                                 element_no DESC) AS rn
    FROM user_versions) WHERE rn = 1)"""

# Latest usable weather response per coordinate text pair.
OBSERVATIONS = r"""
weather_ok AS (
  SELECT * FROM weather_payloads
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
observations AS (
  SELECT lat, lng,
         json_extract_string(body, '$.main.pressure') AS Pressure,
         TRY_CAST(json_extract_string(body, '$.main.temp') AS DECIMAL(10,4)) AS Temperature,
         json_extract_string(body, '$.main.humidity') AS humidity,
         json_extract_string(body, '$.wind.speed') AS Wind_speed,
         requested_at AS observed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY lat, lng ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM weather_ok) WHERE rn = 1)"""

ENRICHED = r"""
enriched AS (
  SELECT c.id, c.name, c.username, c.email, c.city, c.lat, c.lng,
         o.humidity, o.Temperature, o.Pressure, o.Wind_speed
  FROM customers c LEFT JOIN observations o
    ON c.lat = o.lat AND c.lng = o.lng AND c.lat <> '' AND c.lng <> '')"""

DATASET = r"""
dataset AS (
  SELECT l.order_id, l.customer_id, l.product_id, l.quantity, l.price, l.order_date,
         e.name, e.username, e.email, e.city, e.lat, e.lng,
         e.humidity, e.Temperature, e.Pressure, e.Wind_speed,
         CASE WHEN regexp_matches(trim(l.quantity), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN TRY_CAST(trim(l.quantity) AS DECIMAL(24,8)) END AS qty,
         CASE WHEN regexp_matches(l.order_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$')
              THEN TRY_CAST(regexp_extract(l.order_date, '^([0-9]{4})', 1) || '-'
                   || lpad(regexp_extract(l.order_date, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-'
                   || lpad(regexp_extract(l.order_date, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0')
                   AS DATE) END AS odate
  FROM typed_lines l JOIN enriched e ON l.customer_id = e.id),
ds AS (
  SELECT *, qty * price AS amount,
         CAST(month(odate) AS INTEGER) AS Month, CAST(quarter(odate) AS INTEGER) AS Quarter,
         CAST(year(odate) AS INTEGER) AS Year
  FROM dataset)"""

WITH_ALL = "WITH" + ",".join([TYPED_LINES, CUSTOMERS, OBSERVATIONS, ENRICHED, DATASET]) + "\n"

CLEAN_SALES_LOAD_SQL = "WITH" + TYPED_LINES + """
SELECT order_id, customer_id, product_id, quantity, price, order_date FROM typed_lines"""

CUSTOMER_DIMENSION_SQL = "WITH" + CUSTOMERS + "\nSELECT * FROM customers"

WEATHER_OBSERVATIONS_SQL = "WITH" + OBSERVATIONS + "\nSELECT * FROM observations"

CUSTOMER_WEATHER_SQL = "WITH" + ",".join([CUSTOMERS, OBSERVATIONS, ENRICHED]) + "\nSELECT * FROM enriched"

SALES_DATASET_SQL = WITH_ALL + """SELECT order_id, customer_id, product_id, quantity, price, order_date,
  name, username, email, city, lat, lng, humidity, Temperature, Pressure, Wind_speed,
  CAST(amount AS DOUBLE) AS sale_amount FROM ds"""

JOINED_ROW_COUNT_SQL = WITH_ALL + "SELECT count(*) AS row_count FROM ds"

SALES_PER_CUSTOMER_SQL = WITH_ALL + """SELECT customer_id, name, CAST(sum(amount) AS DOUBLE) AS Total_sale
FROM ds GROUP BY customer_id, name"""

AVG_QUANTITY_PER_PRODUCT_SQL = WITH_ALL + """SELECT product_id,
  CAST(sum(qty) AS DOUBLE) / count(qty) AS Average_quantity_per_product
FROM ds GROUP BY product_id ORDER BY product_id NULLS FIRST"""

QUANTITY_PER_CUSTOMER_PRODUCT_SQL = WITH_ALL + """SELECT customer_id, product_id,
  CAST(sum(qty) AS DOUBLE) AS Total_quantity FROM ds GROUP BY customer_id, product_id"""

TOP_PRODUCTS_PER_CUSTOMER_SQL = WITH_ALL + """, pairs AS (
  SELECT customer_id, product_id, CAST(sum(qty) AS DOUBLE) AS Total_quantity
  FROM ds GROUP BY customer_id, product_id)
SELECT customer_id, product_id AS Top_selling_product_id, Total_quantity FROM (
  SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY Total_quantity DESC NULLS LAST) AS r
  FROM pairs) WHERE r = 1"""

PRODUCT_SALES_BY_MONTH_SQL = WITH_ALL + """SELECT product_id, Month, Year,
  CAST(sum(amount) AS DOUBLE) AS Sale_per_month FROM ds GROUP BY product_id, Month, Year"""

PRODUCT_SALES_BY_QUARTER_SQL = WITH_ALL + """SELECT product_id, Quarter, Year,
  CAST(sum(amount) AS DOUBLE) AS Sale_per_quarter FROM ds GROUP BY product_id, Quarter, Year"""

TOTAL_SALES_BY_MONTH_SQL = WITH_ALL + """SELECT Month, Year,
  CAST(sum(amount) AS DOUBLE) AS Total_Sale_per_month FROM ds GROUP BY Month, Year"""

TOTAL_SALES_BY_QUARTER_SQL = WITH_ALL + """SELECT Quarter, Year,
  CAST(sum(amount) AS DOUBLE) AS Total_Sale_per_quarter FROM ds GROUP BY Quarter, Year"""

QUARTERLY_SALES_ABOVE_TEMPERATURE_SQL = WITH_ALL + """SELECT Quarter, Year,
  CAST(sum(amount) AS DOUBLE) AS Total_Sale_per_quarter FROM ds WHERE Temperature > 265
GROUP BY Quarter, Year"""

SALES_BY_CITY_MONTH_SQL = WITH_ALL + """SELECT city, Year, Month, CAST(sum(amount) AS DOUBLE) AS total_sale,
  count(*) AS lines FROM ds GROUP BY city, Year, Month"""

SALES_BY_TEMPERATURE_BAND_SQL = WITH_ALL + """SELECT CAST(floor(Temperature / 10) * 10 AS INTEGER) AS band_start,
  CAST(sum(amount) AS DOUBLE) AS total_sale, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM ds GROUP BY 1"""

CUSTOMER_LIFETIME_SUMMARY_SQL = WITH_ALL + """SELECT customer_id, min(odate) AS first_order_date,
  max(odate) AS last_order_date, count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(sum(amount) AS DOUBLE) AS total_sale FROM ds GROUP BY customer_id"""

PRODUCT_CUSTOMER_REACH_SQL = WITH_ALL + """SELECT product_id, count(DISTINCT customer_id) AS customers,
  count(*) AS lines, CAST(sum(qty) AS DOUBLE) AS total_quantity, CAST(sum(amount) AS DOUBLE) AS total_sale
FROM ds GROUP BY product_id"""

TOP_CUSTOMERS_BY_SALES_SQL = WITH_ALL + """, per_customer AS (
  SELECT customer_id, name, CAST(sum(amount) AS DOUBLE) AS Total_sale FROM ds GROUP BY customer_id, name),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY round(Total_sale, 2) DESC) AS INTEGER) AS sales_rank
  FROM per_customer WHERE Total_sale IS NOT NULL)
SELECT customer_id, name, Total_sale, sales_rank FROM ranked WHERE sales_rank <= 20"""

MONTHLY_TOP_PRODUCTS_SQL = WITH_ALL + """, by_month AS (
  SELECT product_id, Month, Year, CAST(sum(amount) AS DOUBLE) AS Sale_per_month
  FROM ds GROUP BY product_id, Month, Year),
ranked AS (
  SELECT Year, Month, product_id, Sale_per_month,
    CAST(dense_rank() OVER (PARTITION BY Year, Month ORDER BY round(Sale_per_month, 2) DESC) AS INTEGER)
      AS sales_rank
  FROM by_month WHERE Month IS NOT NULL AND Year IS NOT NULL AND Sale_per_month IS NOT NULL)
SELECT * FROM ranked WHERE sales_rank <= 10"""

MONTH_OVER_MONTH_GROWTH_SQL = WITH_ALL + """, m AS (
  SELECT Year, Month, CAST(sum(amount) AS DOUBLE) AS total_sale FROM ds
  WHERE Month IS NOT NULL GROUP BY Year, Month)
SELECT a.Year, a.Month, a.total_sale, b.total_sale AS prev_total,
  CASE WHEN b.total_sale <> 0 THEN (a.total_sale - b.total_sale) / b.total_sale END AS growth
FROM m a LEFT JOIN m b ON b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1"""

CUSTOMER_MONTHLY_RUNNING_TOTAL_SQL = WITH_ALL + """, m AS (
  SELECT customer_id, Year, Month, sum(amount) AS exact FROM ds WHERE odate IS NOT NULL
  GROUP BY customer_id, Year, Month)
SELECT customer_id, Year, Month, CAST(exact AS DOUBLE) AS month_total,
  CAST(sum(exact) OVER (PARTITION BY customer_id ORDER BY Year, Month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM m"""

ORPHAN_ORDER_LINES_SQL = "WITH" + ",".join([TYPED_LINES, CUSTOMERS]) + r"""
, typed AS (SELECT * FROM typed_lines)
SELECT order_id, customer_id, product_id, raw_customer_id,
  CASE WHEN customer_id IS NULL THEN 'unreadable_id' ELSE 'unknown_customer' END AS reason
FROM typed WHERE customer_id IS NULL OR customer_id NOT IN (SELECT id FROM customers)"""

USER_PAYLOAD_ELEMENTS_SQL = r"""WITH user_arrays AS (
  SELECT payload_id, fetched_at, json_extract(body, '$[*]') AS arr
  FROM user_payloads WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END),
els AS (SELECT payload_id, fetched_at, unnest(arr) AS el, generate_subscripts(arr, 1) - 1 AS element_no
        FROM user_arrays)
SELECT payload_id, fetched_at, CAST(element_no AS INTEGER) AS element_no,
  CASE WHEN json_type(el, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(el, '$.id') AS BIGINT) END AS id,
  json_extract_string(el, '$.name') AS name, json_extract_string(el, '$.username') AS username,
  json_extract_string(el, '$.email') AS email, json_extract_string(el, '$.address.street') AS street,
  json_extract_string(el, '$.address.suite') AS suite, json_extract_string(el, '$.address.city') AS city,
  json_extract_string(el, '$.address.zipcode') AS zipcode, json_extract_string(el, '$.address.geo.lat') AS lat,
  json_extract_string(el, '$.address.geo.lng') AS lng, json_extract_string(el, '$.phone') AS phone,
  json_extract_string(el, '$.website') AS website, json_extract_string(el, '$.company.name') AS company_name
FROM els"""

WEATHER_PAYLOAD_FIELDS_SQL = r"""SELECT request_id, lat, lng, requested_at,
  TRY_CAST(json_extract_string(body, '$.coord.lon') AS DOUBLE) AS coord_lon,
  TRY_CAST(json_extract_string(body, '$.main.pressure') AS DOUBLE) AS pressure,
  TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) AS temp,
  TRY_CAST(json_extract_string(body, '$.main.humidity') AS DOUBLE) AS humidity,
  TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed
FROM weather_payloads WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END"""

CUSTOMERS_WITHOUT_WEATHER_SQL = "WITH" + ",".join([CUSTOMERS, OBSERVATIONS, ENRICHED]) + r"""
SELECT e.id, e.lat, e.lng,
  CASE WHEN e.lat IS NULL OR e.lat = '' OR e.lng IS NULL OR e.lng = '' THEN 'no_coordinate'
       WHEN NOT EXISTS (SELECT 1 FROM observations o WHERE o.lat = e.lat AND o.lng = e.lng) THEN 'no_observation'
       ELSE 'empty_measures' END AS reason
FROM enriched e
WHERE e.Temperature IS NULL AND e.humidity IS NULL AND e.Pressure IS NULL AND e.Wind_speed IS NULL"""

CUSTOMER_EMAIL_CONFLICTS_SQL = "WITH" + CUSTOMERS + r"""
, pairs AS (SELECT DISTINCT lower(trim(email)) AS email_normalised, id FROM customers WHERE email IS NOT NULL)
SELECT email_normalised, count(*) AS customers, list_sort(list(id)) AS ids
FROM pairs GROUP BY email_normalised HAVING count(*) >= 2"""

WEATHER_REQUEST_URLS_SQL = "WITH" + CUSTOMERS + r"""
SELECT lat, lng, 'https://weather.service.invalid/data/2.5/weather?lat='
  || replace(url_encode(lat), '%20', '+') || '&lon=' || replace(url_encode(lng), '%20', '+') AS url,
  count(*) AS customers
FROM customers WHERE lat IS NOT NULL AND lat <> '' AND lng IS NOT NULL AND lng <> '' GROUP BY lat, lng"""

ORDER_DATE_EXPR = r"""CASE WHEN regexp_matches(order_date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$')
  THEN TRY_CAST(regexp_extract(order_date, '^([0-9]{4})', 1) || '-'
       || lpad(regexp_extract(order_date, '^[0-9]{4}-([0-9]{1,2})', 1), 2, '0') || '-'
       || lpad(regexp_extract(order_date, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), 2, '0') AS DATE) END"""

DEC_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"
INT_RE = r"'^[+-]?[0-9]+(\.0*)?$'"

SALES_DATA_QUALITY_REPORT_SQL = f"""WITH r AS (SELECT * FROM order_lines_raw),
f AS (
  SELECT 'customer_id' AS field, customer_id AS v,
    regexp_matches(trim(customer_id), {INT_RE})
      AND TRY_CAST(regexp_extract(trim(customer_id), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL AS ok FROM r
  UNION ALL SELECT 'product_id', product_id, regexp_matches(trim(product_id), {INT_RE})
      AND TRY_CAST(regexp_extract(trim(product_id), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL FROM r
  UNION ALL SELECT 'quantity', quantity, regexp_matches(trim(quantity), {DEC_RE})
      AND TRY_CAST(trim(quantity) AS DECIMAL(24,8)) IS NOT NULL FROM r
  UNION ALL SELECT 'price', price, regexp_matches(trim(price), {DEC_RE})
      AND TRY_CAST(trim(price) AS DECIMAL(13,4)) IS NOT NULL FROM r
  UNION ALL SELECT 'order_date', order_date, ({ORDER_DATE_EXPR}) IS NOT NULL FROM r)
SELECT field, count(*) AS lines,
  count(*) FILTER (WHERE v IS NULL OR trim(v) = '') AS missing,
  count(*) FILTER (WHERE NOT (v IS NULL OR trim(v) = '') AND NOT coalesce(ok, false)) AS unreadable
FROM f GROUP BY field"""

DUPLICATE_ORDER_LINES_SQL = """SELECT order_id, customer_id, product_id, quantity, price, order_date,
  source_file, landed_at, count(*) AS copies FROM order_lines_raw
GROUP BY ALL HAVING count(*) >= 2"""

ORDER_CALENDAR_PARTS_SQL = f"""WITH g AS (SELECT order_date, count(*) AS lines FROM order_lines_raw GROUP BY order_date),
p AS (SELECT order_date, {ORDER_DATE_EXPR} AS parsed_date, lines FROM g)
SELECT order_date, parsed_date, CAST(month(parsed_date) AS INTEGER) AS Month,
  CAST(quarter(parsed_date) AS INTEGER) AS Quarter, CAST(year(parsed_date) AS INTEGER) AS Year, lines FROM p"""

LATE_ORDER_LINES_SQL = f"""WITH p AS (
  SELECT CAST(date_trunc('month', CAST(landed_at AS DATE)) AS DATE) AS land_month,
    CAST(landed_at AS DATE) - ({ORDER_DATE_EXPR}) AS delay_days FROM order_lines_raw)
SELECT land_month, count(*) AS lines, count(*) FILTER (WHERE delay_days > 30) AS late_lines,
  CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM p WHERE delay_days IS NOT NULL GROUP BY land_month"""

PRODUCT_SALES_TREND_SQL = WITH_ALL + """, m AS (
  SELECT product_id, Month, Year, CAST(sum(amount) AS DOUBLE) AS y FROM ds GROUP BY product_id, Month, Year),
p AS (SELECT product_id, (Year - 2022) * 12 + Month - 1 AS t, y FROM m
      WHERE Month IS NOT NULL AND Year IS NOT NULL AND y IS NOT NULL),
g AS (SELECT product_id, count(*) AS months, covar_pop(y, t) AS cxy, var_pop(t) AS vx, var_pop(y) AS vy,
        avg(t) AS mx, avg(y) AS my FROM p GROUP BY product_id HAVING count(*) >= 6)
SELECT product_id, months, cxy / vx AS slope, my - cxy / vx * mx AS intercept,
  CASE WHEN vy > 0 THEN cxy * cxy / (vx * vy) END AS r2 FROM g"""

SALES_STREAM_INGEST_SQL = "WITH" + TYPED_LINES.replace("FROM order_lines_raw)", """,
    source_file, landed_at
  FROM (SELECT DISTINCT * FROM order_lines_raw))""") + """
SELECT order_id, customer_id, product_id, quantity, price, order_date, source_file, landed_at FROM typed_lines"""

SALES_STREAM_MONTHLY_TOTALS_SQL = "WITH" + ",".join([
    TYPED_LINES.replace("FROM order_lines_raw)", "FROM (SELECT DISTINCT * FROM order_lines_raw))"), CUSTOMERS]) + f"""
, j AS (
  SELECT CASE WHEN regexp_matches(trim(l.quantity), {DEC_RE}) THEN TRY_CAST(trim(l.quantity) AS DECIMAL(24,8)) END
           * l.price AS amount,
         {ORDER_DATE_EXPR.replace("order_date", "l.order_date")} AS d
  FROM typed_lines l JOIN customers c ON l.customer_id = c.id)
SELECT CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month,
  CAST(sum(amount) AS DOUBLE) AS total_sale, count(*) AS lines FROM j GROUP BY 1, 2"""

SALES_INCREMENTAL_UPSERT_SQL = "WITH" + TYPED_LINES.replace("FROM order_lines_raw)", """,
    source_file, landed_at, price AS price_text
  FROM (SELECT DISTINCT * FROM order_lines_raw))""") + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY landed_at DESC, source_file DESC NULLS LAST,
    quantity DESC NULLS LAST, price_text DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS rn
  FROM typed_lines WHERE product_id IS NOT NULL)
SELECT order_id, product_id, customer_id, quantity, price, order_date, source_file, landed_at
FROM ranked WHERE rn = 1"""

CUSTOMER_PROFILE_HISTORY_SQL = "WITH" + CUSTOMERS + """
, ordered AS (
  SELECT *, lag(struct_pack(name, username, email, city, lat, lng)) OVER w AS prev
  FROM user_versions WINDOW w AS (PARTITION BY id ORDER BY fetched_at, payload_id, element_no)),
starts AS (
  SELECT * FROM ordered
  WHERE prev IS NULL OR prev IS DISTINCT FROM struct_pack(name, username, email, city, lat, lng))
SELECT id, name, username, email, city, lat, lng, fetched_at AS valid_from,
  lead(fetched_at) OVER w AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY id ORDER BY fetched_at, payload_id, element_no)"""

CUSTOMER_ORDER_RECENCY_SQL = WITH_ALL + """, c AS (SELECT * FROM ds WHERE odate IS NOT NULL),
r AS (SELECT max(odate) AS ref FROM c)
SELECT customer_id, max(odate) AS last_order_date, CAST(any_value(ref) - max(odate) AS INTEGER) AS days_since_last_order,
  count(DISTINCT CASE WHEN ref - odate < 90 THEN order_id END) AS orders_recent,
  CAST(sum(CASE WHEN ref - odate < 90 THEN amount END) AS DOUBLE) AS sales_recent
FROM c, r GROUP BY customer_id"""

APPROX_HEAVY_HITTER_PRODUCTS_SQL = WITH_ALL + """, n AS (SELECT count(*) AS total FROM ds)
SELECT product_id, count(*) AS est_lines, count(*) / any_value(total) AS share
FROM ds, n GROUP BY product_id HAVING count(*) >= 0.01 * any_value(total)"""

CUSTOMER_WEATHER_REFRESH_SCHEDULE_SQL = "WITH" + ",".join([CUSTOMERS, OBSERVATIONS]) + """
, coords AS (SELECT lat, lng, count(*) AS customers FROM customers
             WHERE lat IS NOT NULL AND lat <> '' AND lng IS NOT NULL AND lng <> '' GROUP BY lat, lng),
cutoff AS (SELECT max(requested_at) AS t FROM weather_payloads),
j AS (SELECT c.lat, c.lng, c.customers, o.observed_at,
        CASE WHEN o.observed_at IS NULL THEN 'missing'
             WHEN o.observed_at < (SELECT t FROM cutoff) - INTERVAL 720 HOURS THEN 'stale' END AS reason
      FROM coords c LEFT JOIN observations o ON c.lat = o.lat AND c.lng = o.lng)
SELECT lat, lng, reason, observed_at, customers FROM j WHERE reason IS NOT NULL"""

WEATHER_LOOKUP_RETRY_SQL = "WITH" + CUSTOMERS + """
, coords AS (SELECT DISTINCT lat, lng FROM customers
             WHERE lat IS NOT NULL AND lat <> '' AND lng IS NOT NULL AND lng <> ''),
att AS (SELECT lat, lng, http_status, requested_at,
          row_number() OVER (PARTITION BY lat, lng ORDER BY requested_at, request_id) AS attempt,
          coalesce(http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS ok
        FROM weather_payloads),
per AS (SELECT lat, lng, min(attempt) FILTER (WHERE ok AND attempt <= 3) AS resolved,
          least(count(*), 3) AS available FROM att GROUP BY lat, lng),
tried AS (SELECT c.lat, c.lng, p.resolved, coalesce(p.resolved, p.available, 0) AS attempts
          FROM coords c LEFT JOIN per p ON c.lat = p.lat AND c.lng = p.lng)
SELECT t.lat, t.lng, t.attempts, CAST(t.resolved AS INTEGER) AS resolved_round, a.http_status, a.requested_at,
  t.resolved IS NOT NULL AS usable
FROM tried t LEFT JOIN att a ON t.lat = a.lat AND t.lng = a.lng AND a.attempt = t.attempts"""

CUSTOMER_RETENTION_COHORTS_SQL = WITH_ALL + """, c AS (
  SELECT *, date_trunc('month', min(odate) OVER (PARTITION BY customer_id)) AS cohort FROM ds WHERE odate IS NOT NULL),
g AS (
  SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, odate) AS INTEGER) AS months_since,
    count(DISTINCT customer_id) AS customers, CAST(sum(amount) AS DOUBLE) AS total_sale FROM c GROUP BY 1, 2),
s AS (SELECT CAST(cohort AS DATE) AS cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, months_since, cohort_size, customers, customers / cohort_size AS retention, total_sale
FROM g JOIN s USING (cohort_month)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = WITH_ALL + """, items AS (
  SELECT DISTINCT order_id, product_id FROM ds WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
  orders * (SELECT count(DISTINCT order_id) FROM items) / (x.n * y.n) AS lift
FROM pairs JOIN sold x ON x.product_id = product_a JOIN sold y ON y.product_id = product_b"""

MONTHLY_SALES_RESTATED_SQL = WITH_ALL + f""", latest AS ({SALES_INCREMENTAL_UPSERT_SQL}),
now AS (
  SELECT {ORDER_DATE_EXPR} AS d,
    CASE WHEN regexp_matches(trim(quantity), {DEC_RE}) THEN TRY_CAST(trim(quantity) AS DECIMAL(24,8)) END * price AS amount
  FROM latest WHERE customer_id IN (SELECT id FROM customers)),
both_kinds AS (
  SELECT Year, Month, 1 AS delivered, amount FROM ds WHERE product_id IS NOT NULL
  UNION ALL SELECT CAST(year(d) AS INTEGER), CAST(month(d) AS INTEGER), 0, amount FROM now)
SELECT Year, Month, count(*) FILTER (WHERE delivered = 1) AS delivered_lines,
  count(*) FILTER (WHERE delivered = 0) AS current_lines,
  CAST(sum(amount) FILTER (WHERE delivered = 1) AS DOUBLE) AS delivered_total,
  CAST(sum(amount) FILTER (WHERE delivered = 0) AS DOUBLE) AS current_total
FROM both_kinds GROUP BY Year, Month"""

WEATHER_AT_ORDER_TIME_SQL = WITH_ALL + """, seen AS (
  SELECT * FROM weather_history
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END),
asked AS (SELECT DISTINCT lat, lng, odate FROM ds WHERE lat <> '' AND lng <> '' AND odate IS NOT NULL),
found AS (
  SELECT a.lat, a.lng, a.odate, s.observed_at, s.body, row_number() OVER (
    PARTITION BY a.lat, a.lng, a.odate ORDER BY s.observed_at DESC, s.observation_id DESC) AS rn
  FROM asked a JOIN seen s ON a.lat = s.lat AND a.lng = s.lng AND CAST(s.observed_at AS DATE) <= a.odate)
SELECT order_id, customer_id, product_id, ds.odate AS order_date, CAST(amount AS DOUBLE) AS sale_amount, observed_at,
  json_extract_string(body, '$.main.humidity') AS humidity,
  TRY_CAST(json_extract_string(body, '$.main.temp') AS DECIMAL(10,4)) AS Temperature,
  json_extract_string(body, '$.main.pressure') AS Pressure, json_extract_string(body, '$.wind.speed') AS Wind_speed
FROM ds LEFT JOIN found f ON ds.lat = f.lat AND ds.lng = f.lng AND ds.odate = f.odate AND rn = 1"""
