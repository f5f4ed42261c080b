"""Reference SQL (DuckDB dialect) for the equipment results; used by the tests."""

SLICES = """
s AS (
  SELECT slice_id, any_value(equipment_id) AS equipment_id, any_value(eventDate) AS eventDate,
    any_value(slice_start) AS slice_start, any_value(slice_end) AS slice_end,
    upper(trim(any_value(state))) AS state, any_value(duration_hours) AS duration_hours,
    any_value(loaded_at) AS loaded_at
  FROM equipment_slices GROUP BY slice_id)"""

EQUIPMENT_DAILY_STATE_HOURS_SQL = "WITH" + SLICES + """
SELECT equipment_id, eventDate, state, sum(duration_hours) AS hours, count(*) AS slices
FROM s GROUP BY equipment_id, eventDate, state"""

EQUIPMENT_LATE_LOADS_SQL = "WITH" + SLICES + """
, d AS (SELECT equipment_id, CAST(date_trunc('month', CAST(loaded_at AS DATE)) AS DATE) AS load_month,
          CAST(loaded_at AS DATE) - eventDate AS delay_days FROM s WHERE eventDate IS NOT NULL)
SELECT equipment_id, load_month, count(*) AS late_slices, CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM d WHERE delay_days > 7 GROUP BY equipment_id, load_month"""

EQUIPMENT_MONTHLY_UTILIZATION_SQL = "WITH" + SLICES + """
, g AS (SELECT equipment_id, CAST(date_trunc('month', eventDate) AS DATE) AS month,
          sum(duration_hours) AS total_hours,
          sum(CASE WHEN state = 'RUNNING' THEN duration_hours ELSE 0 END) AS running_hours
        FROM s WHERE eventDate IS NOT NULL AND duration_hours IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN total_hours <> 0 THEN running_hours / total_hours END AS utilization FROM g"""

EQUIPMENT_STATE_TRANSITIONS_SQL = "WITH" + SLICES + """
, t AS (SELECT equipment_id, lag(state) OVER (PARTITION BY equipment_id ORDER BY slice_start, slice_id)
          AS from_state, state AS to_state FROM s)
SELECT equipment_id, from_state, to_state, count(*) AS transitions FROM t
WHERE from_state IS NOT NULL GROUP BY 1, 2, 3"""

EQUIPMENT_SLICE_OVERLAPS_SQL = "WITH" + SLICES + """
, v AS (SELECT * FROM s WHERE slice_end IS NOT NULL AND slice_end > slice_start)
SELECT a.equipment_id, count(*) AS overlapping_pairs,
  sum(epoch_us(least(a.slice_end, b.slice_end)) - epoch_us(greatest(a.slice_start, b.slice_start)))
    / 3600000000.0 AS overlap_hours
FROM v a JOIN v b ON a.equipment_id = b.equipment_id AND a.slice_id < b.slice_id
  AND a.slice_start < b.slice_end AND b.slice_start < a.slice_end
GROUP BY a.equipment_id"""

EQUIPMENT_SLICE_SNAPSHOT_SQL = """SELECT * FROM equipment_slices
WHERE eventDate BETWEEN DATE '2021-10-01' AND DATE '2023-12-31'"""

EQUIPMENT_SLICE_MERGE_SQL = """SELECT DISTINCT ON (slice_id) slice_id, equipment_id, eventDate, slice_start,
  slice_end, state, duration_hours, site, loaded_at FROM equipment_slices"""

EQUIPMENT_SITE_DAILY_UTILIZATION_SQL = """WITH s AS (
  SELECT slice_id, any_value(site) AS site, any_value(eventDate) AS eventDate, any_value(equipment_id) AS equipment_id,
    upper(trim(any_value(state))) AS state, any_value(duration_hours) AS duration_hours
  FROM equipment_slices WHERE eventDate IS NOT NULL AND duration_hours IS NOT NULL GROUP BY slice_id),
g AS (SELECT site, eventDate, sum(duration_hours) AS total_hours,
        sum(CASE WHEN state = 'RUNNING' THEN duration_hours ELSE 0 END) AS running_hours,
        count(DISTINCT equipment_id) AS machines FROM s GROUP BY site, eventDate)
SELECT *, CASE WHEN total_hours <> 0 THEN running_hours / total_hours END AS utilization FROM g"""

EQUIPMENT_COVERAGE_SPANS_SQL = "WITH" + SLICES + """
, v AS (SELECT *, max(slice_end) OVER (PARTITION BY equipment_id ORDER BY slice_start, slice_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM s WHERE slice_end > slice_start AND equipment_id IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN slice_start <= reached THEN 0 ELSE 1 END)
        OVER (PARTITION BY equipment_id ORDER BY slice_start, slice_id) AS stretch FROM v),
g AS (SELECT equipment_id, stretch, min(slice_start) AS covered_from, max(slice_end) AS covered_to, count(*) AS slices
      FROM n GROUP BY equipment_id, stretch)
SELECT equipment_id, covered_from, covered_to, slices,
  (epoch_us(covered_from) - epoch_us(lag(covered_to) OVER (PARTITION BY equipment_id ORDER BY stretch))) / 3600000000.0 AS gap_hours
FROM g"""
