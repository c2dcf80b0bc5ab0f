-- needs: classified
-- Rostered and attended employees per shift and working day of July 2025: people count from
-- their hire date, inactive ones up to their last record on a working day of the month.
WITH roster AS (
  SELECT e.employee_id, e.shift_id, e.hire_date, lower(trim(e.status)) AS staff, CAST(t.d AS DATE) AS att_date
  FROM employees e JOIN shifts s ON s.shift_id = e.shift_id
  CROSS JOIN generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(t.d) NOT IN (0, 6) AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
), r AS (
  SELECT r.*, a.status, max(a.att_date) OVER (PARTITION BY r.employee_id) AS last_record
  FROM roster r LEFT JOIN classified a ON a.employee_id = r.employee_id AND a.att_date = r.att_date
), g AS (
  SELECT r.shift_id, r.att_date, count(*) AS rostered,
         count(*) FILTER (WHERE r.status IN ('P', 'L', 'WFH')) AS attended,
         count(*) FILTER (WHERE r.status = 'LEAVE') AS on_leave,
         count(*) FILTER (WHERE r.status = 'A') AS absent,
         count(*) FILTER (WHERE r.status IS NULL) AS no_record
  FROM r
  WHERE coalesce(r.hire_date <= r.att_date, true)
    AND (coalesce(r.staff, '') <> 'inactive' OR r.att_date <= r.last_record)
  GROUP BY r.shift_id, r.att_date
)
SELECT g.shift_id, s.shift_name, g.att_date, rostered, attended, on_leave, absent, no_record,
       CAST(CAST((20000 * attended + rostered) // (2 * rostered) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS coverage_pct
FROM g JOIN shifts s ON s.shift_id = g.shift_id
