-- Rows read, written and rejected per lookup table.
WITH d AS (
  SELECT *, count(*) OVER (PARTITION BY department_id) AS n1,
         count(*) OVER (PARTITION BY lower(trim(department_name))) AS n2
  FROM departments
), d_ok AS (
  SELECT department_id FROM d
  WHERE department_id IS NOT NULL AND department_name IS NOT NULL AND n1 = 1 AND n2 = 1
    AND length(department_name) <= 100
), r AS (
  SELECT *, count(*) OVER (PARTITION BY role_id) AS n1,
         count(*) OVER (PARTITION BY lower(trim(role_name)), department_id) AS n2
  FROM job_roles
), s AS (
  SELECT *, count(*) OVER (PARTITION BY shift_id) AS n1,
         count(*) OVER (PARTITION BY lower(trim(shift_name))) AS n2
  FROM shifts
), h AS (
  SELECT *, count(*) OVER (PARTITION BY holiday_date) AS n1 FROM holidays
)
SELECT table_name, rows_read, rows_written, rows_read - rows_written AS rows_rejected FROM (
SELECT 'departments' AS table_name, count(*) AS rows_read,
       (SELECT count(*) FROM d_ok) AS rows_written
FROM d
UNION ALL
SELECT 'job_roles', count(*),
       count(*) FILTER (WHERE role_id IS NOT NULL AND role_name IS NOT NULL AND department_id IS NOT NULL
                        AND n1 = 1 AND n2 = 1 AND length(role_name) <= 100
                        AND department_id IN (SELECT department_id FROM d_ok))
FROM r
UNION ALL
SELECT 'shifts', count(*),
       count(*) FILTER (WHERE shift_id IS NOT NULL AND shift_name IS NOT NULL AND shift_start IS NOT NULL
                        AND shift_end IS NOT NULL AND grace_minutes IS NOT NULL AND n1 = 1 AND n2 = 1
                        AND grace_minutes >= 0 AND length(shift_name) <= 100)
FROM s
UNION ALL
SELECT 'holidays', count(*),
       count(*) FILTER (WHERE holiday_date IS NOT NULL AND name IS NOT NULL AND n1 = 1 AND length(name) <= 100)
FROM h
)
