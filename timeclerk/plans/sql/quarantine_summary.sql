-- Rows the attendance and punch loads reject, by table and reason.
WITH a AS (
  SELECT DISTINCT * FROM attendance
), af AS (
  SELECT a.*, upper(trim(a.status)) AS st,
         NOT (upper(trim(a.status)) IS NULL OR upper(trim(a.status)) IN ('P', 'L', 'A', 'WFH', 'LEAVE')) AS bad_status,
         a.employee_id NOT IN (SELECT employee_id FROM employees) AS unknown_employee,
         coalesce(length(a.notes) > 255, false) AS notes_too_long
  FROM a
), dup AS (
  SELECT count(*) AS n FROM (
    SELECT row_number() OVER (PARTITION BY employee_id, att_date ORDER BY recorded_at, attendance_id) AS rn
    FROM af WHERE NOT (bad_status OR unknown_employee OR notes_too_long)
  ) WHERE rn > 1
), p AS (
  SELECT DISTINCT * FROM clock_punches
), r AS (
  SELECT 'attendance' AS table_name, 'bad_status' AS reason, count(*) FILTER (WHERE bad_status) AS rows FROM af
  UNION ALL SELECT 'attendance', 'unknown_employee', count(*) FILTER (WHERE unknown_employee) FROM af
  UNION ALL SELECT 'attendance', 'notes_too_long', count(*) FILTER (WHERE notes_too_long) FROM af
  UNION ALL SELECT 'attendance', 'duplicate_day', n FROM dup
  UNION ALL SELECT 'clock_punches', 'unknown_employee',
         count(*) FILTER (WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employees)) FROM p
  UNION ALL SELECT 'clock_punches', 'bad_direction',
         count(*) FILTER (WHERE upper(trim(direction)) IS NULL OR upper(trim(direction)) NOT IN ('IN', 'OUT')) FROM p
)
SELECT table_name, reason, rows FROM r WHERE rows > 0
