-- Status values outside their allowed sets.
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, 'enum:status' AS rule, CAST(employee_id AS VARCHAR) AS row_key, status AS value
  FROM employees WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('ACTIVE', 'INACTIVE')
  UNION ALL
  SELECT 'attendance', 'enum:status', CAST(attendance_id AS VARCHAR), status
  FROM attendance WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('P', 'L', 'A', 'WFH', 'LEAVE')
)
