-- Row counts when inactive employees are removed with their attendance.
WITH gone AS (SELECT employee_id FROM employees WHERE lower(trim(status)) = 'inactive')
SELECT 'employees' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM gone)) AS rows_deleted,
       count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM gone)) AS rows_after
FROM employees
UNION ALL
SELECT 'attendance', count(*), count(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM gone)),
       count(*) FILTER (WHERE employee_id NOT IN (SELECT employee_id FROM gone))
FROM attendance
