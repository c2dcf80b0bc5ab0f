-- References that match no parent row.
SELECT DISTINCT * FROM (
  SELECT 'job_roles' AS table_name, 'fk:department_id' AS rule, CAST(role_id AS VARCHAR) AS row_key,
         CAST(department_id AS VARCHAR) AS value
  FROM job_roles WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
  UNION ALL
  SELECT 'employees', 'fk:department_id', CAST(employee_id AS VARCHAR), CAST(department_id AS VARCHAR)
  FROM employees WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
  UNION ALL
  SELECT 'employees', 'fk:role_id', CAST(employee_id AS VARCHAR), CAST(role_id AS VARCHAR)
  FROM employees WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM job_roles)
  UNION ALL
  SELECT 'employees', 'fk:shift_id', CAST(employee_id AS VARCHAR), CAST(shift_id AS VARCHAR)
  FROM employees WHERE shift_id IS NOT NULL AND shift_id NOT IN (SELECT shift_id FROM shifts)
  UNION ALL
  SELECT 'attendance', 'fk:employee_id', CAST(attendance_id AS VARCHAR), CAST(employee_id AS VARCHAR)
  FROM attendance WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees)
)
