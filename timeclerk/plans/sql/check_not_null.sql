-- NULLs in required columns of the six source tables.
SELECT DISTINCT * FROM (
  SELECT 'departments' AS table_name, 'not_null:department_id' AS rule, CAST(department_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM departments WHERE department_id IS NULL
  UNION ALL SELECT 'departments' AS table_name, 'not_null:department_name' AS rule, CAST(department_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM departments WHERE department_name IS NULL
  UNION ALL SELECT 'job_roles' AS table_name, 'not_null:role_id' AS rule, CAST(role_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM job_roles WHERE role_id IS NULL
  UNION ALL SELECT 'job_roles' AS table_name, 'not_null:role_name' AS rule, CAST(role_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM job_roles WHERE role_name IS NULL
  UNION ALL SELECT 'job_roles' AS table_name, 'not_null:department_id' AS rule, CAST(role_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM job_roles WHERE department_id IS NULL
  UNION ALL SELECT 'shifts' AS table_name, 'not_null:shift_id' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shifts WHERE shift_id IS NULL
  UNION ALL SELECT 'shifts' AS table_name, 'not_null:shift_name' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shifts WHERE shift_name IS NULL
  UNION ALL SELECT 'shifts' AS table_name, 'not_null:shift_start' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shifts WHERE shift_start IS NULL
  UNION ALL SELECT 'shifts' AS table_name, 'not_null:shift_end' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shifts WHERE shift_end IS NULL
  UNION ALL SELECT 'shifts' AS table_name, 'not_null:grace_minutes' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM shifts WHERE grace_minutes IS NULL
  UNION ALL SELECT 'holidays' AS table_name, 'not_null:holiday_date' AS rule, CAST(holiday_date AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM holidays WHERE holiday_date IS NULL
  UNION ALL SELECT 'holidays' AS table_name, 'not_null:name' AS rule, CAST(holiday_date AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM holidays WHERE name IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:employee_id' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE employee_id IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:first_name' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE first_name IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:last_name' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE last_name IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:email' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE email IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:phone' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE phone IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:department_id' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE department_id IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:role_id' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE role_id IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:shift_id' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE shift_id IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:hire_date' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE hire_date IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:salary' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE salary IS NULL
  UNION ALL SELECT 'employees' AS table_name, 'not_null:status' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM employees WHERE status IS NULL
  UNION ALL SELECT 'attendance' AS table_name, 'not_null:attendance_id' AS rule, CAST(attendance_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM attendance WHERE attendance_id IS NULL
  UNION ALL SELECT 'attendance' AS table_name, 'not_null:employee_id' AS rule, CAST(attendance_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM attendance WHERE employee_id IS NULL
  UNION ALL SELECT 'attendance' AS table_name, 'not_null:att_date' AS rule, CAST(attendance_id AS VARCHAR) AS row_key, CAST(NULL AS VARCHAR) AS value FROM attendance WHERE att_date IS NULL
)
