-- Text values longer than their declared length.
SELECT DISTINCT * FROM (
  SELECT 'departments' AS table_name, 'length:department_name' AS rule, CAST(department_id AS VARCHAR) AS row_key, CAST(length(department_name) AS VARCHAR) AS value FROM departments WHERE length(department_name) > 100
  UNION ALL SELECT 'job_roles' AS table_name, 'length:role_name' AS rule, CAST(role_id AS VARCHAR) AS row_key, CAST(length(role_name) AS VARCHAR) AS value FROM job_roles WHERE length(role_name) > 100
  UNION ALL SELECT 'shifts' AS table_name, 'length:shift_name' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(length(shift_name) AS VARCHAR) AS value FROM shifts WHERE length(shift_name) > 100
  UNION ALL SELECT 'holidays' AS table_name, 'length:name' AS rule, CAST(holiday_date AS VARCHAR) AS row_key, CAST(length(name) AS VARCHAR) AS value FROM holidays WHERE length(name) > 100
  UNION ALL SELECT 'employees' AS table_name, 'length:first_name' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(first_name) AS VARCHAR) AS value FROM employees WHERE length(first_name) > 100
  UNION ALL SELECT 'employees' AS table_name, 'length:last_name' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(last_name) AS VARCHAR) AS value FROM employees WHERE length(last_name) > 100
  UNION ALL SELECT 'employees' AS table_name, 'length:email' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(email) AS VARCHAR) AS value FROM employees WHERE length(email) > 120
  UNION ALL SELECT 'employees' AS table_name, 'length:phone' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(length(phone) AS VARCHAR) AS value FROM employees WHERE length(phone) > 20
  UNION ALL SELECT 'attendance' AS table_name, 'length:notes' AS rule, CAST(attendance_id AS VARCHAR) AS row_key, CAST(length(notes) AS VARCHAR) AS value FROM attendance WHERE length(notes) > 255
)
