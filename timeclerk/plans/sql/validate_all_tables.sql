-- Every integrity rule in one violation report.
SELECT DISTINCT * FROM (
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
SELECT 'departments' AS table_name, 'unique:department_id' AS rule, CAST(department_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM departments WHERE department_id IS NOT NULL GROUP BY CAST(department_id AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'departments' AS table_name, 'unique:department_name' AS rule, lower(trim(department_name)) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM departments WHERE department_name IS NOT NULL GROUP BY lower(trim(department_name)) HAVING count(*) > 1
UNION ALL
SELECT 'job_roles' AS table_name, 'unique:role_id' AS rule, CAST(role_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM job_roles WHERE role_id IS NOT NULL GROUP BY CAST(role_id AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'job_roles' AS table_name, 'unique:role_name+department_id' AS rule, lower(trim(role_name)) || '|' || CAST(department_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM job_roles WHERE role_name IS NOT NULL AND department_id IS NOT NULL GROUP BY lower(trim(role_name)), CAST(department_id AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'shifts' AS table_name, 'unique:shift_id' AS rule, CAST(shift_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM shifts WHERE shift_id IS NOT NULL GROUP BY CAST(shift_id AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'shifts' AS table_name, 'unique:shift_name' AS rule, lower(trim(shift_name)) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM shifts WHERE shift_name IS NOT NULL GROUP BY lower(trim(shift_name)) HAVING count(*) > 1
UNION ALL
SELECT 'holidays' AS table_name, 'unique:holiday_date' AS rule, CAST(holiday_date AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM holidays WHERE holiday_date IS NOT NULL GROUP BY CAST(holiday_date AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'unique:employee_id' AS rule, CAST(employee_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM employees WHERE employee_id IS NOT NULL GROUP BY CAST(employee_id AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'unique:email' AS rule, lower(trim(email)) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM employees WHERE email IS NOT NULL GROUP BY lower(trim(email)) HAVING count(*) > 1
UNION ALL
SELECT 'employees' AS table_name, 'unique:phone' AS rule, lower(trim(phone)) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM employees WHERE phone IS NOT NULL GROUP BY lower(trim(phone)) HAVING count(*) > 1
UNION ALL
SELECT 'attendance' AS table_name, 'unique:attendance_id' AS rule, CAST(attendance_id AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM attendance WHERE attendance_id IS NOT NULL GROUP BY CAST(attendance_id AS VARCHAR) HAVING count(*) > 1
UNION ALL
SELECT 'attendance' AS table_name, 'unique:employee_id+att_date' AS rule, CAST(employee_id AS VARCHAR) || '|' || CAST(att_date AS VARCHAR) AS row_key, CAST(count(*) AS VARCHAR) AS value FROM attendance WHERE employee_id IS NOT NULL AND att_date IS NOT NULL GROUP BY CAST(employee_id AS VARCHAR), CAST(att_date AS VARCHAR) HAVING count(*) > 1
)
UNION ALL
SELECT * FROM (
SELECT 'employees' AS table_name, 'check:salary>0' AS rule, CAST(employee_id AS VARCHAR) AS row_key,
       CAST(salary AS VARCHAR) AS value
FROM employees WHERE salary <= 0
)
UNION ALL
SELECT * FROM (
SELECT DISTINCT * FROM (
  SELECT 'employees' AS table_name, 'enum:status' AS rule, CAST(employee_id AS VARCHAR) AS row_key, status AS value
  FROM employees WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('ACTIVE', 'INACTIVE')
  UNION ALL
  SELECT 'attendance', 'enum:status', CAST(attendance_id AS VARCHAR), status
  FROM attendance WHERE status IS NOT NULL AND upper(trim(status)) NOT IN ('P', 'L', 'A', 'WFH', 'LEAVE')
)
)
UNION ALL
SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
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
)
)
