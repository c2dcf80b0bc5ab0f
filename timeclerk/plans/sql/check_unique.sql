-- Key values held by two or more rows (strings trimmed, case ignored).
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
