-- Employees whose salary is zero or negative.
SELECT 'employees' AS table_name, 'check:salary>0' AS rule, CAST(employee_id AS VARCHAR) AS row_key,
       CAST(salary AS VARCHAR) AS value
FROM employees WHERE salary <= 0
