-- Departments 1 and 2 become 101 and 102 everywhere they are referenced.
SELECT 'departments' AS table_name,
       CASE department_id WHEN 1 THEN 101 WHEN 2 THEN 102 ELSE department_id END AS row_id,
       CASE department_id WHEN 1 THEN 101 WHEN 2 THEN 102 ELSE department_id END AS department_id
FROM departments
UNION ALL
SELECT 'job_roles', role_id, CASE department_id WHEN 1 THEN 101 WHEN 2 THEN 102 ELSE department_id END FROM job_roles
UNION ALL
SELECT 'employees', employee_id, CASE department_id WHEN 1 THEN 101 WHEN 2 THEN 102 ELSE department_id END FROM employees
