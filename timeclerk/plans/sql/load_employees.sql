-- Employees passing every check, status written as 'Active' or 'Inactive'.
WITH e AS (
  SELECT *, lower(trim(email)) AS em,
         count(*) FILTER (WHERE email IS NOT NULL) OVER (PARTITION BY lower(trim(email))) AS n_email,
         count(*) FILTER (WHERE phone IS NOT NULL) OVER (PARTITION BY phone) AS n_phone
  FROM employees
)
SELECT employee_id, first_name, last_name, email, phone, department_id, role_id, shift_id, hire_date, salary,
       CASE lower(trim(status)) WHEN 'active' THEN 'Active' ELSE 'Inactive' END AS status
FROM e
WHERE employee_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  AND phone IS NOT NULL AND department_id IS NOT NULL AND role_id IS NOT NULL AND shift_id IS NOT NULL
  AND hire_date IS NOT NULL AND salary IS NOT NULL AND status IS NOT NULL
  AND lower(trim(status)) IN ('active', 'inactive')
  AND salary > 0
  AND length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 120 AND length(phone) <= 20
  AND department_id IN (SELECT department_id FROM departments)
  AND role_id IN (SELECT role_id FROM job_roles)
  AND shift_id IN (SELECT shift_id FROM shifts)
  AND n_email = 1 AND n_phone = 1
