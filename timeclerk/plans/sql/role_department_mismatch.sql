-- Employees whose role belongs to another department.
SELECT e.employee_id, e.department_id, e.role_id, r.department_id AS role_department_id
FROM employees e JOIN job_roles r ON r.role_id = e.role_id
WHERE e.department_id <> r.department_id
