-- needs: classified
-- Records marked absent on 2025-07-15 with department and role.
SELECT a.att_date, a.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       d.department_name, r.role_name
FROM classified a
JOIN employees e ON e.employee_id = a.employee_id
JOIN departments d ON d.department_id = e.department_id
JOIN job_roles r ON r.role_id = e.role_id
WHERE a.att_date = DATE '2025-07-15' AND a.status = 'A'
ORDER BY department_name NULLS FIRST, employee_name NULLS FIRST, employee_id
