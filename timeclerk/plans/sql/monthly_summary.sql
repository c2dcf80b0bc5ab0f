-- needs: classified
-- Status counts for July 2025 per employee with a known department and role.
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       d.department_name, r.role_name,
       count(a.attendance_id) FILTER (WHERE a.status = 'P') AS days_present,
       count(a.attendance_id) FILTER (WHERE a.status = 'L') AS days_late,
       count(a.attendance_id) FILTER (WHERE a.status = 'WFH') AS days_wfh,
       count(a.attendance_id) FILTER (WHERE a.status = 'LEAVE') AS days_leave,
       count(a.attendance_id) FILTER (WHERE a.status = 'A') AS days_absent
FROM employees e
JOIN departments d ON d.department_id = e.department_id
JOIN job_roles r ON r.role_id = e.role_id
LEFT JOIN classified a ON a.employee_id = e.employee_id
     AND a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
GROUP BY ALL
ORDER BY department_name NULLS FIRST, employee_name NULLS FIRST, employee_id
