-- needs: classified
-- Classified records dated before the employee's hire date.
SELECT a.attendance_id, a.employee_id, a.att_date, e.hire_date, a.status
FROM classified a JOIN employees e ON e.employee_id = a.employee_id
WHERE a.att_date < e.hire_date
