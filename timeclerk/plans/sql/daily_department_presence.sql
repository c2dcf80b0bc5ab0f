-- needs: classified
-- Per day and department in July 2025: records by status and in total.
SELECT a.att_date, d.department_name,
       count(*) FILTER (WHERE a.status = 'P') AS present,
       count(*) FILTER (WHERE a.status = 'L') AS late,
       count(*) FILTER (WHERE a.status = 'WFH') AS wfh,
       count(*) FILTER (WHERE a.status = 'LEAVE') AS on_leave,
       count(*) FILTER (WHERE a.status = 'A') AS absent,
       count(*) AS recorded
FROM classified a
JOIN employees e ON e.employee_id = a.employee_id
JOIN departments d ON d.department_id = e.department_id
WHERE a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
GROUP BY a.att_date, d.department_name
