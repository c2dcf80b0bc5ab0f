-- needs: classified
-- Recorded days (any status) and late days per employee in August 2025.
SELECT e.employee_id, e.first_name, e.last_name,
       count(*) AS total_days_present,
       count(*) FILTER (WHERE a.status = 'L') AS total_days_late
FROM employees e
JOIN classified a ON a.employee_id = e.employee_id
WHERE a.att_date >= DATE '2025-08-01' AND a.att_date < DATE '2025-09-01'
GROUP BY e.employee_id, e.first_name, e.last_name
ORDER BY total_days_present DESC, employee_id
