-- needs: classified
-- Attended minutes in July 2025 per employee, 0 if none.
SELECT e.employee_id,
       CAST(coalesce(sum(date_sub('minute', a.clock_in, a.clock_out)), 0) AS BIGINT) AS work_minutes
FROM employees e
LEFT JOIN classified a ON a.employee_id = e.employee_id AND a.status IN ('P', 'L', 'WFH')
     AND a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
GROUP BY e.employee_id
