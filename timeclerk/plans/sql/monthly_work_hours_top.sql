-- needs: classified
-- Top 100 employees by attended hours in July 2025, rounded half away from zero.
SELECT employee_id, employee_name,
       CAST(CAST(sign(m) * ((200 * abs(m) + 60) // 120) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS work_hours
FROM (
  SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
         coalesce(sum(date_sub('minute', a.clock_in, a.clock_out)), 0) AS m
  FROM employees e
  LEFT JOIN classified a ON a.employee_id = e.employee_id AND a.status IN ('P', 'L', 'WFH')
       AND a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
  GROUP BY ALL
)
ORDER BY work_hours DESC, employee_id
LIMIT 100
