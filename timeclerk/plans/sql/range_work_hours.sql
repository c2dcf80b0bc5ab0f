-- needs: classified
-- Attended hours from 2025-07-01 to 2025-09-30 per employee.
SELECT employee_id,
       CAST(CAST(sign(m) * ((200 * abs(m) + 60) // 120) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS work_hours
FROM (
  SELECT e.employee_id, coalesce(sum(date_sub('minute', a.clock_in, a.clock_out)), 0) AS m
  FROM employees e
  LEFT JOIN classified a ON a.employee_id = e.employee_id AND a.status IN ('P', 'L', 'WFH')
       AND a.att_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
  GROUP BY ALL
)
