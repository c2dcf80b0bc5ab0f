-- needs: classified
-- Total and per-head attended hours per department and month.
SELECT department_name, month,
       CAST(CAST(sign(m) * ((200 * abs(m) + 60) // 120) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS total_hours,
       employees,
       CAST(CAST(sign(m) * ((200 * abs(m) + 60 * employees) // (120 * employees)) AS DOUBLE) / 100 AS DECIMAL(20,2))
         AS hours_per_employee
FROM (
  SELECT d.department_name, CAST(date_trunc('month', a.att_date) AS DATE) AS month,
         sum(date_sub('minute', a.clock_in, a.clock_out)) AS m, count(DISTINCT a.employee_id) AS employees
  FROM classified a
  JOIN employees e ON e.employee_id = a.employee_id
  JOIN departments d ON d.department_id = e.department_id
  WHERE a.status IN ('P', 'L', 'WFH') AND a.clock_in IS NOT NULL AND a.clock_out IS NOT NULL
  GROUP BY ALL
)
