-- needs: classified
-- Employees under 80% rounded presence in July 2025, lowest first, top 100.
SELECT * FROM (
  SELECT em.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
         em.attended AS attended_days, em.total AS total_days,
         CAST(CAST((20000 * em.attended + em.total) // (2 * em.total) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS presence_pct
  FROM (
    SELECT employee_id, count(*) FILTER (WHERE status IN ('P', 'L', 'WFH')) AS attended, count(*) AS total
    FROM classified
    WHERE att_date >= DATE '2025-07-01' AND att_date < DATE '2025-08-01'
    GROUP BY employee_id
  ) em JOIN employees e ON e.employee_id = em.employee_id
)
WHERE presence_pct < 80
ORDER BY presence_pct, employee_id
LIMIT 100
