-- needs: classified
-- Mean presence ratio and mean hours per role, July 2025, exact rounding.
WITH em AS (
  SELECT a.employee_id,
         count(*) FILTER (WHERE a.status IN ('P', 'L', 'WFH')) AS attended,
         count(*) AS total,
         sum(CASE WHEN a.status IN ('P', 'L', 'WFH') THEN date_sub('minute', a.clock_in, a.clock_out) ELSE 0 END) AS mins
  FROM classified a
  WHERE a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
  GROUP BY a.employee_id
), g AS (
  SELECT r.role_id, r.role_name, count(*) AS employees,
         sum(CAST(em.attended AS HUGEINT) * (72201776446800 // em.total)) * 100 AS pn,
         count(*) * CAST(72201776446800 AS HUGEINT) AS pd,
         sum(em.mins) AS hn, count(em.mins) * 60 AS hd
  FROM em JOIN employees e ON e.employee_id = em.employee_id
  JOIN job_roles r ON r.role_id = e.role_id
  GROUP BY r.role_id, r.role_name
)
SELECT role_id, role_name, employees,
       CAST(CAST(sign(pn) * ((200 * abs(pn) + pd) // (2 * pd)) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_presence_pct,
       CASE WHEN hd > 0 THEN
       CAST(CAST(sign(hn) * ((200 * abs(hn) + hd) // (2 * hd)) AS DOUBLE) / 100 AS DECIMAL(20,2)) END AS avg_hours
FROM g
ORDER BY role_id
