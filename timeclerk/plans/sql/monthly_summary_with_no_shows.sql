-- needs: classified
-- July 2025 status counts where roster days without a record count as absences.
WITH days AS (
  SELECT CAST(t.d AS DATE) AS day
  FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(t.d) NOT IN (0, 6) AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
), people AS (
  SELECT e.employee_id FROM employees e JOIN shifts s ON s.shift_id = e.shift_id
), counts AS (
  SELECT employee_id,
         count(*) FILTER (WHERE status = 'P') AS p, count(*) FILTER (WHERE status = 'L') AS l,
         count(*) FILTER (WHERE status = 'WFH') AS w, count(*) FILTER (WHERE status = 'LEAVE') AS v,
         count(*) FILTER (WHERE status = 'A') AS a
  FROM classified WHERE att_date >= DATE '2025-07-01' AND att_date < DATE '2025-08-01'
  GROUP BY employee_id
), ns AS (
  SELECT p.employee_id, count(*) AS n
  FROM people p CROSS JOIN days d
  WHERE NOT EXISTS (SELECT 1 FROM classified a WHERE a.employee_id = p.employee_id AND a.att_date = d.day)
  GROUP BY p.employee_id
)
SELECT p.employee_id,
       CAST(coalesce(c.p, 0) AS BIGINT) AS days_present, CAST(coalesce(c.l, 0) AS BIGINT) AS days_late,
       CAST(coalesce(c.w, 0) AS BIGINT) AS days_wfh, CAST(coalesce(c.v, 0) AS BIGINT) AS days_leave,
       CAST(coalesce(c.a, 0) AS BIGINT) AS days_absent, CAST(coalesce(ns.n, 0) AS BIGINT) AS no_show_days,
       CAST(coalesce(c.a, 0) + coalesce(ns.n, 0) AS BIGINT) AS absent_total,
       (SELECT count(*) FROM days) AS expected_days
FROM people p LEFT JOIN counts c USING (employee_id) LEFT JOIN ns USING (employee_id)
