-- needs: classified
-- Roster pairs of July 2025 without any record.
SELECT r.employee_id, r.att_date, r.department_id
FROM (
  SELECT e.employee_id, e.department_id, CAST(t.d AS DATE) AS att_date
  FROM employees e JOIN shifts s ON s.shift_id = e.shift_id
  CROSS JOIN generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(t.d) NOT IN (0, 6) AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
) r
WHERE NOT EXISTS (SELECT 1 FROM classified a WHERE a.employee_id = r.employee_id AND a.att_date = r.att_date)
