-- needs: classified
-- Classified attendance plus an A record with a new consecutive id per July 2025 no-show.
WITH missing AS (
  SELECT e.employee_id, CAST(t.d AS DATE) AS att_date
  FROM employees e JOIN shifts s ON s.shift_id = e.shift_id
  CROSS JOIN generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(t.d) NOT IN (0, 6) AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
    AND NOT EXISTS (SELECT 1 FROM classified a WHERE a.employee_id = e.employee_id AND a.att_date = CAST(t.d AS DATE))
)
SELECT * FROM classified
UNION ALL
SELECT (SELECT max(attendance_id) FROM classified) + row_number() OVER (ORDER BY att_date, employee_id),
       employee_id, att_date, CAST(NULL AS TIMESTAMP), CAST(NULL AS TIMESTAMP), 'A', CAST(NULL AS VARCHAR),
       CAST(NULL AS TIMESTAMP)
FROM missing
