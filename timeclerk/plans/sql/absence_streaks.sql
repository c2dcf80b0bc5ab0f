-- needs: classified
-- Longest run of consecutive 2025 working days with status A per employee.
WITH days AS (
  SELECT CAST(t.d AS DATE) AS day, row_number() OVER (ORDER BY t.d) AS idx
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(t.d) NOT IN (0, 6) AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
), hits AS (
  SELECT DISTINCT a.employee_id, d.day, d.idx FROM classified a JOIN days d ON d.day = a.att_date
  WHERE a.status = 'A'
), runs AS (
  SELECT employee_id, g, count(*) AS n, min(day) AS s
  FROM (SELECT *, idx - row_number() OVER (PARTITION BY employee_id ORDER BY idx) AS g FROM hits)
  GROUP BY employee_id, g
)
SELECT employee_id, CAST(n AS INTEGER) AS longest_streak, s AS streak_start
FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY n DESC, s) AS r FROM runs)
WHERE r = 1
