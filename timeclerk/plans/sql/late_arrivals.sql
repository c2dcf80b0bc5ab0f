-- needs: classified
-- July 2025 late records ranked by whole minutes past the end of grace.
SELECT employee_id, employee_name, att_date, clock_in_time, shift_start, grace_minutes, minutes_late
FROM (
  SELECT a.employee_id, e.first_name || ' ' || e.last_name AS employee_name, a.att_date,
         strftime(a.clock_in, '%H:%M:%S') AS clock_in_time,
         printf('%02d:%02d:%02d', s.shift_start // 3600, (s.shift_start % 3600) // 60, s.shift_start % 60) AS shift_start,
         s.grace_minutes,
         CASE WHEN a.clock_in IS NOT NULL THEN greatest(0, date_sub('minute',
              CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60), a.clock_in)) END
           AS minutes_late
  FROM classified a
  JOIN employees e ON e.employee_id = a.employee_id
  JOIN shifts s ON s.shift_id = e.shift_id
  WHERE a.status = 'L' AND a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
)
ORDER BY minutes_late DESC NULLS LAST, att_date DESC, employee_id
LIMIT 100
