-- needs: classified, punches
-- A record for each work day with an IN punch and no attendance record. The work day
-- begins six hours before the shift.
WITH dated AS (
  SELECT p.*, s.shift_start, s.shift_end, s.grace_minutes,
         CAST(p.punch_ts - to_seconds(s.shift_start) + INTERVAL 6 HOUR AS DATE) AS att_date
  FROM punches p
  JOIN employees e ON e.employee_id = p.employee_id
  JOIN shifts s ON s.shift_id = e.shift_id
), arrived AS (
  SELECT *, min(punch_ts) FILTER (WHERE direction = 'IN') OVER (PARTITION BY employee_id, att_date) AS clock_in
  FROM dated
), days AS (
  SELECT employee_id, att_date, clock_in, shift_start, shift_end, grace_minutes,
         max(punch_ts) FILTER (WHERE direction = 'OUT' AND punch_ts > clock_in) AS left_at
  FROM arrived
  WHERE clock_in IS NOT NULL
  GROUP BY ALL
)
SELECT (SELECT max(attendance_id) FROM classified) + row_number() OVER (ORDER BY att_date, employee_id) AS attendance_id,
       employee_id, att_date, clock_in,
       coalesce(left_at, CAST(att_date AS TIMESTAMP) + to_seconds(shift_end)) AS clock_out,
       CASE WHEN clock_in > CAST(att_date AS TIMESTAMP) + to_seconds(shift_start + 60 * grace_minutes)
            THEN 'L' ELSE 'P' END AS status,
       CAST(NULL AS VARCHAR) AS notes, CAST(NULL AS TIMESTAMP) AS recorded_at
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM classified c WHERE c.employee_id = d.employee_id AND c.att_date = d.att_date)
