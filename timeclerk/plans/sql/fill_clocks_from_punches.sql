-- needs: classified, punches
-- Kept records with missing clocks from the punches of their work day, which begins six
-- hours before the shift; then the rules for a missing status and clock-out.
WITH days AS (
  SELECT p.employee_id, CAST(p.punch_ts - to_seconds(s.shift_start) + INTERVAL 6 HOUR AS DATE) AS att_date,
         min(punch_ts) FILTER (WHERE direction = 'IN') AS first_in,
         max(punch_ts) FILTER (WHERE direction = 'IN') AS last_in,
         max(punch_ts) FILTER (WHERE direction = 'OUT') AS last_out
  FROM punches p
  JOIN employees e ON e.employee_id = p.employee_id
  JOIN shifts s ON s.shift_id = e.shift_id
  GROUP BY ALL
), supplied AS (
  SELECT a.*, upper(trim(a.status)) AS st, s.shift_start, s.shift_end, s.grace_minutes,
         coalesce(upper(trim(a.status)) IN ('P', 'L', 'WFH'), true) AS fills
  FROM (SELECT DISTINCT * FROM attendance) a
  JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
  WHERE a.attendance_id IN (SELECT attendance_id FROM classified)
), arrived AS (
  SELECT r.* EXCLUDE (clock_in), d.last_in, d.last_out,
         CASE WHEN r.clock_in IS NULL AND fills THEN d.first_in ELSE r.clock_in END AS clock_in
  FROM supplied r
  LEFT JOIN days d ON d.employee_id = r.employee_id AND d.att_date = r.att_date
), gone AS (
  SELECT * EXCLUDE (clock_out),
         CASE WHEN clock_out IS NULL AND fills AND last_out > clock_in AND (last_in IS NULL OR last_in <= last_out)
              THEN last_out ELSE clock_out END AS clock_out,
         CASE WHEN st IS NOT NULL THEN st
              WHEN clock_in IS NULL THEN 'A'
              WHEN clock_in > CAST(att_date AS TIMESTAMP) + to_seconds(shift_start + grace_minutes * 60) THEN 'L'
              ELSE 'P' END AS final_status
  FROM arrived
)
SELECT attendance_id, employee_id, att_date, clock_in,
       coalesce(clock_out, CASE WHEN final_status IN ('P', 'L', 'WFH')
                                THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END) AS clock_out,
       final_status AS status, notes, recorded_at
FROM gone
