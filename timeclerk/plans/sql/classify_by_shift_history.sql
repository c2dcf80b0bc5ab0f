-- The attendance load with each record judged by the shift assigned for its day; without
-- an assignment the employee's current shift applies.
WITH valid AS (
  SELECT a.*, upper(trim(a.status)) AS st, e.shift_id AS current_shift
  FROM (SELECT DISTINCT * FROM attendance) a
  JOIN employees e ON e.employee_id = a.employee_id
  WHERE (upper(trim(a.status)) IS NULL OR upper(trim(a.status)) IN ('P', 'L', 'A', 'WFH', 'LEAVE'))
    AND coalesce(length(a.notes), 0) <= 255
), kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY employee_id, att_date ORDER BY recorded_at, attendance_id) = 1
), assigned AS (
  SELECT k.attendance_id, x.shift_id
  FROM kept k
  JOIN shift_assignments x ON x.employee_id = k.employee_id
   AND x.valid_from <= k.att_date AND (x.valid_to IS NULL OR x.valid_to >= k.att_date)
  QUALIFY row_number() OVER (PARTITION BY k.attendance_id ORDER BY x.valid_from DESC, x.assignment_id DESC) = 1
), judged AS (
  SELECT k.*, CASE WHEN a.attendance_id IS NULL THEN k.current_shift ELSE a.shift_id END AS day_shift
  FROM kept k LEFT JOIN assigned a ON a.attendance_id = k.attendance_id
), classified AS (
  SELECT j.*, s.shift_end,
         coalesce(st, CASE WHEN clock_in IS NULL THEN 'A'
                           WHEN clock_in > CAST(att_date AS TIMESTAMP)
                                           + to_seconds(s.shift_start + 60 * s.grace_minutes) THEN 'L'
                           ELSE 'P' END) AS final_status
  FROM judged j LEFT JOIN shifts s ON s.shift_id = j.day_shift
)
SELECT attendance_id, employee_id, att_date, clock_in,
       coalesce(clock_out, CASE WHEN final_status IN ('P', 'L', 'WFH')
                                THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END) AS clock_out,
       final_status AS status, notes, recorded_at, day_shift AS shift_id
FROM classified
