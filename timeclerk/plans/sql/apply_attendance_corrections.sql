-- needs: classified
-- Classified attendance with valid corrections replayed in (changed_at, correction_id) order.
WITH valid AS (
  SELECT c.attendance_id, c.correction_id, c.changed_at, c.clock_in, c.clock_out, c.notes,
         upper(trim(c.status)) AS st
  FROM attendance_corrections c
  WHERE c.attendance_id IN (SELECT attendance_id FROM classified)
    AND (upper(trim(c.status)) IS NULL OR upper(trim(c.status)) IN ('P', 'L', 'A', 'WFH', 'LEAVE'))
), ordered AS (
  SELECT *, row_number() OVER w AS rn, lag(clock_in) OVER w AS prev_in, lead(correction_id) OVER w AS nxt
  FROM valid WINDOW w AS (PARTITION BY attendance_id ORDER BY changed_at, correction_id)
), merged AS (
  SELECT a.attendance_id, a.employee_id, a.att_date, a.recorded_at, s.shift_start, s.shift_end, s.grace_minutes,
         o.attendance_id IS NOT NULL AS corrected,
         CASE WHEN o.attendance_id IS NULL THEN a.clock_in ELSE o.clock_in END AS clock_in,
         CASE WHEN o.attendance_id IS NULL THEN a.clock_out ELSE o.clock_out END AS clock_out,
         CASE WHEN o.attendance_id IS NULL THEN a.notes ELSE o.notes END AS notes,
         a.status AS old_status, o.st,
         CASE WHEN o.rn = 1 THEN a.clock_in ELSE o.prev_in END AS old_in
  FROM classified a
  LEFT JOIN ordered o ON o.attendance_id = a.attendance_id AND o.nxt IS NULL
  LEFT JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
), st AS (
  SELECT *,
         CASE WHEN NOT corrected THEN old_status
              WHEN st IS NULL OR (old_in IS NOT NULL AND clock_in IS NOT NULL AND old_in <> clock_in) THEN
                CASE WHEN clock_in IS NULL THEN 'A'
                     WHEN clock_in > CAST(att_date AS TIMESTAMP) + to_seconds(shift_start + grace_minutes * 60) THEN 'L'
                     ELSE 'P' END
              ELSE st END AS status
  FROM merged
)
SELECT attendance_id, employee_id, att_date, clock_in,
       CASE WHEN corrected THEN coalesce(clock_out, CASE WHEN status IN ('P', 'L', 'WFH')
                                                         THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END)
            ELSE clock_out END AS clock_out,
       status, notes, recorded_at
FROM st
