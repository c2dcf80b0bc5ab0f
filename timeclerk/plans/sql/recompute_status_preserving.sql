-- needs: classified
-- As the full backfill, but WFH and LEAVE records stay as they are.
SELECT attendance_id, employee_id, att_date, clock_in,
       CASE WHEN status IN ('WFH', 'LEAVE') THEN clock_out
            ELSE coalesce(clock_out, CASE WHEN st IN ('P', 'L')
                                          THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END) END AS clock_out,
       CASE WHEN status IN ('WFH', 'LEAVE') THEN status ELSE st END AS status, notes, recorded_at
FROM (
  SELECT a.*, s.shift_end,
         CASE WHEN a.clock_in IS NULL THEN 'A'
              WHEN a.clock_in > CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60)
              THEN 'L' ELSE 'P' END AS st
  FROM classified a
  LEFT JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
)
