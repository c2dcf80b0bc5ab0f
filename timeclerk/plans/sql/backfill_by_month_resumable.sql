-- needs: classified
-- Month-by-month backfill: every status inferred again; clock-outs of P and L defaulted.
SELECT attendance_id, employee_id, att_date, clock_in,
       coalesce(clock_out, CASE WHEN st IN ('P', 'L') THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END)
         AS clock_out,
       st AS status, notes, recorded_at
FROM (
  SELECT a.*, s.shift_end,
         CASE WHEN a.clock_in IS NULL THEN 'A'
              WHEN a.clock_in > CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60)
              THEN 'L' ELSE 'P' END AS st
  FROM classified a
  LEFT JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
)
