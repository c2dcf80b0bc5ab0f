-- Every distinct raw record's clock-out after the default for attended statuses.
SELECT attendance_id, status,
       coalesce(clock_out, CASE WHEN status IN ('P', 'L', 'WFH')
                                THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END) AS clock_out
FROM (
  SELECT a.attendance_id, a.att_date, a.clock_out, s.shift_end,
         coalesce(upper(trim(a.status)),
                  CASE WHEN a.clock_in IS NULL THEN 'A'
                       WHEN a.clock_in > CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60)
                       THEN 'L' ELSE 'P' END) AS status
  FROM (SELECT DISTINCT * FROM attendance) a
  LEFT JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
)
