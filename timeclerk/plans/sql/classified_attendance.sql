-- Attendance load: copies dropped; bad status, unknown employee and long
-- notes rejected; the earliest-recorded valid record per employee-day kept;
-- statuses inferred from the shift deadline; clock-outs defaulted.
SELECT attendance_id, employee_id, att_date, clock_in,
       coalesce(clock_out,
                CASE WHEN status IN ('P', 'L', 'WFH')
                     THEN CAST(att_date AS TIMESTAMP) + to_seconds(shift_end) END) AS clock_out,
       status, notes, recorded_at
FROM (
  SELECT r.*,
         coalesce(st, CASE WHEN clock_in IS NULL THEN 'A'
                           WHEN clock_in > CAST(att_date AS TIMESTAMP)
                                          + to_seconds(shift_start + grace_minutes * 60) THEN 'L'
                           ELSE 'P' END) AS status2
  FROM (
    SELECT f.*, row_number() OVER (PARTITION BY employee_id, att_date
                                   ORDER BY recorded_at, attendance_id) AS rn
    FROM (
      SELECT a.attendance_id, a.employee_id, a.att_date, a.clock_in, a.clock_out, a.notes,
             a.recorded_at, upper(trim(a.status)) AS st,
             s.shift_start, s.shift_end, s.grace_minutes, e.employee_id AS known
      FROM (SELECT DISTINCT * FROM attendance) a
      LEFT JOIN employees e ON e.employee_id = a.employee_id
      LEFT JOIN shifts s ON s.shift_id = e.shift_id
    ) f
    WHERE (st IS NULL OR st IN ('P', 'L', 'A', 'WFH', 'LEAVE'))
      AND known IS NOT NULL
      AND coalesce(length(notes), 0) <= 255
  ) r
  WHERE rn = 1
) k(attendance_id, employee_id, att_date, clock_in, clock_out, notes, recorded_at, st,
    shift_start, shift_end, grace_minutes, known, rn, status)
