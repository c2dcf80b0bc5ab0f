-- Latest correction per record (ties: highest id) and the record's correction count.
SELECT attendance_id, correction_id, employee_id, att_date, clock_in, clock_out, status, notes, changed_at, corrections
FROM (
  SELECT *, row_number() OVER (PARTITION BY attendance_id ORDER BY changed_at DESC, correction_id DESC) AS rn,
         count(*) OVER (PARTITION BY attendance_id) AS corrections
  FROM attendance_corrections
)
WHERE rn = 1
