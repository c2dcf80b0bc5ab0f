-- needs: classified
-- Classified records whose clock-out precedes the clock-in.
SELECT attendance_id, employee_id, att_date, status, date_sub('minute', clock_in, clock_out) AS work_minutes
FROM classified
WHERE date_sub('minute', clock_in, clock_out) < 0
