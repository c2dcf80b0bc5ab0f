-- Every distinct raw record with its status cleaned or inferred.
SELECT a.attendance_id, a.employee_id, a.att_date, a.clock_in,
       coalesce(upper(trim(a.status)),
                CASE WHEN a.clock_in IS NULL THEN 'A'
                     WHEN a.clock_in > CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60)
                     THEN 'L' ELSE 'P' END) AS status
FROM (SELECT DISTINCT * FROM attendance) a
LEFT JOIN employees e ON e.employee_id = a.employee_id
LEFT JOIN shifts s ON s.shift_id = e.shift_id
