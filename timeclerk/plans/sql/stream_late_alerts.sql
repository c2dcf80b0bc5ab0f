-- needs: classified
-- One alert per kept late record with minutes past the end of grace.
SELECT a.attendance_id, a.employee_id, a.att_date,
       CASE WHEN a.clock_in IS NOT NULL THEN greatest(0, date_sub('minute',
            CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60), a.clock_in)) END
         AS minutes_late
FROM classified a
LEFT JOIN employees e ON e.employee_id = a.employee_id
LEFT JOIN shifts s ON s.shift_id = e.shift_id
WHERE a.status = 'L'
