-- needs: classified
-- Classified records on weekends or holidays.
SELECT a.attendance_id, a.employee_id, a.att_date, a.status,
       CASE WHEN a.att_date IN (SELECT holiday_date FROM holidays) THEN 'holiday' ELSE 'weekend' END AS reason
FROM classified a
WHERE a.att_date IN (SELECT holiday_date FROM holidays) OR dayofweek(a.att_date) IN (0, 6)
