-- Every employee with a known shift on every working day of July 2025.
SELECT e.employee_id, CAST(t.d AS DATE) AS att_date, s.shift_id, s.shift_start, s.shift_end, s.grace_minutes
FROM employees e
JOIN shifts s ON s.shift_id = e.shift_id
CROSS JOIN generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
WHERE dayofweek(t.d) NOT IN (0, 6)
  AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
