-- Per device and day: unreadable and unmatched badge punches.
SELECT device_id, CAST(punch_ts AS DATE) AS punch_date,
       count(*) FILTER (WHERE employee_id IS NULL) AS unreadable,
       count(*) FILTER (WHERE employee_id IS NOT NULL) AS unmatched
FROM (SELECT DISTINCT * FROM clock_punches)
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM employees)
GROUP BY ALL
