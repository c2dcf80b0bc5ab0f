-- Weekdays of July 2025 that are not holidays.
SELECT CAST(d AS DATE) AS day
FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
WHERE dayofweek(d) NOT IN (0, 6)
  AND CAST(d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
