-- needs: classified
-- Minutes for every roster pair of July 2025, leave with clocks included.
SELECT r.employee_id, r.att_date,
       CAST(coalesce(CASE WHEN a.status IN ('P', 'L', 'WFH', 'LEAVE')
                          THEN date_sub('minute', a.clock_in, a.clock_out) END, 0) AS BIGINT) AS work_minutes
FROM (
  SELECT e.employee_id, CAST(t.d AS DATE) AS att_date
  FROM employees e JOIN shifts s ON s.shift_id = e.shift_id
  CROSS JOIN generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-31', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(t.d) NOT IN (0, 6) AND CAST(t.d AS DATE) NOT IN (SELECT holiday_date FROM holidays)
) r
LEFT JOIN classified a ON a.employee_id = r.employee_id AND a.att_date = r.att_date
