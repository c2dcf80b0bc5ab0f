-- needs: classified
-- Attended minutes beyond the scheduled shift length per employee and month.
WITH x AS (
  SELECT a.employee_id, CAST(date_trunc('month', a.att_date) AS DATE) AS month,
         date_sub('minute', a.clock_in, a.clock_out) AS m,
         CAST(((s.shift_end - s.shift_start) % 86400 + 86400) % 86400 / 60 AS BIGINT) AS sched
  FROM classified a
  JOIN employees e ON e.employee_id = a.employee_id
  JOIN shifts s ON s.shift_id = e.shift_id
  WHERE a.status IN ('P', 'L', 'WFH') AND date_sub('minute', a.clock_in, a.clock_out) >= 0
)
SELECT employee_id, month, count(*) AS worked_days, sum(m) AS worked_minutes, sum(sched) AS scheduled_minutes,
       sum(greatest(0, m - sched)) AS overtime_minutes,
       CAST(CAST((200 * sum(greatest(0, m - sched)) + 60) // 120 AS DOUBLE) / 100 AS DECIMAL(20,2)) AS overtime_hours
FROM x
GROUP BY employee_id, month
