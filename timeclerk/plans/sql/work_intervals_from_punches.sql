-- needs: punches
-- IN punches immediately followed by an OUT punch of the same employee.
SELECT employee_id, punch_id AS in_punch_id, punch_ts AS start_ts, next_ts AS end_ts,
       date_sub('minute', punch_ts, next_ts) AS minutes, CAST(punch_ts AS DATE) AS work_date
FROM (
  SELECT *, lead(direction) OVER w AS next_dir, lead(punch_ts) OVER w AS next_ts
  FROM punches WINDOW w AS (PARTITION BY employee_id ORDER BY punch_ts, punch_id)
)
WHERE direction = 'IN' AND next_dir = 'OUT'
