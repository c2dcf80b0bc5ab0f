-- needs: punches
-- Punches repeating the previous punch's direction within 120 seconds.
SELECT punch_id, prev_id AS previous_punch_id, employee_id, direction,
       date_sub('second', prev_ts, punch_ts) AS gap_seconds
FROM (
  SELECT *, lag(direction) OVER w AS prev_dir, lag(punch_ts) OVER w AS prev_ts, lag(punch_id) OVER w AS prev_id
  FROM punches WINDOW w AS (PARTITION BY employee_id ORDER BY punch_ts, punch_id)
)
WHERE direction = prev_dir AND date_sub('second', prev_ts, punch_ts) <= 120
