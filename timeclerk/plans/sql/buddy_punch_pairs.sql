-- needs: punches
-- Pairs with joint swipes (next punch at the device, same direction, ten seconds) on three days.
WITH followed AS (
  SELECT employee_id, direction, punch_ts,
         lead(employee_id) OVER w AS next_employee, lead(direction) OVER w AS next_direction, lead(punch_ts) OVER w AS next_ts
  FROM punches WINDOW w AS (PARTITION BY device_id ORDER BY punch_ts, punch_id)
)
SELECT least(employee_id, next_employee) AS employee_a, greatest(employee_id, next_employee) AS employee_b,
       count(DISTINCT CAST(punch_ts AS DATE)) AS days, count(*) AS swipes
FROM followed
WHERE next_employee <> employee_id AND next_direction = direction AND next_ts <= punch_ts + INTERVAL 10 SECOND
GROUP BY ALL
HAVING count(DISTINCT CAST(punch_ts AS DATE)) >= 3
