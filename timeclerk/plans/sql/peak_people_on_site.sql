-- needs: punches
-- Most people on site at one moment of each day, and the first such moment.
WITH stays AS (
  SELECT punch_ts AS a, next_ts AS b
  FROM (
    SELECT direction, punch_ts, lead(direction) OVER w AS next_direction, lead(punch_ts) OVER w AS next_ts
    FROM punches WINDOW w AS (PARTITION BY employee_id ORDER BY punch_ts, punch_id)
  )
  WHERE direction = 'IN' AND next_direction = 'OUT' AND punch_ts < next_ts
), moments AS (
  SELECT a AS ts, 1 AS change FROM stays
  UNION ALL SELECT b, -1 FROM stays
  UNION ALL SELECT unnest(generate_series((SELECT date_trunc('day', min(a)) FROM stays),
                                          (SELECT max(b) FROM stays), INTERVAL 1 DAY)), 0
), counted AS (
  SELECT DISTINCT ts, sum(change) OVER (ORDER BY ts RANGE UNBOUNDED PRECEDING) AS people FROM moments
)
SELECT CAST(ts AS DATE) AS day, CAST(people AS BIGINT) AS peak_people, ts AS peak_ts
FROM counted
WHERE people > 0
QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE) ORDER BY people DESC, ts) = 1
