-- needs: punches
-- Punches with their time moved by how far the median delay of their device is from that
-- of the middle device, if that is more than a minute.
WITH delays AS (
  SELECT device_id, date_sub('second', punch_ts, received_at) AS delay FROM punches
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM delays
), devices AS (
  SELECT device_id, delay, row_number() OVER (ORDER BY delay) AS place, count(*) OVER () AS n
  FROM ranked WHERE place = (n + 1) // 2
), errors AS (
  SELECT device_id, delay - (SELECT delay FROM devices WHERE place = (n + 1) // 2) AS seconds FROM devices
), corrections AS (
  SELECT device_id, CASE WHEN abs(seconds) > 60 THEN seconds ELSE 0 END AS correction_seconds FROM errors
)
SELECT punch_id, employee_id, device_id, punch_ts + to_seconds(correction_seconds) AS punch_ts, direction, received_at,
       correction_seconds
FROM punches JOIN corrections USING (device_id)
