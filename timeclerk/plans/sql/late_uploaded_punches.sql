-- Per device: punches received over an hour late, worst delay, first late arrival.
SELECT device_id,
       count(*) FILTER (WHERE date_sub('second', punch_ts, received_at) > 3600) AS late_punches,
       max(date_sub('minute', punch_ts, received_at)) AS max_delay_minutes,
       min(received_at) FILTER (WHERE date_sub('second', punch_ts, received_at) > 3600) AS first_late_received
FROM (SELECT DISTINCT * FROM clock_punches)
GROUP BY device_id
HAVING count(*) FILTER (WHERE date_sub('second', punch_ts, received_at) > 3600) > 0
