-- needs: punches
-- Punches, people, INs and OUTs per device and hour.
SELECT device_id, date_trunc('hour', punch_ts) AS hour, count(*) AS punches,
       count(DISTINCT employee_id) AS people,
       count(*) FILTER (WHERE direction = 'IN') AS ins, count(*) FILTER (WHERE direction = 'OUT') AS outs
FROM punches
GROUP BY ALL
