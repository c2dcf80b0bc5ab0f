-- needs: punches
-- First IN and last OUT per employee and date of punch_ts.
SELECT employee_id, CAST(punch_ts AS DATE) AS att_date,
       min(punch_ts) FILTER (WHERE direction = 'IN') AS clock_in,
       max(punch_ts) FILTER (WHERE direction = 'OUT') AS clock_out,
       count(*) AS punches
FROM punches
GROUP BY employee_id, CAST(punch_ts AS DATE)
