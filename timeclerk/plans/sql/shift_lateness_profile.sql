-- needs: classified
-- Clocked arrivals, late share and mean offset from shift start per shift and month.
SELECT s.shift_name, CAST(date_trunc('month', a.att_date) AS DATE) AS month,
       count(*) AS arrivals, count(*) FILTER (WHERE a.status = 'L') AS late,
       CAST(CAST((20000 * count(*) FILTER (WHERE a.status = 'L') + count(*)) // (2 * count(*)) AS DOUBLE) / 100
            AS DECIMAL(20,2)) AS late_pct,
       avg(date_sub('second', CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start), a.clock_in) / 60.0)::DOUBLE
         AS avg_minutes_past_start
FROM classified a
JOIN employees e ON e.employee_id = a.employee_id
JOIN shifts s ON s.shift_id = e.shift_id
WHERE a.clock_in IS NOT NULL
GROUP BY ALL
