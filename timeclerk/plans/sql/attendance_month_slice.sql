-- needs: classified
-- July 2025 rows of the monthly view, by hours (NULL last), no limit.
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       2025 AS y, 7 AS m,
       count(*) FILTER (WHERE a.status = 'P') AS P_days,
       count(*) FILTER (WHERE a.status = 'L') AS L_days,
       count(*) FILTER (WHERE a.status = 'WFH') AS WFH_days,
       count(*) FILTER (WHERE a.status = 'LEAVE') AS LEAVE_days,
       count(*) FILTER (WHERE a.status = 'A') AS A_days,
       CAST(CAST(sign(sum(CASE WHEN a.status IN ('P', 'L', 'WFH') THEN date_sub('minute', a.clock_in, a.clock_out) ELSE 0 END))
            * ((200 * abs(sum(CASE WHEN a.status IN ('P', 'L', 'WFH') THEN date_sub('minute', a.clock_in, a.clock_out) ELSE 0 END)) + 60) // 120)
            AS DOUBLE) / 100 AS DECIMAL(20,2)) AS work_hours
FROM employees e
JOIN classified a ON a.employee_id = e.employee_id
WHERE a.att_date >= DATE '2025-07-01' AND a.att_date < DATE '2025-08-01'
GROUP BY e.employee_id, e.first_name, e.last_name
ORDER BY work_hours DESC NULLS LAST, employee_id
