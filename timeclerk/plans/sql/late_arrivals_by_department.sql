-- needs: classified
-- Late days, late employees and mean minutes late per department and month.
SELECT d.department_name, CAST(date_trunc('month', a.att_date) AS DATE) AS month,
       count(*) AS late_days, count(DISTINCT a.employee_id) AS late_employees,
       avg(CASE WHEN a.clock_in IS NOT NULL THEN greatest(0, date_sub('minute',
           CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60), a.clock_in)) END)::DOUBLE
         AS avg_minutes_late
FROM classified a
JOIN employees e ON e.employee_id = a.employee_id
JOIN departments d ON d.department_id = e.department_id
JOIN shifts s ON s.shift_id = e.shift_id
WHERE a.status = 'L'
GROUP BY ALL
