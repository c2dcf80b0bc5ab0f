-- needs: classified
-- Status counts and hours per employee and calendar month over all history.
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS employee_name,
       CAST(year(a.att_date) AS INTEGER) AS y, CAST(month(a.att_date) AS INTEGER) AS m,
       count(a.attendance_id) FILTER (WHERE a.status = 'P') AS P_days,
       count(a.attendance_id) FILTER (WHERE a.status = 'L') AS L_days,
       count(a.attendance_id) FILTER (WHERE a.status = 'WFH') AS WFH_days,
       count(a.attendance_id) FILTER (WHERE a.status = 'LEAVE') AS LEAVE_days,
       count(a.attendance_id) FILTER (WHERE a.status = 'A') AS A_days,
       CASE WHEN count(a.attendance_id) = 0 THEN CAST(0 AS DECIMAL(20,2))
            ELSE CAST(CAST(sign(s) * ((200 * abs(s) + 60) // 120) AS DOUBLE) / 100 AS DECIMAL(20,2)) END AS work_hours
FROM employees e
LEFT JOIN (
  SELECT *, sum(CASE WHEN status IN ('P', 'L', 'WFH') THEN date_sub('minute', clock_in, clock_out) ELSE 0 END)
              OVER (PARTITION BY employee_id, year(att_date), month(att_date)) AS s
  FROM classified
) a ON a.employee_id = e.employee_id
GROUP BY e.employee_id, e.first_name, e.last_name, y, m, s
