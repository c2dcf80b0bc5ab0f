-- needs: classified
-- WFH for every record dated 2025-12-22..2025-12-23, then default clock-outs there.
SELECT a.attendance_id, a.employee_id, a.att_date, a.clock_in,
       CASE WHEN a.att_date BETWEEN DATE '2025-12-22' AND DATE '2025-12-23'
            THEN coalesce(a.clock_out, CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_end))
            ELSE a.clock_out END AS clock_out,
       CASE WHEN a.att_date BETWEEN DATE '2025-12-22' AND DATE '2025-12-23' THEN 'WFH' ELSE a.status END AS status,
       a.notes, a.recorded_at
FROM classified a
LEFT JOIN employees e ON e.employee_id = a.employee_id
LEFT JOIN shifts s ON s.shift_id = e.shift_id
