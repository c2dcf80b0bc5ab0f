-- needs: classified, punches
-- Attendance records against punch-derived days.
WITH d AS (
  SELECT employee_id, CAST(punch_ts AS DATE) AS att_date,
         min(punch_ts) FILTER (WHERE direction = 'IN') AS clock_in
  FROM punches GROUP BY ALL
), j AS (
  SELECT coalesce(a.employee_id, d.employee_id) AS employee_id, coalesce(a.att_date, d.att_date) AS att_date,
         a.status, a.clock_in AS record_clock_in, d.clock_in AS punch_clock_in,
         date_sub('minute', d.clock_in, a.clock_in) AS in_minutes_diff,
         a.attendance_id IS NOT NULL AS has_a, d.employee_id IS NOT NULL AS has_d
  FROM classified a FULL OUTER JOIN d ON a.employee_id = d.employee_id AND a.att_date = d.att_date
)
SELECT employee_id, att_date, status, record_clock_in, punch_clock_in, in_minutes_diff,
       CASE WHEN NOT has_a THEN 'no_record'
            WHEN NOT has_d THEN CASE WHEN status IN ('P', 'L') THEN 'no_punches' ELSE 'ok' END
            WHEN (in_minutes_diff IS NULL AND status IN ('P', 'L')) OR abs(in_minutes_diff) > 5 THEN 'clock_in_mismatch'
            ELSE 'ok' END AS issue
FROM j
