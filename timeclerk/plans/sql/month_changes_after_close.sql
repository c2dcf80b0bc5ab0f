-- Paid days and work minutes of July 2025 now and as known when it was closed, for
-- employees with a difference. Both states are loaded and corrected from the raw tables.
WITH states(state, until) AS (
  VALUES ('close', TIMESTAMP '2025-08-05'), ('now', TIMESTAMP '9999-12-31')
), loaded AS (
  SELECT m.state, a.attendance_id, a.employee_id, a.att_date, a.clock_in, a.clock_out, upper(trim(a.status)) AS st,
         CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60) AS deadline,
         CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_end) AS shift_ends
  FROM states m
  JOIN (SELECT DISTINCT * FROM attendance) a ON a.recorded_at < m.until
  JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
  WHERE (upper(trim(a.status)) IS NULL OR upper(trim(a.status)) IN ('P', 'L', 'A', 'WFH', 'LEAVE'))
    AND coalesce(length(a.notes), 0) <= 255
  QUALIFY row_number() OVER (PARTITION BY m.state, a.employee_id, a.att_date ORDER BY a.recorded_at, a.attendance_id) = 1
), edits AS (
  SELECT m.state, c.attendance_id, c.clock_in, c.clock_out, upper(trim(c.status)) AS st,
         row_number() OVER w AS n, lag(c.clock_in) OVER w AS before_in, lead(c.correction_id) OVER w AS following
  FROM states m
  JOIN attendance_corrections c ON c.changed_at < m.until
  WHERE upper(trim(c.status)) IS NULL OR upper(trim(c.status)) IN ('P', 'L', 'A', 'WFH', 'LEAVE')
  WINDOW w AS (PARTITION BY m.state, c.attendance_id ORDER BY c.changed_at, c.correction_id)
), merged AS (
  SELECT r.state, r.employee_id, r.deadline, r.shift_ends,
         CASE WHEN c.n IS NULL THEN r.clock_in ELSE c.clock_in END AS clock_in,
         CASE WHEN c.n IS NULL THEN r.clock_out ELSE c.clock_out END AS clock_out,
         CASE WHEN c.n IS NULL THEN r.st
              WHEN c.clock_in <> CASE WHEN c.n = 1 THEN r.clock_in ELSE c.before_in END THEN NULL
              ELSE c.st END AS st
  FROM loaded r
  LEFT JOIN edits c ON c.state = r.state AND c.attendance_id = r.attendance_id AND c.following IS NULL
  WHERE r.att_date BETWEEN DATE '2025-07-01' AND DATE '2025-07-31'
), judged AS (
  SELECT *, coalesce(st, CASE WHEN clock_in IS NULL THEN 'A' WHEN clock_in > deadline THEN 'L' ELSE 'P' END) AS status
  FROM merged
), sums AS (
  SELECT employee_id, state,
         count(*) FILTER (WHERE status IN ('P', 'L', 'WFH', 'LEAVE')) AS days,
         coalesce(sum(date_sub('minute', clock_in, coalesce(clock_out, shift_ends)))
                  FILTER (WHERE status IN ('P', 'L', 'WFH')), 0) AS minutes
  FROM judged
  GROUP BY ALL
)
SELECT employee_id,
       CAST(coalesce(sum(days) FILTER (WHERE state = 'close'), 0) AS BIGINT) AS paid_days_at_close,
       CAST(coalesce(sum(days) FILTER (WHERE state = 'now'), 0) AS BIGINT) AS paid_days_now,
       CAST(coalesce(sum(minutes) FILTER (WHERE state = 'close'), 0) AS BIGINT) AS work_minutes_at_close,
       CAST(coalesce(sum(minutes) FILTER (WHERE state = 'now'), 0) AS BIGINT) AS work_minutes_now
FROM sums
GROUP BY employee_id
HAVING paid_days_at_close <> paid_days_now OR work_minutes_at_close <> work_minutes_now
