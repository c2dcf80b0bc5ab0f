-- needs: classified
-- Corrections per employee and month with clock-in and status changes against the prior state.
WITH valid AS (
  SELECT c.attendance_id, c.correction_id, c.changed_at, c.clock_in, upper(trim(c.status)) AS st
  FROM attendance_corrections c
  WHERE c.attendance_id IN (SELECT attendance_id FROM classified)
    AND (upper(trim(c.status)) IS NULL OR upper(trim(c.status)) IN ('P', 'L', 'A', 'WFH', 'LEAVE'))
), o AS (
  SELECT v.*, row_number() OVER w AS rn, lag(v.clock_in) OVER w AS p1_in, lag(v.clock_in, 2) OVER w AS p2_in,
         lag(v.st) OVER w AS p1_st
  FROM valid v WINDOW w AS (PARTITION BY attendance_id ORDER BY changed_at, correction_id)
), j AS (
  SELECT o.*, a.employee_id, a.att_date, a.clock_in AS r_in, a.status AS r_status,
         CAST(a.att_date AS TIMESTAMP) + to_seconds(s.shift_start + s.grace_minutes * 60) AS deadline
  FROM o JOIN classified a ON a.attendance_id = o.attendance_id
  LEFT JOIN employees e ON e.employee_id = a.employee_id
  LEFT JOIN shifts s ON s.shift_id = e.shift_id
), k AS (
  SELECT *,
         CASE WHEN rn = 1 THEN r_in ELSE p1_in END AS prev_in,
         CASE WHEN rn = 1 THEN r_status
              WHEN p1_st IS NULL OR ((CASE WHEN rn = 2 THEN r_in ELSE p2_in END) IS NOT NULL AND p1_in IS NOT NULL
                                     AND (CASE WHEN rn = 2 THEN r_in ELSE p2_in END) <> p1_in)
                THEN CASE WHEN p1_in IS NULL THEN 'A' WHEN p1_in > deadline THEN 'L' ELSE 'P' END
              ELSE p1_st END AS prev_status
  FROM j
)
SELECT employee_id, CAST(date_trunc('month', att_date) AS DATE) AS month,
       count(*) AS corrections, count(DISTINCT attendance_id) AS records_corrected,
       count(*) FILTER (WHERE clock_in IS DISTINCT FROM prev_in) AS clock_in_changes,
       count(*) FILTER (WHERE st IS DISTINCT FROM prev_status) AS status_changes
FROM k
GROUP BY ALL
