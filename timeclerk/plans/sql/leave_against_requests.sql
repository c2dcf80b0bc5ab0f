-- needs: classified
-- Employee-days with recorded leave or an approved request; planned if approved before the day.
WITH approved AS (
  SELECT employee_id, date AS att_date, min(approved_at) AS approved_at
  FROM leave_requests
  WHERE approved_at IS NOT NULL AND employee_id IN (SELECT employee_id FROM employees)
  GROUP BY ALL
)
SELECT coalesce(c.employee_id, r.employee_id) AS employee_id, coalesce(c.att_date, r.att_date) AS att_date,
       c.status, r.approved_at, coalesce(r.approved_at < CAST(r.att_date AS TIMESTAMP), false) AS planned
FROM classified c
FULL JOIN approved r ON r.employee_id = c.employee_id AND r.att_date = c.att_date
WHERE c.status = 'LEAVE' OR r.approved_at IS NOT NULL
