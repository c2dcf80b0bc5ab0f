-- needs: classified
-- July 2025 records of the employee with the smallest id.
SELECT att_date, status, clock_in, clock_out, date_sub('minute', clock_in, clock_out) AS work_minutes
FROM classified
WHERE employee_id = (SELECT min(employee_id) FROM employees)
  AND att_date >= DATE '2025-07-01' AND att_date < DATE '2025-08-01'
ORDER BY att_date
