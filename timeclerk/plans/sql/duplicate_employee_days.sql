-- Employee-days held by two or more distinct attendance ids.
SELECT employee_id, att_date, count(*) AS records, list_sort(list(attendance_id)) AS attendance_ids,
       arg_min(attendance_id, (recorded_at, attendance_id)) AS first_recorded_id
FROM (SELECT DISTINCT employee_id, att_date, attendance_id, recorded_at FROM attendance)
GROUP BY employee_id, att_date
HAVING count(*) > 1
