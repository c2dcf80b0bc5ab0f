-- Active and inactive headcount and active payroll per department.
SELECT d.department_id, d.department_name,
       count(e.employee_id) FILTER (WHERE lower(trim(e.status)) = 'active') AS active,
       count(e.employee_id) FILTER (WHERE lower(trim(e.status)) = 'inactive') AS inactive,
       CAST(coalesce(sum(e.salary) FILTER (WHERE lower(trim(e.status)) = 'active' AND e.salary > 0), 0)
            AS DECIMAL(22,2)) AS active_salary
FROM departments d
LEFT JOIN employees e ON e.department_id = d.department_id
GROUP BY d.department_id, d.department_name
ORDER BY d.department_id
