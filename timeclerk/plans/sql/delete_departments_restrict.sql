-- Requested deletion of departments 13 and 14, all or nothing.
WITH req AS (SELECT * FROM (VALUES (13), (14)) t(department_id)),
c AS (
  SELECT CAST(q.department_id AS BIGINT) AS department_id,
         (SELECT count(*) FROM employees e WHERE e.department_id = q.department_id) AS referencing_employees,
         (SELECT count(*) FROM job_roles r WHERE r.department_id = q.department_id) AS referencing_roles
  FROM req q
)
SELECT *, NOT bool_or(referencing_employees + referencing_roles > 0) OVER () AS deleted FROM c
