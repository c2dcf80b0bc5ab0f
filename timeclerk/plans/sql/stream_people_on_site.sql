-- needs: punches
-- Employees whose latest punch is an arrival.
SELECT p.employee_id, e.first_name || ' ' || e.last_name AS employee_name, p.device_id, p.punch_ts
FROM (
  SELECT * FROM punches
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY punch_ts DESC, punch_id DESC) = 1
) p
JOIN employees e ON e.employee_id = p.employee_id
WHERE p.direction = 'IN'
