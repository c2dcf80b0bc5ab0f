-- Punch load: copies dropped; unknown or unreadable badges and directions
-- other than IN/OUT rejected; direction canonical.
SELECT p.punch_id, p.employee_id, p.device_id, p.punch_ts, upper(trim(p.direction)) AS direction, p.received_at
FROM (SELECT DISTINCT * FROM clock_punches) p
WHERE p.employee_id IN (SELECT employee_id FROM employees)
  AND upper(trim(p.direction)) IN ('IN', 'OUT')
