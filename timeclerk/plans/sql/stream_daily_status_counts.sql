-- needs: classified
-- Kept records per attendance date and status.
SELECT att_date, status, count(*) AS records FROM classified GROUP BY att_date, status
