-- needs: classified
-- Each classified record with its attended hours (0.00 otherwise).
SELECT attendance_id, employee_id, att_date, status,
       CAST(CASE WHEN status IN ('P', 'L', 'WFH') AND clock_in IS NOT NULL AND clock_out IS NOT NULL
            THEN CAST(sign(date_sub('minute', clock_in, clock_out))
                      * ((200 * abs(date_sub('minute', clock_in, clock_out)) + 60) // 120) AS DOUBLE) / 100
            ELSE 0 END AS DECIMAL(5,2)) AS total_hours
FROM classified
