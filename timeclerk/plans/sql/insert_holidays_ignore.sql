-- Holidays plus next year's dates (names upper-cased) not already present.
SELECT holiday_date, name FROM holidays
UNION ALL
SELECT holiday_date, name FROM (
  SELECT CAST(holiday_date + INTERVAL 1 YEAR AS DATE) AS holiday_date, upper(name) AS name,
         row_number() OVER (PARTITION BY CAST(holiday_date + INTERVAL 1 YEAR AS DATE) ORDER BY upper(name)) AS rn
  FROM holidays
)
WHERE rn = 1 AND holiday_date NOT IN (SELECT holiday_date FROM holidays)
