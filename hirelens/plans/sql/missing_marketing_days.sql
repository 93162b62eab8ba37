SELECT CAST(d AS DATE) AS missing_day
FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) AS cal(d)
WHERE CAST(d AS DATE) NOT IN (SELECT date FROM marketing_leads WHERE date IS NOT NULL)
ORDER BY missing_day
