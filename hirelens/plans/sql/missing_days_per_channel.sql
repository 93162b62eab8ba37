WITH ch AS (SELECT DISTINCT channel FROM marketing_leads),
     cal AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-07-01', INTERVAL 1 DAY) AS t(d)),
     present AS (SELECT DISTINCT channel, date FROM marketing_leads)
SELECT ch.channel, cal.day AS missing_day
FROM ch CROSS JOIN cal
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.channel = ch.channel AND p.date = cal.day)
