WITH b AS (
    SELECT CASE WHEN filled_date - opened_date IS NULL THEN 'not filled' WHEN filled_date - opened_date <= 14 THEN 'fast (0-14d)'
                WHEN filled_date - opened_date <= 30 THEN 'standard (15-30d)' ELSE 'slow (31d+)' END AS fill_speed_band
    FROM vacancies
)
SELECT fill_speed_band, CAST(count(*) AS BIGINT) AS n_records FROM b
WHERE fill_speed_band NOT IN ('not filled', 'fast (0-14d)', 'standard (15-30d)', 'slow (31d+)') GROUP BY 1
