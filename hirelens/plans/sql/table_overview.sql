SELECT 'vacancies' AS table_name, CAST(count(*) AS BIGINT) AS row_count, min(opened_date) AS min_date, max(opened_date) AS max_date
FROM vacancies
UNION ALL
SELECT 'marketing_leads', CAST(count(*) AS BIGINT), min(date), max(date) FROM marketing_leads
