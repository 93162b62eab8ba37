SELECT 'vacancies' AS t, CAST(count(*) AS BIGINT) AS rows FROM vacancies
UNION ALL SELECT 'marketing_leads', CAST(count(*) AS BIGINT) FROM marketing_leads
UNION ALL SELECT 'recruiters', CAST(count(*) AS BIGINT) FROM recruiters
