SELECT department, role_title, CAST(count(*) AS BIGINT) AS placements, avg(filled_date - opened_date) AS avg_days_to_fill
FROM vacancies WHERE status = 'Filled' GROUP BY department, role_title
ORDER BY avg_days_to_fill DESC NULLS LAST, department, role_title
