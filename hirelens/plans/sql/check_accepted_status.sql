SELECT lower(trim(status, ' ')) AS vacancy_status, CAST(count(*) AS BIGINT) AS n_records FROM vacancies
WHERE status IS NOT NULL AND lower(trim(status, ' ')) NOT IN ('filled', 'open', 'cancelled') GROUP BY 1
