SELECT vacancy_id, CAST(count(*) AS BIGINT) AS occurrences FROM vacancies
WHERE vacancy_id IS NOT NULL GROUP BY vacancy_id HAVING count(*) > 1
