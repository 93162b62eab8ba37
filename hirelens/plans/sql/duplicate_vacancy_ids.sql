SELECT vacancy_id, CAST(count(*) AS BIGINT) AS occurrences FROM vacancies GROUP BY vacancy_id HAVING count(*) > 1
