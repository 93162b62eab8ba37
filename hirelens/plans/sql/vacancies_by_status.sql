SELECT CAST(date_trunc('month', opened_date) AS DATE) AS month,
       CAST(count(*) FILTER (WHERE status = 'Open') AS BIGINT) AS open,
       CAST(count(*) FILTER (WHERE status = 'Filled') AS BIGINT) AS filled,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled
FROM vacancies WHERE opened_date IS NOT NULL GROUP BY 1 ORDER BY 1
