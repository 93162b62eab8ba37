WITH c AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(deals_closed) AS BIGINT) AS new_clients
    FROM marketing_leads GROUP BY 1
), o AS (
    SELECT CAST(date_trunc('month', opened_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS vacancies_opened
    FROM vacancies WHERE opened_date IS NOT NULL GROUP BY 1
)
SELECT c.month, c.new_clients, o.vacancies_opened,
       CASE WHEN c.new_clients IS NULL OR c.new_clients = 0 THEN NULL
            ELSE CAST((2 * 10 * CAST(o.vacancies_opened AS HUGEINT) + c.new_clients) // (2 * c.new_clients) AS DOUBLE) / 10 END
           AS vacancies_per_new_client
FROM c JOIN o ON c.month = o.month ORDER BY c.month
