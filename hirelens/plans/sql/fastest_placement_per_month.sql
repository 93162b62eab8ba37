WITH f AS (
    SELECT CAST(date_trunc('month', filled_date) AS DATE) AS month, vacancy_id, role_title, client_name,
           CAST(filled_date - opened_date AS INTEGER) AS days_to_fill
    FROM vacancies WHERE status = 'Filled'
), r AS (
    SELECT *, row_number() OVER (
        PARTITION BY month
        ORDER BY days_to_fill ASC NULLS LAST, vacancy_id ASC NULLS LAST, role_title ASC NULLS LAST, client_name ASC NULLS LAST) AS rn
    FROM f
)
SELECT month, vacancy_id, role_title, client_name, days_to_fill FROM r WHERE rn = 1 ORDER BY month ASC NULLS LAST
