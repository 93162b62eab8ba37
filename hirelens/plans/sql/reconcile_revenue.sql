WITH by_month AS (
    SELECT sum(s) AS total FROM (
        SELECT date_trunc('month', filled_date) AS m, sum(monthly_fee_usd) AS s FROM vacancies WHERE status = 'Filled' GROUP BY 1)
), by_recruiter AS (
    SELECT sum(s) AS total FROM (
        SELECT recruiter_id, sum(monthly_fee_usd) AS s FROM vacancies WHERE status = 'Filled' GROUP BY 1)
)
SELECT CAST(m.total AS DECIMAL(20,2)) AS total_by_month, CAST(r.total AS DECIMAL(20,2)) AS total_by_recruiter,
       m.total = r.total AS reconciled
FROM by_month m, by_recruiter r
