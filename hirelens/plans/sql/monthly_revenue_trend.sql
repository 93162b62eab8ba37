SELECT CAST(date_trunc('month', filled_date) AS DATE) AS month, CAST(sum(monthly_fee_usd) AS DECIMAL(20,2)) AS new_mrr_usd
FROM vacancies WHERE status = 'Filled' AND filled_date IS NOT NULL GROUP BY 1 ORDER BY 1
