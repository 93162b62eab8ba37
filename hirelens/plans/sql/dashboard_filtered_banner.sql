SELECT CAST(count(*) FILTER (WHERE status = 'Filled') AS BIGINT) AS placements,
       CAST(coalesce(sum(monthly_fee_usd) FILTER (WHERE status = 'Filled'), 0) AS DECIMAL(20,2)) AS new_mrr_usd,
       CASE WHEN count(vacancy_id) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE status = 'Filled') / count(vacancy_id) END AS fill_rate_pct,
       avg(filled_date - opened_date) FILTER (WHERE status = 'Filled') AS avg_time_to_fill_days
FROM vacancies
WHERE opened_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AND department IN ('Engineering', 'Data')
