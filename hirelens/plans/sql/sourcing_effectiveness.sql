WITH g AS (
    SELECT source_channel, count(*) AS total_vacancies,
           count(*) FILTER (WHERE status = 'Filled') AS filled,
           sum(CASE WHEN status = 'Filled' THEN monthly_fee_usd ELSE 0 END) AS revenue
    FROM vacancies GROUP BY source_channel
)
SELECT source_channel, CAST(total_vacancies AS BIGINT) AS total_vacancies, CAST(filled AS BIGINT) AS filled,
       CAST((2 * 1000 * CAST(filled AS HUGEINT) + total_vacancies) // (2 * total_vacancies) AS DOUBLE) / 10 AS fill_rate_pct,
       CAST(round(revenue, 0) AS DOUBLE) AS revenue_usd
FROM g ORDER BY revenue_usd DESC NULLS LAST
