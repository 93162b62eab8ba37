SELECT source_channel, CAST(date_trunc('month', opened_date) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS vacancies_opened,
       CAST(count(*) FILTER (WHERE status = 'Filled') AS BIGINT) AS vacancies_filled,
       CAST((2 * 1000 * CAST(count(*) FILTER (WHERE status = 'Filled') AS HUGEINT) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
           AS fill_rate_pct,
       CAST(median(filled_date - opened_date) FILTER (WHERE status = 'Filled') AS DOUBLE) AS median_days_to_fill
FROM vacancies WHERE opened_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
