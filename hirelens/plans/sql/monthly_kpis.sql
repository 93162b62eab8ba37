WITH opened AS (
    SELECT CAST(date_trunc('month', opened_date) AS DATE) AS month, count(*) AS n_opened
    FROM vacancies WHERE opened_date IS NOT NULL GROUP BY 1
), filled AS (
    SELECT CAST(date_trunc('month', filled_date) AS DATE) AS month,
           count(*) AS n_filled,
           sum(filled_date - opened_date) AS days_sum,
           count(filled_date - opened_date) AS days_n,
           sum(monthly_fee_usd) AS mrr
    FROM vacancies WHERE status = 'Filled' AND filled_date IS NOT NULL GROUP BY 1
)
SELECT o.month,
       CAST(o.n_opened AS BIGINT) AS vacancies_opened,
       CAST(coalesce(f.n_filled, 0) AS BIGINT) AS vacancies_filled,
       CASE WHEN coalesce(f.n_filled, 0) = 0 THEN NULL
            ELSE CAST((2 * 1000 * CAST(f.n_filled AS HUGEINT) + o.n_opened) // (2 * o.n_opened) AS DOUBLE) / 10 END
           AS fill_rate_pct,
       CASE WHEN coalesce(f.days_n, 0) = 0 THEN NULL
            ELSE sign(f.days_sum) * CAST((2 * 10 * abs(CAST(f.days_sum AS HUGEINT)) + f.days_n) // (2 * f.days_n) AS DOUBLE) / 10 END
           AS avg_time_to_fill_days,
       CAST(coalesce(f.mrr, 0) AS DECIMAL(20,2)) AS new_mrr_usd
FROM opened o LEFT JOIN filled f ON o.month = f.month
ORDER BY o.month
