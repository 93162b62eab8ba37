WITH opened AS (
    SELECT recruiter_id, CAST(date_trunc('month', opened_date) AS DATE) AS month, count(*) AS n_opened
    FROM vacancies WHERE opened_date IS NOT NULL GROUP BY 1, 2
), filled AS (
    SELECT recruiter_id, CAST(date_trunc('month', filled_date) AS DATE) AS month, count(*) AS n_filled,
           sum(monthly_fee_usd) AS mrr
    FROM vacancies WHERE status = 'Filled' AND filled_date IS NOT NULL GROUP BY 1, 2
)
SELECT o.recruiter_id, o.month, CAST(o.n_opened AS BIGINT) AS vacancies_opened,
       CAST(coalesce(f.n_filled, 0) AS BIGINT) AS vacancies_filled,
       CASE WHEN coalesce(f.n_filled, 0) = 0 THEN NULL
            ELSE CAST((2 * 1000 * CAST(f.n_filled AS HUGEINT) + o.n_opened) // (2 * o.n_opened) AS DOUBLE) / 10 END
           AS fill_rate_pct,
       CAST(coalesce(f.mrr, 0) AS DECIMAL(20,2)) AS new_mrr_usd
FROM opened o LEFT JOIN filled f ON o.recruiter_id IS NOT DISTINCT FROM f.recruiter_id AND o.month = f.month
ORDER BY o.recruiter_id NULLS LAST, o.month
