WITH s AS (
    SELECT recruiter_id, coalesce(lower(trim(status, ' ')) = 'filled', false) AS is_filled,
           CAST(filled_date - opened_date AS INTEGER) AS days_to_fill, monthly_fee_usd
    FROM vacancies WHERE recruiter_id IS NOT NULL
), g AS (
    SELECT recruiter_id, count(*) AS assigned, count(*) FILTER (WHERE is_filled) AS filled,
           median(days_to_fill) FILTER (WHERE is_filled) AS med,
           sum(days_to_fill) FILTER (WHERE is_filled) AS days_sum,
           count(days_to_fill) FILTER (WHERE is_filled) AS days_n,
           sum(CASE WHEN is_filled THEN round(monthly_fee_usd * 12, 2) ELSE 0 END) AS revenue
    FROM s GROUP BY recruiter_id
)
SELECT g.recruiter_id, r.recruiter_name, r.team AS recruiter_team, r.country AS recruiter_country,
       CAST(g.assigned AS BIGINT) AS vacancies_assigned, CAST(g.filled AS BIGINT) AS vacancies_filled,
       CAST((2 * 1000 * CAST(g.filled AS HUGEINT) + g.assigned) // (2 * g.assigned) AS DOUBLE) / 10 AS fill_rate_pct,
       CAST(g.med AS DOUBLE) AS median_days_to_fill,
       CASE WHEN coalesce(g.days_n, 0) = 0 THEN NULL
            ELSE sign(g.days_sum) * CAST((2 * 10 * abs(CAST(g.days_sum AS HUGEINT)) + g.days_n) // (2 * g.days_n) AS DOUBLE) / 10 END
           AS avg_days_to_fill,
       CAST(g.revenue AS DECIMAL(20,2)) AS revenue_generated_usd
FROM g LEFT JOIN recruiters r ON g.recruiter_id = r.recruiter_id
