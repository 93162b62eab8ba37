WITH g AS (
    SELECT client_name, count(*) AS opened,
           count(*) FILTER (WHERE lower(trim(status, ' ')) = 'filled') AS filled,
           count(DISTINCT recruiter_id) AS recruiters, min(opened_date) AS first_opened, max(opened_date) AS last_opened,
           sum(CASE WHEN lower(trim(status, ' ')) = 'filled' THEN round(monthly_fee_usd * 12, 2) ELSE 0 END) AS revenue
    FROM vacancies WHERE client_name IS NOT NULL GROUP BY client_name
)
SELECT client_name, CAST(opened AS BIGINT) AS vacancies_opened, CAST(filled AS BIGINT) AS vacancies_filled,
       CAST((2 * 1000 * CAST(filled AS HUGEINT) + opened) // (2 * opened) AS DOUBLE) / 10 AS fill_rate_pct,
       CAST(recruiters AS BIGINT) AS recruiters_involved, first_opened AS first_opened_date, last_opened AS last_opened_date,
       CAST(revenue AS DECIMAL(20,2)) AS revenue_generated_usd,
       100 * CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS revenue_share_pct
FROM g
