WITH facts AS (
    SELECT CAST(date_trunc('month', opened_date) AS DATE) AS opened_month, department, source_channel, r.team AS recruiter_team,
           candidate_country, client_name, coalesce(lower(trim(status, ' ')) = 'filled', false) AS is_filled,
           CAST(filled_date - opened_date AS INTEGER) AS days, monthly_fee_usd
    FROM vacancies v LEFT JOIN recruiters r ON v.recruiter_id = r.recruiter_id
), g AS (
    SELECT concat_ws(',', CASE WHEN grouping(opened_month) = 0 THEN 'opened_month' END, CASE WHEN grouping(department) = 0 THEN 'department' END,
                     CASE WHEN grouping(source_channel) = 0 THEN 'source_channel' END, CASE WHEN grouping(recruiter_team) = 0 THEN 'recruiter_team' END,
                     CASE WHEN grouping(candidate_country) = 0 THEN 'candidate_country' END) AS grouped_by,
           opened_month, department, source_channel, recruiter_team, candidate_country,
           count(*) AS opened, count(DISTINCT client_name) AS clients, count(*) FILTER (WHERE is_filled) AS filled,
           median(days) FILTER (WHERE is_filled) AS med, sum(days) FILTER (WHERE is_filled) AS days_sum, count(days) FILTER (WHERE is_filled) AS days_n,
           sum(CASE WHEN is_filled THEN round(monthly_fee_usd * 12, 2) ELSE 0 END) AS revenue
    FROM facts GROUP BY CUBE (opened_month, department, source_channel, recruiter_team, candidate_country)
)
SELECT grouped_by, opened_month, department, source_channel, recruiter_team, candidate_country,
       opened AS vacancies_opened, clients, filled AS vacancies_filled,
       CAST((2 * 1000 * CAST(filled AS HUGEINT) + opened) // (2 * opened) AS DOUBLE) / 10 AS fill_rate_pct,
       CAST(med AS DOUBLE) AS median_days_to_fill,
       CASE WHEN days_n > 0 THEN sign(days_sum) * CAST((2 * 10 * abs(CAST(days_sum AS HUGEINT)) + days_n) // (2 * days_n) AS DOUBLE) / 10 END AS avg_days_to_fill,
       CAST(revenue AS DECIMAL(20,2)) AS revenue_generated_usd
FROM g
