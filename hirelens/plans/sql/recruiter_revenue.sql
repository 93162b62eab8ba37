WITH g AS (
    SELECT recruiter_id, count(*) FILTER (WHERE status = 'Filled') AS placements,
           sum(monthly_fee_usd) FILTER (WHERE status = 'Filled') AS revenue, count(vacancy_id) AS with_id
    FROM vacancies GROUP BY recruiter_id
)
SELECT g.recruiter_id, r.recruiter_name, r.team, CAST(coalesce(g.revenue, 0) AS DECIMAL(20,2)) AS revenue_usd,
       CAST(g.placements AS BIGINT) AS placements,
       CASE WHEN g.with_id = 0 THEN NULL ELSE 100.0 * g.placements / g.with_id END AS fill_rate_pct
FROM g LEFT JOIN recruiters r ON g.recruiter_id = r.recruiter_id
