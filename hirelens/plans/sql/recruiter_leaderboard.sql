WITH j AS (
    SELECT r.recruiter_name, r.team, v.monthly_fee_usd, v.filled_date - v.opened_date AS days
    FROM vacancies v JOIN recruiters r ON v.recruiter_id = r.recruiter_id
    WHERE v.status = 'Filled'
), g AS (
    SELECT recruiter_name, team, count(*) AS placements,
           CAST(sum(monthly_fee_usd) AS DECIMAL(20,2)) AS revenue_usd,
           sum(days) AS days_sum, count(days) AS days_n
    FROM j GROUP BY recruiter_name, team
), t AS (
    SELECT *,
           sum(revenue_usd) OVER (PARTITION BY team) AS team_sum,
           count(revenue_usd) OVER (PARTITION BY team) AS team_n
    FROM g
)
SELECT recruiter_name, team, CAST(placements AS BIGINT) AS placements, revenue_usd,
       CASE WHEN days_n = 0 THEN NULL
            ELSE sign(days_sum) * CAST((2 * 10 * abs(CAST(days_sum AS HUGEINT)) + days_n) // (2 * days_n) AS DOUBLE) / 10 END
           AS avg_ttf_days,
       CAST(rank() OVER (ORDER BY revenue_usd DESC NULLS LAST) AS INTEGER) AS overall_rank,
       CAST(rank() OVER (PARTITION BY team ORDER BY revenue_usd DESC NULLS LAST) AS INTEGER) AS rank_in_team,
       CASE WHEN revenue_usd IS NULL OR team_n = 0 THEN NULL
            ELSE sign(CAST(revenue_usd * 100 AS HUGEINT) * team_n - CAST(team_sum * 100 AS HUGEINT))
                 * CAST((2 * abs(CAST(revenue_usd * 100 AS HUGEINT) * team_n - CAST(team_sum * 100 AS HUGEINT)) + 100 * team_n)
                        // (2 * 100 * team_n) AS DOUBLE) END
           AS vs_team_avg_usd
FROM t ORDER BY overall_rank, recruiter_name, team
