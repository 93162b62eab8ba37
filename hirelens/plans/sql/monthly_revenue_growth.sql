WITH g AS (
    SELECT CAST(date_trunc('month', filled_date) AS DATE) AS month,
           CAST(sum(monthly_fee_usd) AS DECIMAL(20,2)) AS revenue_usd
    FROM vacancies WHERE status = 'Filled' GROUP BY 1
), w AS (
    SELECT month, revenue_usd,
           CAST(sum(revenue_usd) OVER (ORDER BY month ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2))
               AS running_total_usd,
           lag(revenue_usd) OVER (ORDER BY month ASC NULLS LAST) AS prev_month_usd
    FROM g
)
SELECT month, revenue_usd, running_total_usd, prev_month_usd,
       CASE WHEN prev_month_usd IS NULL OR prev_month_usd = 0 OR revenue_usd IS NULL THEN NULL
            ELSE sign(CAST((revenue_usd - prev_month_usd) * 100 AS HUGEINT)) * sign(CAST(prev_month_usd * 100 AS HUGEINT))
                 * CAST((2 * 1000 * abs(CAST((revenue_usd - prev_month_usd) * 100 AS HUGEINT)) + abs(CAST(prev_month_usd * 100 AS HUGEINT)))
                        // (2 * abs(CAST(prev_month_usd * 100 AS HUGEINT))) AS DOUBLE) / 10 END
           AS mom_growth_pct
FROM w ORDER BY month ASC NULLS LAST
