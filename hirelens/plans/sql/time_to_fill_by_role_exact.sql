WITH f AS (
    SELECT department, role_title, filled_date - opened_date AS days, monthly_fee_usd
    FROM vacancies WHERE status = 'Filled'
), g AS (
    SELECT department, role_title, count(*) AS placements,
           sum(days) AS days_sum, count(days) AS days_n,
           sum(monthly_fee_usd) AS fee_sum, count(monthly_fee_usd) AS fee_n
    FROM f GROUP BY ALL HAVING count(*) >= 5
), ranked AS (
    SELECT department, role_title, days,
           row_number() OVER (PARTITION BY department, role_title ORDER BY days) AS pos,
           count(days) OVER (PARTITION BY department, role_title) AS n
    FROM f WHERE days IS NOT NULL
), p90 AS (
    SELECT department, role_title, days AS p90_days_to_fill
    FROM ranked WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)
)
SELECT g.department, g.role_title, CAST(g.placements AS BIGINT) AS placements,
       CASE WHEN g.days_n = 0 THEN NULL
            ELSE sign(g.days_sum) * CAST((2 * 10 * abs(CAST(g.days_sum AS HUGEINT)) + g.days_n) // (2 * g.days_n) AS DOUBLE) / 10 END
           AS avg_days_to_fill,
       CAST(p.p90_days_to_fill AS INTEGER) AS p90_days_to_fill,
       CASE WHEN g.fee_n = 0 THEN NULL
            ELSE CAST((2 * CAST(g.fee_sum * 100 AS HUGEINT) + 100 * g.fee_n) // (2 * 100 * g.fee_n) AS DOUBLE) END
           AS avg_monthly_fee_usd
FROM g LEFT JOIN p90 p
  ON g.department IS NOT DISTINCT FROM p.department AND g.role_title IS NOT DISTINCT FROM p.role_title
ORDER BY avg_days_to_fill DESC NULLS LAST, g.department, g.role_title
