WITH w AS (
    SELECT date, channel, qualified_leads,
           sum(qualified_leads) OVER f AS s, count(qualified_leads) OVER f AS n
    FROM marketing_leads
    WINDOW f AS (PARTITION BY channel ORDER BY date, qualified_leads ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT date, channel, qualified_leads,
       CASE WHEN n = 0 THEN NULL
            ELSE sign(s) * CAST((2 * 100 * abs(CAST(s AS HUGEINT)) + n) // (2 * n) AS DOUBLE) / 100 END AS qualified_leads_7d_avg
FROM w ORDER BY channel, date
