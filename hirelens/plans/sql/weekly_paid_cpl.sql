WITH g AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week, sum(ad_spend_usd) AS spend,
           CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(deals_closed) AS BIGINT) AS deals
    FROM marketing_leads WHERE channel IN ('LinkedIn Ads', 'Google Ads', 'Meta Ads') GROUP BY 1
)
SELECT week, CAST(round(spend, 0) AS DOUBLE) AS spend_usd, leads,
       CASE WHEN leads IS NULL OR leads = 0 OR spend IS NULL THEN NULL
            ELSE CAST((2 * CAST(spend * 100 AS HUGEINT) + leads) // (2 * leads) AS DOUBLE) / 100 END AS blended_cpl_usd,
       deals
FROM g ORDER BY week
