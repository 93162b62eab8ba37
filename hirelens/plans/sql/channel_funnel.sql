WITH g AS (
    SELECT channel, sum(ad_spend_usd) AS spend,
           CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(qualified_leads) AS BIGINT) AS qualified,
           CAST(sum(client_meetings) AS BIGINT) AS meetings, CAST(sum(deals_closed) AS BIGINT) AS deals
    FROM marketing_leads GROUP BY channel
)
SELECT channel, CAST(round(spend, 0) AS DOUBLE) AS spend_usd, leads, qualified, meetings, deals,
       CASE WHEN leads IS NULL OR leads = 0 OR qualified IS NULL THEN NULL
            ELSE CAST((2 * 1000 * CAST(qualified AS HUGEINT) + leads) // (2 * leads) AS DOUBLE) / 10 END AS lead_to_qualified_pct,
       CASE WHEN leads IS NULL OR leads = 0 OR deals IS NULL THEN NULL
            ELSE CAST((2 * 1000 * CAST(deals AS HUGEINT) + leads) // (2 * leads) AS DOUBLE) / 10 END AS lead_to_deal_pct,
       CASE WHEN leads IS NULL OR leads = 0 OR spend IS NULL THEN NULL
            ELSE CAST((2 * CAST(spend * 100 AS HUGEINT) + leads) // (2 * leads) AS DOUBLE) / 100 END AS cost_per_lead_usd,
       CASE WHEN deals IS NULL OR deals = 0 OR spend IS NULL THEN NULL
            ELSE CAST((2 * CAST(spend * 100 AS HUGEINT) + 100 * deals) // (2 * 100 * deals) AS DOUBLE) END AS cost_per_deal_usd
FROM g ORDER BY deals DESC NULLS LAST, channel
