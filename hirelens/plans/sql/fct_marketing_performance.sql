WITH g AS (
    SELECT channel AS marketing_channel, CAST(date_trunc('month', date) AS DATE) AS spend_month,
           CAST(sum(ad_spend_usd) AS DECIMAL(20,2)) AS ad_spend_usd, CAST(sum(leads) AS BIGINT) AS leads,
           CAST(sum(qualified_leads) AS BIGINT) AS qualified_leads, CAST(sum(client_meetings) AS BIGINT) AS client_meetings,
           CAST(sum(deals_closed) AS BIGINT) AS deals_closed
    FROM marketing_leads GROUP BY 1, 2
)
SELECT *,
       CASE WHEN coalesce(leads, 0) = 0 OR ad_spend_usd IS NULL THEN NULL
            ELSE CAST((2 * CAST(ad_spend_usd * 100 AS HUGEINT) + leads) // (2 * leads) AS DOUBLE) / 100 END AS cost_per_lead_usd,
       CASE WHEN coalesce(deals_closed, 0) = 0 OR ad_spend_usd IS NULL THEN NULL
            ELSE CAST((2 * CAST(ad_spend_usd * 100 AS HUGEINT) + deals_closed) // (2 * deals_closed) AS DOUBLE) / 100 END AS cost_per_deal_usd,
       CASE WHEN coalesce(leads, 0) = 0 OR qualified_leads IS NULL THEN NULL
            ELSE CAST((2 * 1000 * CAST(qualified_leads AS HUGEINT) + leads) // (2 * leads) AS DOUBLE) / 10 END AS lead_qualification_rate_pct,
       CASE WHEN coalesce(qualified_leads, 0) = 0 OR deals_closed IS NULL THEN NULL
            ELSE CAST((2 * 1000 * CAST(deals_closed AS HUGEINT) + qualified_leads) // (2 * qualified_leads) AS DOUBLE) / 10 END AS qualified_to_deal_rate_pct
FROM g
