SELECT channel, CAST(date_trunc('week', date) AS DATE) AS week, CAST(sum(ad_spend_usd) AS DECIMAL(20,2)) AS ad_spend_usd,
       CAST(sum(leads) AS BIGINT) AS leads,
       CASE WHEN sum(leads) = 0 THEN NULL ELSE CAST(sum(ad_spend_usd) AS DOUBLE) / sum(leads) END AS cost_per_lead_usd
FROM marketing_leads WHERE channel IN ('LinkedIn Ads', 'Google Ads', 'Meta Ads') GROUP BY 1, 2 ORDER BY 1, 2
