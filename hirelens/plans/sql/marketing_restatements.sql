WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY date, channel
                              ORDER BY reported_at ASC, ad_spend_usd ASC NULLS FIRST, leads ASC NULLS FIRST) AS first_rank,
           row_number() OVER (PARTITION BY date, channel
                              ORDER BY reported_at DESC, ad_spend_usd DESC NULLS LAST, leads DESC NULLS LAST) AS last_rank
    FROM marketing_leads
), g AS (
    SELECT date, channel, count(*) AS reports,
           count(DISTINCT {'s': ad_spend_usd, 'l': leads, 'q': qualified_leads, 'm': client_meetings, 'd': deals_closed}) AS versions
    FROM marketing_leads GROUP BY date, channel HAVING count(*) > 1
)
SELECT g.date, g.channel, CAST(g.reports AS BIGINT) AS reports, CAST(g.versions AS BIGINT) AS versions,
       f.reported_at AS first_reported_at, l.reported_at AS last_reported_at,
       CAST(l.ad_spend_usd - f.ad_spend_usd AS DECIMAL(11,2)) AS spend_change_usd,
       CAST(l.leads - f.leads AS BIGINT) AS leads_change
FROM g
JOIN ranked f ON f.date = g.date AND f.channel = g.channel AND f.first_rank = 1
JOIN ranked l ON l.date = g.date AND l.channel = g.channel AND l.last_rank = 1
