WITH g AS (
    SELECT channel, sum(leads) AS leads, sum(qualified_leads) AS qualified, sum(client_meetings) AS meetings,
           sum(deals_closed) AS deals
    FROM marketing_leads WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' GROUP BY channel
), r AS (SELECT *, CASE WHEN leads = 0 THEN NULL ELSE 100.0 * deals / leads END AS lead_to_deal_pct FROM g)
SELECT channel, 'leads' AS stage, CAST(leads AS BIGINT) AS stage_count, lead_to_deal_pct FROM r
UNION ALL SELECT channel, 'qualified', CAST(qualified AS BIGINT), lead_to_deal_pct FROM r
UNION ALL SELECT channel, 'meetings', CAST(meetings AS BIGINT), lead_to_deal_pct FROM r
UNION ALL SELECT channel, 'deals', CAST(deals AS BIGINT), lead_to_deal_pct FROM r
