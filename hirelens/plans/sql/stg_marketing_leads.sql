SELECT date AS spend_date, channel AS marketing_channel, ad_spend_usd, leads, qualified_leads, client_meetings, deals_closed
FROM marketing_leads
