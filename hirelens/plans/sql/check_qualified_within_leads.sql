SELECT date AS spend_date, channel AS marketing_channel, leads, qualified_leads FROM marketing_leads WHERE qualified_leads > leads
