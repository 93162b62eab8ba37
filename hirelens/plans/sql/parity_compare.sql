WITH actual AS (
    WITH f AS (SELECT * FROM vacancies WHERE status = 'Filled')
    SELECT 'row_count' AS check_name, 'vacancies' AS dim_value, 'rows' AS metric_name, CAST(count(*) AS DECIMAL(18,2)) AS actual_value FROM vacancies
    UNION ALL SELECT 'row_count', 'marketing_leads', 'rows', CAST(count(*) AS DECIMAL(18,2)) FROM marketing_leads
    UNION ALL SELECT 'row_count', 'recruiters', 'rows', CAST(count(*) AS DECIMAL(18,2)) FROM recruiters
    UNION ALL SELECT 'monthly_mrr', strftime(filled_date, '%Y-%m'), 'new_mrr_usd', CAST(sum(monthly_fee_usd) AS DECIMAL(18,2)) FROM f GROUP BY 2
    UNION ALL SELECT 'channel', source_channel, 'filled', CAST(count(*) AS DECIMAL(18,2)) FROM f GROUP BY 2
    UNION ALL SELECT 'channel', source_channel, 'revenue_usd', CAST(sum(monthly_fee_usd) AS DECIMAL(18,2)) FROM f GROUP BY 2
    UNION ALL SELECT 'totals', 'all', 'filled', CAST(count(*) AS DECIMAL(18,2)) FROM f
    UNION ALL SELECT 'totals', 'all', 'total_mrr_usd', CAST(sum(monthly_fee_usd) AS DECIMAL(18,2)) FROM f
    UNION ALL SELECT 'totals', 'all', 'avg_ttf_days',
        CASE WHEN count(filled_date - opened_date) = 0 THEN NULL
             ELSE CAST(CAST(sign(sum(filled_date - opened_date))
              * ((2 * 10 * abs(CAST(sum(filled_date - opened_date) AS HUGEINT)) + count(filled_date - opened_date))
                 // (2 * count(filled_date - opened_date))) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(18,2)) END
        FROM f
    UNION ALL SELECT 'marketing', 'all', 'leads', CAST(sum(leads) AS DECIMAL(18,2)) FROM marketing_leads
    UNION ALL SELECT 'marketing', 'all', 'deals_closed', CAST(sum(deals_closed) AS DECIMAL(18,2)) FROM marketing_leads
    UNION ALL SELECT 'marketing', 'all', 'ad_spend_usd', CAST(sum(ad_spend_usd) AS DECIMAL(18,2)) FROM marketing_leads
)
SELECT b.check_name, b.dim_value, b.metric_name, b.expected_value, CAST(a.actual_value AS DECIMAL(18,2)) AS actual_value,
       CASE WHEN a.actual_value IS NOT NULL AND abs(a.actual_value - b.expected_value) < 0.01 THEN 'PASS' ELSE 'FAIL' END AS status
FROM parity_baseline b
LEFT JOIN actual a ON b.check_name = a.check_name AND b.dim_value = a.dim_value AND b.metric_name = a.metric_name
ORDER BY status = 'FAIL', b.check_name, b.dim_value, b.metric_name
