WITH monthly AS (
    SELECT channel, date_trunc('month', date) AS month, sum(ad_spend_usd) AS spend, sum(deals_closed) AS deals FROM marketing_leads GROUP BY ALL
), shares AS (
    SELECT *, deals / nullif(sum(deals) OVER (PARTITION BY month), 0) AS share FROM monthly
), revenue AS (
    SELECT date_trunc('month', filled_date) AS month, sum(round(monthly_fee_usd * 12, 2)) AS revenue
    FROM vacancies WHERE lower(trim(status, ' ')) = 'filled' AND filled_date IS NOT NULL GROUP BY ALL
), g AS (
    SELECT channel, sum(spend) AS spend, sum(deals) AS deals, coalesce(sum(CAST(revenue AS DOUBLE) * share), 0) AS revenue
    FROM shares LEFT JOIN revenue USING (month) GROUP BY channel
)
SELECT channel AS marketing_channel, CAST(spend AS DECIMAL(20,2)) AS ad_spend_usd, CAST(deals AS BIGINT) AS deals_closed,
       revenue AS revenue_usd, 100 * (revenue - CAST(spend AS DOUBLE)) / nullif(CAST(spend AS DOUBLE), 0) AS roi_pct
FROM g
