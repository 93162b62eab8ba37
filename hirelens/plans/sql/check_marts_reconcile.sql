WITH s AS (
    SELECT recruiter_id,
           CASE WHEN coalesce(lower(trim(status, ' ')) = 'filled', false) THEN round(monthly_fee_usd * 12, 2) ELSE 0 END AS acv
    FROM vacancies
), fact AS (SELECT sum(acv) AS total FROM s),
   card AS (SELECT sum(revenue) AS total FROM (SELECT recruiter_id, sum(acv) AS revenue FROM s WHERE recruiter_id IS NOT NULL GROUP BY 1)),
   t AS (SELECT CAST(fact.total AS DECIMAL(20,2)) AS revenue_from_fact, CAST(card.total AS DECIMAL(20,2)) AS revenue_from_scorecard FROM fact, card)
SELECT revenue_from_fact, revenue_from_scorecard, CAST(abs(revenue_from_fact - revenue_from_scorecard) AS DECIMAL(20,2)) AS difference
FROM t WHERE abs(revenue_from_fact - revenue_from_scorecard) > 0.01
