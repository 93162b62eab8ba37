WITH sv AS (
    SELECT *, lower(trim(status, ' ')) AS vacancy_status, coalesce(lower(trim(status, ' ')) = 'filled', false) AS is_filled,
           CAST(filled_date - opened_date AS INTEGER) AS days_to_fill
    FROM vacancies
), ev AS (
    SELECT sv.*, r.recruiter_name, r.team AS recruiter_team, r.country AS recruiter_country,
           CAST(CASE WHEN sv.is_filled THEN round(sv.monthly_fee_usd * 12, 2) ELSE 0 END AS DECIMAL(20,2)) AS annual_contract_value_usd,
           CASE WHEN sv.days_to_fill IS NULL THEN 'not filled' WHEN sv.days_to_fill <= 14 THEN 'fast (0-14d)'
                WHEN sv.days_to_fill <= 30 THEN 'standard (15-30d)' ELSE 'slow (31d+)' END AS fill_speed_band
    FROM sv LEFT JOIN recruiters r ON sv.recruiter_id = r.recruiter_id
), dim AS (
    SELECT recruiter_id, count(*) AS vacancies_assigned, sum(annual_contract_value_usd) AS revenue_generated_usd
    FROM ev WHERE recruiter_id IS NOT NULL GROUP BY recruiter_id
), fm AS (
    SELECT channel AS marketing_channel, CAST(date_trunc('month', date) AS DATE) AS spend_month FROM marketing_leads GROUP BY 1, 2
), recon AS (
    SELECT (SELECT sum(annual_contract_value_usd) FROM ev) AS fact, (SELECT sum(revenue_generated_usd) FROM dim) AS card
), results AS (
    SELECT 1 AS ord, 'stg_vacancies' AS model, 'unique(vacancy_id)' AS "check",
           (SELECT count(*) FROM (SELECT vacancy_id FROM sv WHERE vacancy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 2, 'stg_vacancies', 'not_null(vacancy_id)', (SELECT count(*) FROM sv WHERE vacancy_id IS NULL)
    UNION ALL SELECT 3, 'stg_vacancies', 'not_null(is_filled)', (SELECT count(*) FROM sv WHERE is_filled IS NULL)
    UNION ALL SELECT 4, 'stg_vacancies', 'not_null(opened_date)', (SELECT count(*) FROM sv WHERE opened_date IS NULL)
    UNION ALL SELECT 5, 'stg_vacancies', 'relationships(recruiter_id)',
        (SELECT count(*) FROM sv WHERE recruiter_id IS NOT NULL AND recruiter_id NOT IN (SELECT recruiter_id FROM recruiters WHERE recruiter_id IS NOT NULL))
    UNION ALL SELECT 6, 'stg_vacancies', 'accepted_values(vacancy_status)',
        (SELECT count(DISTINCT vacancy_status) FROM sv WHERE vacancy_status IS NOT NULL AND vacancy_status NOT IN ('filled', 'open', 'cancelled'))
    UNION ALL SELECT 7, 'stg_vacancies', 'check_filled_after_opened', (SELECT count(*) FROM sv WHERE filled_date < opened_date)
    UNION ALL SELECT 8, 'stg_vacancies', 'check_filled_has_fee', (SELECT count(*) FROM sv WHERE is_filled AND monthly_fee_usd IS NULL)
    UNION ALL SELECT 9, 'stg_recruiters', 'unique(recruiter_id)',
        (SELECT count(*) FROM (SELECT recruiter_id FROM recruiters WHERE recruiter_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 10, 'stg_recruiters', 'not_null(recruiter_id)', (SELECT count(*) FROM recruiters WHERE recruiter_id IS NULL)
    UNION ALL SELECT 11, 'stg_recruiters', 'not_null(recruiter_name)', (SELECT count(*) FROM recruiters WHERE recruiter_name IS NULL)
    UNION ALL SELECT 12, 'stg_marketing_leads', 'not_null(spend_date)', (SELECT count(*) FROM marketing_leads WHERE date IS NULL)
    UNION ALL SELECT 13, 'stg_marketing_leads', 'not_null(marketing_channel)', (SELECT count(*) FROM marketing_leads WHERE channel IS NULL)
    UNION ALL SELECT 14, 'stg_marketing_leads', 'check_qualified_within_leads', (SELECT count(*) FROM marketing_leads WHERE qualified_leads > leads)
    UNION ALL SELECT 15, 'int_vacancies_enriched', 'unique(vacancy_id)',
        (SELECT count(*) FROM (SELECT vacancy_id FROM ev WHERE vacancy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 16, 'int_vacancies_enriched', 'not_null(vacancy_id)', (SELECT count(*) FROM ev WHERE vacancy_id IS NULL)
    UNION ALL SELECT 17, 'int_vacancies_enriched', 'not_null(annual_contract_value_usd)', (SELECT count(*) FROM ev WHERE annual_contract_value_usd IS NULL)
    UNION ALL SELECT 18, 'int_vacancies_enriched', 'accepted_values(fill_speed_band)',
        (SELECT count(DISTINCT fill_speed_band) FROM ev WHERE fill_speed_band NOT IN ('not filled', 'fast (0-14d)', 'standard (15-30d)', 'slow (31d+)'))
    UNION ALL SELECT 19, 'fct_vacancies', 'unique(vacancy_id)',
        (SELECT count(*) FROM (SELECT vacancy_id FROM ev WHERE vacancy_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 20, 'fct_vacancies', 'not_null(vacancy_id)', (SELECT count(*) FROM ev WHERE vacancy_id IS NULL)
    UNION ALL SELECT 21, 'fct_vacancies', 'not_null(annual_contract_value_usd)', (SELECT count(*) FROM ev WHERE annual_contract_value_usd IS NULL)
    UNION ALL SELECT 22, 'fct_vacancies', 'not_null(client_name)', (SELECT count(*) FROM ev WHERE client_name IS NULL)
    UNION ALL SELECT 23, 'fct_vacancies', 'check_revenue_only_on_filled',
        (SELECT count(*) FROM ev WHERE NOT is_filled AND annual_contract_value_usd IS NOT NULL AND annual_contract_value_usd <> 0)
    UNION ALL SELECT 24, 'fct_vacancies', 'check_marts_reconcile',
        (SELECT count(*) FROM recon WHERE abs(CAST(fact AS DECIMAL(20,2)) - CAST(card AS DECIMAL(20,2))) > 0.01)
    UNION ALL SELECT 25, 'dim_recruiter_performance', 'unique(recruiter_id)',
        (SELECT count(*) FROM (SELECT recruiter_id FROM dim GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 26, 'dim_recruiter_performance', 'not_null(recruiter_id)', (SELECT count(*) FROM dim WHERE recruiter_id IS NULL)
    UNION ALL SELECT 27, 'dim_recruiter_performance', 'not_null(vacancies_assigned)', (SELECT count(*) FROM dim WHERE vacancies_assigned IS NULL)
    UNION ALL SELECT 28, 'fct_marketing_performance', 'not_null(marketing_channel)', (SELECT count(*) FROM fm WHERE marketing_channel IS NULL)
    UNION ALL SELECT 29, 'fct_marketing_performance', 'not_null(spend_month)', (SELECT count(*) FROM fm WHERE spend_month IS NULL)
)
SELECT model, "check", CAST(failures AS BIGINT) AS failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM results ORDER BY ord
