WITH s AS (
    SELECT *, lower(trim(status, ' ')) AS vacancy_status, coalesce(lower(trim(status, ' ')) = 'filled', false) AS is_filled,
           CAST(filled_date - opened_date AS INTEGER) AS days_to_fill
    FROM vacancies
)
SELECT s.vacancy_id, s.client_name, s.role_title, s.department, s.recruiter_id, r.recruiter_name, r.team AS recruiter_team,
       r.country AS recruiter_country, s.candidate_country, s.source_channel, s.vacancy_status, s.is_filled, s.opened_date,
       CAST(date_trunc('month', s.opened_date) AS DATE) AS opened_month, s.filled_date, s.days_to_fill,
       CASE WHEN s.days_to_fill IS NULL THEN 'not filled' WHEN s.days_to_fill <= 14 THEN 'fast (0-14d)'
            WHEN s.days_to_fill <= 30 THEN 'standard (15-30d)' ELSE 'slow (31d+)' END AS fill_speed_band,
       s.monthly_fee_usd,
       CAST(CASE WHEN s.is_filled THEN round(s.monthly_fee_usd * 12, 2) ELSE 0 END AS DECIMAL(20,2)) AS annual_contract_value_usd
FROM s LEFT JOIN recruiters r ON s.recruiter_id = r.recruiter_id
