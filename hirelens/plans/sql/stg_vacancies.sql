SELECT vacancy_id, client_name, role_title, department, recruiter_id, source_channel, candidate_country,
       lower(trim(status, ' ')) AS vacancy_status, opened_date, filled_date, monthly_fee_usd,
       coalesce(lower(trim(status, ' ')) = 'filled', false) AS is_filled,
       CAST(filled_date - opened_date AS INTEGER) AS days_to_fill
FROM vacancies
