SELECT vacancy_id, lower(trim(status, ' ')) AS vacancy_status, monthly_fee_usd FROM vacancies
WHERE lower(trim(status, ' ')) = 'filled' AND monthly_fee_usd IS NULL
