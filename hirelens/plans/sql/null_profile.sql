SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE vacancy_id IS NULL) AS BIGINT) AS null_vacancy_id,
       CAST(count(*) FILTER (WHERE recruiter_id IS NULL) AS BIGINT) AS null_recruiter_id,
       CAST(count(*) FILTER (WHERE status = 'Filled' AND filled_date IS NULL) AS BIGINT) AS filled_without_date,
       CAST(count(*) FILTER (WHERE status = 'Filled' AND monthly_fee_usd IS NULL) AS BIGINT) AS filled_without_fee
FROM vacancies
