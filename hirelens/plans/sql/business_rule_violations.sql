SELECT vacancy_id, violation FROM (
    SELECT vacancy_id,
           CASE WHEN status = 'Filled' AND filled_date IS NULL THEN 'Filled without close date'
                WHEN status = 'Filled' AND monthly_fee_usd IS NULL THEN 'Filled without fee'
                WHEN filled_date < opened_date THEN 'Closed before opened'
                WHEN status <> 'Filled' AND filled_date IS NOT NULL THEN 'Close date without Filled status'
                WHEN monthly_fee_usd < 0 THEN 'Negative fee'
           END AS violation
    FROM vacancies
) WHERE violation IS NOT NULL
