SELECT vacancy_id, vacancy_status, is_filled, annual_contract_value_usd FROM (
    SELECT vacancy_id, lower(trim(status, ' ')) AS vacancy_status, coalesce(lower(trim(status, ' ')) = 'filled', false) AS is_filled,
           CAST(CASE WHEN coalesce(lower(trim(status, ' ')) = 'filled', false) THEN round(monthly_fee_usd * 12, 2) ELSE 0 END
                AS DECIMAL(20,2)) AS annual_contract_value_usd
    FROM vacancies
) WHERE NOT is_filled AND annual_contract_value_usd IS NOT NULL AND annual_contract_value_usd <> 0
