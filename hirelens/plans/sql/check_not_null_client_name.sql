SELECT vacancy_id FROM vacancies WHERE client_name IS NULL
